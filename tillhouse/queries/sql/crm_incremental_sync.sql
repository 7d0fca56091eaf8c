SELECT DISTINCT stream_name, record_id, system_modstamp, payload,
    CASE
        WHEN system_modstamp < TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN 1
        WHEN system_modstamp = TIMESTAMPTZ '2026-02-01 00:00:00+00'
            AND regexp_matches(record_id, '[0-9]$') THEN 1
        ELSE 2
    END AS sync_no
FROM crm_records
