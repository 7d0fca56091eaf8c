-- Without error_message and rejected_at, which are free text and the time of the run.
WITH {shared/messages}
SELECT topic, log_offset, payload,
    CASE
        WHEN coalesce(trim(payload, ' '), '') = '' THEN 'empty'
        WHEN is_json THEN 'not_object'
        ELSE 'not_json'
    END AS cause
FROM classified
WHERE NOT is_object AND NOT (topic = 'orders' AND payload IS NULL)
