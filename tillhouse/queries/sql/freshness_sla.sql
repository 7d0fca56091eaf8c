WITH domains (domain_name, limit_hours) AS (VALUES ('orders', 26), ('finance', 30), ('marketing', NULL)),
times (domain_name, seen_at) AS (
    SELECT 'orders', epoch_ms(updated_at) FROM raw_orders
    UNION ALL SELECT 'finance', epoch_ms(created_at) FROM raw_payments
    UNION ALL SELECT 'marketing', epoch_ms(timestamp_ms) FROM raw_web_events
),
ages AS (
    SELECT domain_name, max(seen_at) FILTER (seen_at <= TIMESTAMP '2026-02-16 03:00:00') AS newest_at,
        date_diff('millisecond', newest_at, TIMESTAMP '2026-02-16 03:00:00') / 3600000 AS age_hours, limit_hours
    FROM domains LEFT JOIN times USING (domain_name)
    GROUP BY domain_name, limit_hours
)
SELECT *, limit_hours IS NULL OR coalesce(age_hours <= limit_hours, false) AS is_fresh,
    count(*) FILTER (age_hours <= limit_hours) OVER () / 2 AS compliance
FROM ages
