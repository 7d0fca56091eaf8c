WITH marked AS (
    SELECT *, timestamp_ms - lag(timestamp_ms) OVER (
        PARTITION BY session_id, device_type ORDER BY timestamp_ms) > 1800000 AS opens
    FROM (SELECT DISTINCT * FROM raw_web_events)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id, device_type ORDER BY timestamp_ms) AS visit
    FROM marked
),
sessions AS (
    SELECT device_type, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms, count(*) AS clicks
    FROM numbered
    GROUP BY session_id, device_type, visit
)
SELECT device_type, date_trunc('hour', epoch_ms(start_ms)) AS hour_start, count(*) AS session_count,
    sum(clicks)::BIGINT AS event_count, avg(end_ms - start_ms) / 1000 AS mean_duration_seconds
FROM sessions
GROUP BY ALL
