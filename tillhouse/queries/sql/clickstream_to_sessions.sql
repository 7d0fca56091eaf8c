WITH {shared/topic_events},
marked AS (
    SELECT *, timestamp_ms - lag(timestamp_ms) OVER (
        PARTITION BY session_id, device_type ORDER BY timestamp_ms) > 1800000 AS opens
    FROM topic_events
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id, device_type ORDER BY timestamp_ms) AS visit
    FROM marked
)
SELECT session_id, device_type, epoch_ms(min(timestamp_ms)) AS session_start, epoch_ms(max(timestamp_ms)) AS session_end,
    (max(timestamp_ms) - min(timestamp_ms)) / 1000 AS duration_seconds, count(*) AS event_count
FROM numbered
GROUP BY session_id, device_type, visit
