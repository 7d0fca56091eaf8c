WITH commits AS (
    SELECT *, epoch_ms(committed_at) // 3600000 AS hour
    FROM (SELECT 'orders' AS topic, * FROM order_commits UNION ALL SELECT 'web_events', * FROM web_event_commits)
),
positions AS (
    SELECT * FROM commits
    QUALIFY row_number() OVER (PARTITION BY topic, consumer_group, hour ORDER BY commit_id DESC) = 1
),
logs AS (SELECT 'orders' AS topic, * FROM order_log UNION ALL SELECT 'web_events', * FROM web_event_log),
received AS (
    SELECT DISTINCT topic, epoch_ms(received_at) // 3600000 AS hour,
        count(*) OVER (PARTITION BY topic ORDER BY hour) AS messages
    FROM (SELECT topic, make_timestamp(epoch_us(received_at) // 1000 * 1000) AS received_at FROM logs)
),
passed AS (SELECT topic, log_offset, count(*) OVER (PARTITION BY topic ORDER BY log_offset) AS messages FROM logs),
hours AS (
    SELECT topic, consumer_group, unnest(range(min(hour), epoch_ms(TIMESTAMP '2026-02-15') // 3600000)) AS hour
    FROM commits
    GROUP BY topic, consumer_group
)
SELECT h.topic, h.consumer_group, epoch_ms(h.hour * 3600000) AS hour_start, committed_offset,
    if(committed_offset IS NULL, NULL, greatest(coalesce(r.messages, 0) - coalesce(p.messages, 0), 0)) AS unread_count
FROM hours h
ASOF JOIN positions c ON c.topic = h.topic AND c.consumer_group = h.consumer_group AND c.hour <= h.hour
ASOF LEFT JOIN received r ON r.topic = h.topic AND r.hour <= h.hour
ASOF LEFT JOIN passed p ON p.topic = h.topic AND p.log_offset < committed_offset
