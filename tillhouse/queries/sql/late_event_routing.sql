WITH {shared/web_messages}
SELECT date_trunc('hour', epoch_ms(timestamp_ms)) AS hour_start, texts['device_type'] AS device_type,
    count(*) FILTER (NOT late) AS on_time_events, count(*) FILTER (late) AS late_events,
    count(DISTINCT texts['session_id']) FILTER (NOT late) AS active_sessions
FROM (SELECT *, epoch_us(received_at) > (timestamp_ms + 600000) * 1000 AS late FROM web_messages)
WHERE timestamp_ms IS NOT NULL
GROUP BY ALL
