WITH {shared/messages},
arrivals AS (
    SELECT topic, received_at, strlen(payload) AS bytes, if(topic = 'orders', 'updated_at', 'timestamp') AS field,
        if(kinds[field] = 'long', try_cast(texts[field] AS BIGINT), NULL) AS sent_ms,
        (epoch_us(received_at) - sent_ms * 1000) / 1000000 AS lag
    FROM messages
)
SELECT topic, date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start, count(*) AS message_count,
    coalesce(sum(bytes), 0)::BIGINT AS payload_bytes, count(lag) AS timed_count,
    count(*) FILTER (lag <= 2) AS prompt_count, avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM arrivals
GROUP BY ALL
