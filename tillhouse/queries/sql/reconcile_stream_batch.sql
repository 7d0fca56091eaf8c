WITH {shared/deductions}
SELECT product_id, timestamp_ms,
    count(*) FILTER (streamed) AS stream_count, count(*) FILTER (NOT streamed) AS batch_count
FROM (
    SELECT *, true AS streamed FROM deductions
    UNION ALL
    SELECT product_id, timestamp_ms, false FROM raw_web_events WHERE event_type = 'add_to_cart'
)
GROUP BY ALL
HAVING stream_count <> batch_count
