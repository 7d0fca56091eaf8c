WITH dead_letters AS ({dead_letter_split})
SELECT topic, make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS message_count,
    count(*) FILTER (cause = 'empty') AS empty_count,
    count(*) FILTER (cause = 'not_object') AS not_object_count,
    count(*) FILTER (cause = 'not_json') AS not_json_count,
    count(cause) / count(*) AS rejected_share
FROM (SELECT 'orders' AS topic, * FROM order_log UNION ALL SELECT 'web_events', * FROM web_event_log)
LEFT JOIN dead_letters USING (topic, log_offset)
GROUP BY ALL
