SELECT user_id, count(*) AS event_count, count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    epoch_ms(min(timestamp_ms)) AS first_seen, epoch_ms(max(timestamp_ms)) AS last_seen
FROM raw_web_events
GROUP BY ALL
