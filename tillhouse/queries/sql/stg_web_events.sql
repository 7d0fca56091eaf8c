SELECT event_id, session_id, user_id, event_type, product_id, category,
    epoch_ms(timestamp_ms) AS event_timestamp, ip_address, device_type
FROM raw_web_events
