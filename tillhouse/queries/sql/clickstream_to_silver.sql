WITH {shared/topic_events}
SELECT trim(event_id, ' ') AS event_id, trim(session_id, ' ') AS session_id, trim(user_id, ' ') AS user_id, event_type,
    trim(product_id, ' ') AS product_id, category, epoch_ms(timestamp_ms) AS event_timestamp, ip_address, device_type,
    epoch_ms(timestamp_ms)::DATE AS event_date, log_offset, count(*) OVER event AS deliveries
FROM complete_messages
WINDOW event AS (PARTITION BY trim(event_id, ' '))
QUALIFY log_offset = min(log_offset) OVER event
