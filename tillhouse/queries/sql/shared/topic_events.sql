{shared/web_messages},
complete_messages AS (
    SELECT log_offset, texts['event_id'] AS event_id, texts['session_id'] AS session_id, texts['user_id'] AS user_id,
        texts['event_type'] AS event_type, texts['product_id'] AS product_id, texts['category'] AS category,
        timestamp_ms, texts['ip_address'] AS ip_address, texts['device_type'] AS device_type
    FROM web_messages
    WHERE timestamp_ms IS NOT NULL AND event_id || session_id || event_type || ip_address || device_type IS NOT NULL
),
topic_events AS (
    SELECT * FROM complete_messages QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY log_offset) = 1
)
