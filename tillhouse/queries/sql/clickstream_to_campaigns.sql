WITH {shared/web_messages},
interests AS (
    SELECT DISTINCT texts['user_id'] AS user_id, texts['device_type'] AS device_type,
        texts['category'] AS primary_category_viewed
    FROM web_messages
    WHERE timestamp_ms IS NOT NULL AND texts['event_id'] || texts['session_id'] || texts['event_type']
        || texts['ip_address'] || texts['device_type'] IS NOT NULL
)
SELECT interests.*, count(DISTINCT order_id) AS total_purchases
FROM interests LEFT JOIN raw_orders USING (user_id)
GROUP BY ALL
