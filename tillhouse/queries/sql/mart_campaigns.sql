SELECT e.user_id, e.device_type, e.category AS primary_category_viewed,
    count(DISTINCT o.order_id) AS total_purchases
FROM (SELECT DISTINCT user_id, device_type, category FROM raw_web_events) e
LEFT JOIN raw_orders o ON e.user_id = o.user_id
GROUP BY ALL
