WITH clicks AS (SELECT DISTINCT * FROM raw_web_events WHERE user_id IS NOT NULL),
devices AS (
    SELECT user_id, device_type AS main_device FROM clicks
    GROUP BY user_id, device_type
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device_type) = 1
),
categories AS (
    SELECT user_id, category AS top_category, count(*) AS views FROM clicks
    WHERE event_type = 'view_item' AND category IS NOT NULL
    GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
),
buyers AS (SELECT user_id, count(DISTINCT order_id) AS bought FROM raw_orders GROUP BY ALL)
SELECT user_id, top_category, coalesce(views, 0) AS category_views, main_device,
    coalesce(bought, 0) AS total_purchases, total_purchases > 0 AS is_buyer
FROM devices LEFT JOIN categories USING (user_id) LEFT JOIN buyers USING (user_id)
