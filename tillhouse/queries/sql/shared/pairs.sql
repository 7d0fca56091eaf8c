pairs AS (
    SELECT user_id, product_id,
        count(*) FILTER (event_type = 'view_item') AS views,
        count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
        count(*) FILTER (event_type = 'checkout') AS purchases,
        count(*) AS interactions
    FROM (SELECT DISTINCT * FROM raw_web_events)
    WHERE event_type IN ('view_item', 'add_to_cart', 'checkout')
        AND user_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
