WITH {shared/topic_events},
demand AS (
    SELECT product_id, count(*) AS units FROM topic_events
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, opening_quantity, coalesce(units, 0) AS quantity_deducted,
    opening_quantity - quantity_deducted AS remaining_quantity,
    coalesce(remaining_quantity < 0, false) AS oversold
FROM product_stock FULL JOIN demand USING (product_id)
