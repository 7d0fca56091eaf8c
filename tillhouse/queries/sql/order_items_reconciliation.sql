WITH {shared/live_orders},
{shared/live_items},
sums AS (
    SELECT order_id, coalesce(sum(quantity * unit_price), 0) AS amount, count(*) AS items
    FROM live_items
    GROUP BY ALL
)
SELECT order_id,
    CASE
        WHEN items IS NULL THEN 'no_items'
        WHEN live_orders.order_id IS NULL THEN 'no_order'
        WHEN total_amount IS NULL OR abs(total_amount - amount) > 0.005 THEN 'amount_differs'
    END AS issue,
    total_amount, coalesce(amount, 0) AS items_amount, coalesce(items, 0) AS item_count
FROM live_orders FULL JOIN sums USING (order_id)
WHERE issue IS NOT NULL
