WITH {shared/current_orders},
{shared/settled_payments},
sums AS (
    SELECT order_id, coalesce(sum(amount), 0) AS paid, count(*) AS payments FROM settled_payments GROUP BY ALL
)
SELECT order_id,
    CASE
        WHEN current_orders.order_id IS NULL THEN 'no_order'
        WHEN status = 'completed' AND payments IS NULL THEN 'unpaid'
        WHEN status = 'completed' AND total_amount - paid > 0.005 THEN 'underpaid'
        WHEN status = 'completed' AND paid - total_amount > 0.005 THEN 'overpaid'
    END AS issue,
    total_amount, coalesce(paid, 0) AS amount_paid, coalesce(payments, 0) AS payment_count
FROM current_orders FULL JOIN sums USING (order_id)
WHERE issue IS NOT NULL
