WITH {shared/live_orders},
paid AS (
    SELECT order_id, sum(amount) AS amount
    FROM (SELECT DISTINCT payment_id, order_id, amount FROM raw_payments WHERE status = 'succeeded')
    GROUP BY ALL
)
SELECT epoch_ms(created_at)::DATE AS revenue_date, count(*) AS total_orders,
    coalesce(sum(amount) FILTER (status = 'completed'), 0) AS net_revenue,
    coalesce(sum(total_amount), 0) AS gross_revenue
FROM live_orders LEFT JOIN paid USING (order_id)
GROUP BY ALL
