WITH {shared/current_orders}
SELECT user_id, epoch_ms(max(created_at)) AS last_order_at,
    (DATE '2026-02-15' - max(order_date))::INT AS recency_days,
    count(*) AS frequency, sum(total_amount) AS monetary
FROM current_orders
WHERE order_date IS NULL OR order_date < DATE '2026-02-15'
GROUP BY ALL
