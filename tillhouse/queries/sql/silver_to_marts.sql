WITH {shared/current_orders}
SELECT order_date AS revenue_date, count(DISTINCT o.order_id) AS total_orders,
    coalesce(sum(p.amount) FILTER (o.status = 'completed' AND p.status = 'succeeded'), 0) AS net_revenue,
    sum(total_amount) AS gross_revenue
FROM current_orders o LEFT JOIN raw_payments p ON o.order_id = p.order_id
GROUP BY ALL
