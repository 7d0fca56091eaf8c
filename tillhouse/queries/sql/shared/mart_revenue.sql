mart_revenue AS (
    SELECT ordered_at::DATE AS revenue_date, count(DISTINCT order_id) AS total_orders,
        sum(if(is_revenue_confirmed, amount_paid, 0)) AS net_revenue, sum(total_amount) AS gross_revenue
    FROM mart_orders
    GROUP BY ALL
)
