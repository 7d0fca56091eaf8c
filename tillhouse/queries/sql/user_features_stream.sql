WITH {shared/live_orders}
SELECT user_id, count(*) AS total_purchases, sum(total_amount) AS lifetime_value,
    avg(total_amount) AS average_order_value
FROM live_orders
GROUP BY ALL
