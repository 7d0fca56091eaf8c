-- Without features_updated_at, which is the time of the run.
WITH {shared/current_orders}
SELECT user_id, count(*) AS total_purchases, sum(total_amount) AS lifetime_value,
    avg(total_amount) AS average_order_value
FROM current_orders
GROUP BY ALL
