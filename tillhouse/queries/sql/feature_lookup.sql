WITH {shared/current_orders}
SELECT request_id, user_id, total_purchases, lifetime_value
FROM rec_requests LEFT JOIN (
    SELECT user_id, count(*) AS total_purchases, sum(total_amount) AS lifetime_value
    FROM current_orders
    GROUP BY ALL
) USING (user_id)
