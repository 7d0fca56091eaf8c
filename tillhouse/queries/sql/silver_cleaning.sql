WITH {shared/current_orders}
SELECT * EXCLUDE (order_date) REPLACE (epoch_ms(created_at) AS created_at, epoch_ms(updated_at) AS updated_at)
FROM current_orders
