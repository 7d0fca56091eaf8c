SELECT order_id, user_id, total_amount, status AS order_status, payment_method, shipping_address,
    epoch_ms(created_at) AS created_at, epoch_ms(updated_at) AS updated_at
FROM raw_orders
