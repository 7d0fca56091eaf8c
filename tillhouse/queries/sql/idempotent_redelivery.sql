WITH {shared/order_messages}
SELECT trim(m.order_id, ' ') AS order_id, trim(user_id, ' ') AS user_id, total_amount, status, payment_method,
    shipping_address, epoch_ms(created_at) AS created_at, epoch_ms(m.updated_at) AS updated_at
FROM order_messages m
WHERE m.order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trim(m.order_id, ' ') ORDER BY m.updated_at DESC, log_offset DESC) = 1
