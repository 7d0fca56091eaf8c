trimmed_orders AS (
    SELECT * REPLACE (trim(order_id, ' ') AS order_id, trim(user_id, ' ') AS user_id)
    FROM raw_orders
    WHERE order_id IS NOT NULL
),
current_orders AS (
    SELECT *, epoch_ms(created_at)::DATE AS order_date
    FROM trimmed_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC, user_id DESC, total_amount DESC, status DESC,
            payment_method DESC, shipping_address DESC, created_at DESC
    ) = 1
)
