{shared/order_messages},
bronze AS (
    SELECT * EXCLUDE (log_offset, received_at, kinds)
    FROM order_messages
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC, user_id DESC, total_amount DESC, status DESC,
            payment_method DESC, shipping_address DESC, created_at DESC
    ) = 1
)
