settled_payments AS (
    SELECT payment_id, order_id, amount FROM raw_payments
    WHERE status = 'succeeded'
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY amount DESC, order_id DESC) = 1
)
