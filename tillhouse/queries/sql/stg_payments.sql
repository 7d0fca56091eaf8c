SELECT payment_id, order_id, amount AS amount_paid, currency, status AS payment_status,
    epoch_ms(created_at) AS payment_date
FROM raw_payments
