SELECT *,
    CASE
        WHEN created_at < epoch_ms(TIMESTAMP '2026-02-01') THEN 1
        WHEN created_at < epoch_ms(TIMESTAMP '2026-02-08') THEN 2
        ELSE 3
    END AS sync_no
FROM (
    SELECT 'charges' AS stream_name, payment_id AS record_id, amount, currency, created_at FROM raw_payments
    UNION ALL
    SELECT 'refunds', refund_id, amount, currency, created_at FROM raw_refunds
)
