earlier AS (SELECT * FROM raw_orders WHERE updated_at IS NULL OR updated_at < epoch_ms(TIMESTAMP '2026-02-01')),
later AS (SELECT * FROM raw_orders WHERE updated_at >= epoch_ms(TIMESTAMP '2026-02-01')),
source AS (
    SELECT * FROM later
    QUALIFY order_id IS NULL OR row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC, user_id DESC, total_amount DESC, status DESC,
            payment_method DESC, shipping_address DESC, created_at DESC
    ) = 1
),
unmatched AS (
    SELECT *, 'kept' AS merge_action FROM earlier ANTI JOIN source USING (order_id)
    UNION ALL
    SELECT *, 'inserted' FROM source ANTI JOIN earlier USING (order_id)
)
