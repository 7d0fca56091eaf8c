transactions AS (
    SELECT DISTINCT order_id, lsn, row_after.user_id, epoch_ms(row_after.created_at) AS created_at,
        row_after.total_amount
    FROM order_changes
    WHERE op = 'c' AND row_after.user_id IS NOT NULL AND row_after.total_amount IS NOT NULL
        AND row_after.created_at IS NOT NULL
)
