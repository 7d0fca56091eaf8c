SELECT order_id, lsn, row_after.user_id, row_after.status, row_after.total_amount,
    epoch_ms(ts_ms) AS valid_from,
    epoch_ms(lead(ts_ms) OVER versions) AS valid_to,
    lead(lsn) OVER versions IS NULL AS is_current
FROM (SELECT DISTINCT * FROM order_changes)
WINDOW versions AS (PARTITION BY order_id ORDER BY lsn)
QUALIFY op <> 'd'
