SELECT order_id, lsn, row_after.user_id, row_after.status, row_after.total_amount, epoch_ms(ts_ms) AS valid_from,
    (SELECT epoch_ms(min(ts_ms)) FROM order_changes later WHERE later.order_id = c.order_id AND later.lsn > c.lsn)
        AS valid_to,
    lsn = (SELECT max(lsn) FROM order_changes other WHERE other.order_id = c.order_id) AS is_current
FROM order_changes c
WHERE epoch_ms(ts_ms) <= TIMESTAMP '2026-02-01'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC) = 1 AND op <> 'd'
