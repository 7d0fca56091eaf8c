live_orders AS (
    SELECT order_id, row_after.* FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC) = 1 AND op <> 'd'
)
