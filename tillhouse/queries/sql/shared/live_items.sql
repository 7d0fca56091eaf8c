live_items AS (
    SELECT item_id, row_after.*, lsn FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY lsn DESC) = 1 AND op <> 'd'
)
