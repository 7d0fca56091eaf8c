WITH {shared/current_orders},
last_changes AS (
    SELECT order_id, lsn, op, row_after.* FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC) = 1
),
tidied_changes AS (
    SELECT * REPLACE (trim(order_id, ' ') AS order_id, trim(user_id, ' ') AS user_id) FROM last_changes
    QUALIFY row_number() OVER (PARTITION BY trim(order_id, ' ') ORDER BY op <> 'd' DESC, lsn DESC) = 1
),
compared AS (
    SELECT order_id, lsn, op, lake.order_id IS NOT NULL AS in_lake, concat_ws(',',
        if(lake.user_id IS DISTINCT FROM shop.user_id, 'user_id', NULL),
        if(lake.total_amount IS DISTINCT FROM shop.total_amount, 'total_amount', NULL),
        if(lake.status IS DISTINCT FROM shop.status, 'status', NULL),
        if(lake.payment_method IS DISTINCT FROM shop.payment_method, 'payment_method', NULL),
        if(lake.shipping_address IS DISTINCT FROM shop.shipping_address, 'shipping_address', NULL),
        if(lake.created_at IS DISTINCT FROM shop.created_at, 'created_at', NULL),
        if(lake.updated_at IS DISTINCT FROM shop.updated_at, 'updated_at', NULL)) AS fields
    FROM current_orders lake FULL JOIN tidied_changes shop USING (order_id)
)
SELECT order_id,
    CASE
        WHEN op IS NULL THEN 'unknown'
        WHEN op = 'd' THEN if(in_lake, 'deleted', NULL)
        WHEN NOT in_lake THEN 'missing'
        WHEN fields <> '' THEN 'differs'
    END AS issue,
    if(issue = 'differs', fields, NULL) AS differing_fields, lsn
FROM compared
WHERE issue IS NOT NULL
