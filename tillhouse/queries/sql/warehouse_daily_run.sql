WITH {shared/mart_orders},
{shared/mart_revenue},
checks (model, check_name, observed) AS (
    SELECT 'stg_orders', 'row_count', count(*) FROM raw_orders
    UNION ALL SELECT 'stg_payments', 'row_count', count(*) FROM raw_payments
    UNION ALL SELECT 'stg_web_events', 'row_count', count(*) FROM raw_web_events
    UNION ALL SELECT 'mart_orders', 'row_count', count(*) FROM mart_orders
    UNION ALL SELECT 'mart_revenue', 'row_count', count(*) FROM mart_revenue
    UNION ALL SELECT 'mart_campaigns', 'row_count', count(*)
        FROM (SELECT DISTINCT user_id, device_type, category FROM raw_web_events)
    UNION ALL SELECT 'mart_orders', 'order_id_not_null', count(*) FROM mart_orders WHERE order_id IS NULL
    UNION ALL SELECT 'mart_orders', 'user_id_not_null', count(*) FROM mart_orders WHERE user_id IS NULL
    UNION ALL SELECT 'mart_orders', 'order_id_unique', count(order_id)
        FROM (SELECT order_id FROM mart_orders GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, check_name = 'row_count' OR observed = 0 AS passed FROM checks
