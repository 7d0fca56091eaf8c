WITH {shared/mart_orders},
{shared/mart_revenue},
promised (dataset, column_name, is_there, checks) AS (
    VALUES ('mart_orders', 'order_id', true, ['present', 'type']),
        ('mart_orders', 'user_id', true, ['present', 'type']),
        ('mart_orders', 'total_amount', true, ['present', 'type']),
        ('order_events', 'order_id', true, ['present', 'type']),
        ('order_events', 'user_id', false, ['present', 'type', 'not_null']),
        ('order_events', 'total_amount', false, ['present', 'type']),
        ('mart_revenue', 'revenue_date', true, ['present', 'type']),
        ('mart_revenue', 'net_revenue', true, ['present', 'type']),
        ('mart_campaigns', 'user_id', true, ['present', 'type']),
        ('mart_campaigns', 'total_purchases', true, ['present', 'type'])
),
counted (dataset, column_name, check_name, failing_rows) AS (
    SELECT 'mart_orders', 'order_id', 'not_null', count(*) - count(order_id) FROM mart_orders
    UNION ALL SELECT 'mart_orders', 'user_id', 'not_null', count(*) - count(user_id) FROM mart_orders
    UNION ALL SELECT 'mart_orders', 'order_id', 'unique', count(*)
        FROM (SELECT 1 FROM mart_orders QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1)
    UNION ALL SELECT 'order_events', 'order_id', 'not_null', count(*) - count(order_id) FROM order_events
    UNION ALL SELECT 'order_events', 'order_id', 'unique', count(*)
        FROM (SELECT 1 FROM order_events QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1)
    UNION ALL SELECT 'mart_revenue', 'revenue_date', 'not_null', count(*) - count(revenue_date)
        FROM mart_revenue
)
SELECT *, failing_rows = 0 AS passed FROM counted
UNION ALL
SELECT dataset, column_name, unnest(checks), NULL, is_there FROM promised
