WITH {shared/mart_orders}
SELECT 'order_id_not_null' AS test_name, order_id, count(*) AS failing_rows
FROM mart_orders WHERE order_id IS NULL GROUP BY order_id
UNION ALL
SELECT 'user_id_not_null', order_id, count(*) FROM mart_orders WHERE user_id IS NULL GROUP BY order_id
UNION ALL
SELECT 'order_id_unique', order_id, count(*) FROM mart_orders GROUP BY order_id HAVING count(order_id) > 1
