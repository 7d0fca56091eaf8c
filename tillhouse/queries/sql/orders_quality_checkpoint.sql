WITH {shared/current_orders},
checked AS (
    SELECT *, count(order_id) OVER (PARTITION BY dataset, order_id) AS copies
    FROM (
        SELECT 'silver_orders' AS dataset, order_id, user_id, total_amount FROM current_orders
        UNION ALL
        SELECT 'bronze_orders', order_id, user_id, total_amount FROM raw_orders
    )
),
failures AS (
    SELECT dataset, count(copies) AS row_count,
        count(copies) FILTER (order_id IS NULL) AS order_id_not_null,
        count(copies) FILTER (user_id IS NULL) AS user_id_not_null,
        count(copies) FILTER (copies > 1) AS order_id_unique,
        count(copies) FILTER (total_amount NOT BETWEEN 0 AND 100000) AS total_amount_between
    FROM (VALUES ('silver_orders'), ('bronze_orders')) datasets (dataset) LEFT JOIN checked USING (dataset)
    GROUP BY ALL
)
SELECT dataset, rule_name, row_count, failing_rows, failing_rows = 0 AS passed,
    max(failing_rows) OVER (PARTITION BY dataset) = 0 AS suite_passed
FROM failures UNPIVOT (
    failing_rows FOR rule_name IN (order_id_not_null, user_id_not_null, order_id_unique, total_amount_between)
)
