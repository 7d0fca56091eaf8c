WITH {shared/current_orders}
SELECT order_date AS batch_date, count(*) AS row_count,
    count(*) FILTER (user_id IS NULL) AS null_user_rows,
    count(*) FILTER (total_amount NOT BETWEEN 0 AND 100000) AS out_of_range_rows,
    null_user_rows + out_of_range_rows = 0 AS promoted,
    if(promoted, row_count, 0) AS published_rows
FROM current_orders
GROUP BY order_date
