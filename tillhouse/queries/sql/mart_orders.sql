WITH {shared/mart_orders}
SELECT * FROM mart_orders
