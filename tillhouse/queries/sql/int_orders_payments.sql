WITH {shared/mart_orders}
SELECT * EXCLUDE (ordered_at, is_revenue_confirmed), ordered_at AS created_at FROM mart_orders
