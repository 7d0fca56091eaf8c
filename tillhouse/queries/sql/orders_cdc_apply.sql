WITH {shared/live_orders}
SELECT * FROM live_orders
