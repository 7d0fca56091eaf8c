WITH {shared/live_items}
SELECT * FROM live_items
