SELECT event_id, product_id, session_id, user_id, epoch_ms(timestamp_ms) AS added_at,
    row_number() OVER (PARTITION BY product_id ORDER BY timestamp_ms, event_id) - opening_quantity AS units_short
FROM (SELECT DISTINCT * FROM raw_web_events WHERE event_type = 'add_to_cart')
JOIN product_stock USING (product_id)
QUALIFY units_short > 0
