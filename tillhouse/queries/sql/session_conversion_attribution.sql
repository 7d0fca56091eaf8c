WITH {shared/current_orders}
SELECT order_id, o.user_id, total_amount, event_id, session_id, device_type, category,
    created_at - timestamp_ms AS lag_ms
FROM current_orders o LEFT JOIN raw_web_events e
    ON o.user_id = e.user_id AND timestamp_ms BETWEEN created_at - 86400000 AND created_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp_ms DESC, event_id DESC) = 1
