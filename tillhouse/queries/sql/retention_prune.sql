WITH {shared/order_messages}
SELECT 'orders' AS topic, log_offset, received_at FROM order_log
UNION ALL
SELECT 'web_events', log_offset, received_at FROM web_event_log
WHERE received_at >= TIMESTAMPTZ '2026-02-08 02:00:00+00'
UNION ALL
SELECT 'fraud_alerts', log_offset, received_at FROM high_value_messages
WHERE received_at >= TIMESTAMPTZ '2026-02-12 02:00:00+00'
