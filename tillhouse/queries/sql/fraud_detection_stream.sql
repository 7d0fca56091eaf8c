WITH {shared/order_messages}
SELECT 'HIGH_VALUE_TRANSACTION' AS alert_type, order_id, user_id, total_amount, 'CRITICAL' AS severity
FROM high_value_messages
