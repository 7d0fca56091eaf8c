WITH {shared/order_messages}
SELECT log_offset, total_amount,
    '🚨 *HIGH_VALUE_TRANSACTION* [Severity: CRITICAL]' || chr(10)
        || 'order ' || coalesce(order_id, 'unknown') || ', user ' || coalesce(user_id, 'unknown') AS alert_text
FROM high_value_messages
