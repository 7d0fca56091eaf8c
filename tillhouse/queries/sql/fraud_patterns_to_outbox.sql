WITH {shared/order_messages},
placed AS (
    SELECT * FROM order_messages
    WHERE order_id || user_id IS NOT NULL AND created_at IS NOT NULL AND kinds['total_amount'] IN ('long', 'double')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_offset) = 1
),
judged AS (
    SELECT t.order_id, t.log_offset, t.user_id, t.total_amount,
        count(*) FILTER (h.total_amount > 500 AND h.created_at >= t.created_at - 3600000) AS large_count,
        if(min(h.total_amount) < max(h.total_amount),
            (t.total_amount - avg(h.total_amount)) / stddev_pop(h.total_amount), NULL) AS z_score
    FROM placed t JOIN placed h ON h.user_id = t.user_id AND h.log_offset <= t.log_offset
        AND h.created_at BETWEEN t.created_at - 168 * 3600000 AND t.created_at
    GROUP BY t.order_id, t.log_offset, t.user_id, t.total_amount
),
alerts AS (
    SELECT *, 'RAPID_TRANSACTIONS' AS alert_type, large_count::DOUBLE AS observed FROM judged
    WHERE total_amount > 500 AND large_count >= 3
    UNION ALL
    SELECT *, 'AMOUNT_OUTLIER', z_score FROM judged WHERE round(abs(z_score), 6) > 3
)
SELECT order_id, alert_type, log_offset, user_id, total_amount, observed, 'CRITICAL' AS severity,
    '🚨 *' || alert_type || '* [Severity: CRITICAL]' || chr(10) || 'order ' || order_id || ', user ' || user_id
        AS alert_text
FROM alerts
