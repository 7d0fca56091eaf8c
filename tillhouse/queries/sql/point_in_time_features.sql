WITH ever_owned AS (SELECT DISTINCT order_id, row_after.user_id FROM order_changes),
owned_then AS (
    SELECT request_id, order_id, row_after.total_amount
    FROM rec_requests JOIN ever_owned USING (user_id) JOIN order_changes USING (order_id)
    WHERE ts_ms * 1000 <= epoch_us(requested_at)
    QUALIFY row_number() OVER (PARTITION BY request_id, order_id ORDER BY lsn DESC) = 1
        AND op <> 'd' AND row_after.user_id = user_id
)
SELECT request_id, user_id, requested_at, count(order_id) AS total_purchases,
    coalesce(sum(total_amount), 0) AS lifetime_value
FROM rec_requests LEFT JOIN owned_then USING (request_id)
GROUP BY ALL
