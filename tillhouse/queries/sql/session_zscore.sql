WITH {shared/transactions},
in_session AS (
    SELECT t.*, e.session_id
    FROM transactions t JOIN raw_web_events e
        ON e.user_id = t.user_id AND epoch_ms(t.created_at) - e.timestamp_ms BETWEEN 0 AND 30 * 60000
    QUALIFY row_number() OVER (PARTITION BY order_id, lsn ORDER BY timestamp_ms DESC, session_id DESC) = 1
),
scored AS (
    SELECT *, count(*) OVER so_far AS window_count,
        CASE WHEN min(total_amount) OVER so_far < max(total_amount) OVER so_far
            THEN (total_amount - avg(total_amount) OVER so_far) / stddev_pop(total_amount) OVER so_far
        END AS z_score
    FROM in_session
    WINDOW so_far AS (PARTITION BY user_id, session_id ORDER BY created_at RANGE INTERVAL 168 HOURS PRECEDING)
)
SELECT *, coalesce(round(abs(z_score), 6) > 3, false) AS is_alert FROM scored
