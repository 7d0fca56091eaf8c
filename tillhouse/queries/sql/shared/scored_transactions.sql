{shared/transactions},
scored_transactions AS (
    SELECT *, count(*) OVER week AS window_count,
        CASE WHEN min(total_amount) OVER week < max(total_amount) OVER week
            THEN (total_amount - avg(total_amount) OVER week) / stddev_pop(total_amount) OVER week
        END AS z_score
    FROM transactions
    WINDOW week AS (PARTITION BY user_id ORDER BY created_at RANGE INTERVAL 168 HOURS PRECEDING)
)
