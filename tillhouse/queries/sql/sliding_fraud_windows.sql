WITH {shared/transactions},
placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, created_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM transactions
    WHERE total_amount > 500
)
SELECT user_id, window_start, window_start + INTERVAL 60 MINUTES AS window_end,
    count(*) AS large_count, sum(total_amount) AS large_amount, max(total_amount) AS max_amount
FROM placed
GROUP BY ALL
HAVING count(*) >= 3
