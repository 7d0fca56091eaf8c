WITH {shared/transactions}
SELECT *, count(*) OVER burst AS burst_count, sum(total_amount) OVER burst AS burst_amount
FROM transactions
WHERE total_amount > 500
WINDOW burst AS (PARTITION BY user_id ORDER BY created_at RANGE INTERVAL 60 MINUTES PRECEDING)
QUALIFY burst_count >= 3
