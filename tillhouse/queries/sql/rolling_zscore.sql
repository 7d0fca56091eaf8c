WITH {shared/scored_transactions}
SELECT *, coalesce(round(abs(z_score), 6) > 3, false) AS is_alert FROM scored_transactions
