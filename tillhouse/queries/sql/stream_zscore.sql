WITH {shared/scored_transactions}
SELECT *, 'CRITICAL' AS severity FROM scored_transactions WHERE round(abs(z_score), 6) > 3
