WITH {shared/current_orders},
amounts AS (
    SELECT order_date, if(total_amount BETWEEN 0 AND 100000, total_amount, NULL) AS amount
    FROM current_orders
    WHERE order_date IS NOT NULL AND total_amount IS NOT NULL
),
days AS (
    SELECT order_date, count(amount) AS order_count, count(*) - count(amount) AS out_of_range,
        avg(amount) AS mean_amount
    FROM amounts
    GROUP BY ALL
)
SELECT days.*, avg(amount) AS baseline_mean,
    CASE WHEN min(amount) < max(amount)
        THEN (mean_amount - avg(amount)) * sqrt(order_count) / stddev_pop(amount) END AS drift_score,
    coalesce(abs(drift_score) > 3, false) AS drifted
FROM days LEFT JOIN amounts ON amounts.order_date BETWEEN days.order_date - 14 AND days.order_date - 1
GROUP BY days.order_date, order_count, out_of_range, mean_amount
