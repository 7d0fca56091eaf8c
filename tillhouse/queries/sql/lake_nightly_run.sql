-- Without features_updated_at, which is the time of the run.
WITH {shared/bronze},
silver AS (
    SELECT trim(bronze.user_id, ' ') AS user_id, total_amount
    FROM bronze
    QUALIFY row_number() OVER (
        PARTITION BY trim(order_id, ' ')
        ORDER BY updated_at DESC, trim(bronze.user_id, ' ') DESC, total_amount DESC
    ) = 1
)
SELECT user_id, count(*) AS total_purchases, sum(total_amount) AS lifetime_value,
    avg(total_amount) AS average_order_value
FROM silver
GROUP BY ALL
