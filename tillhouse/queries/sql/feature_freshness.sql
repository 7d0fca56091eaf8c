WITH {shared/current_orders},
stored AS (
    SELECT user_id, count(*) AS stored_purchases, coalesce(sum(total_amount), 0) AS stored_value
    FROM (
        SELECT * FROM trimmed_orders
        WHERE updated_at < epoch_ms(TIMESTAMP '2026-02-08')
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY updated_at DESC, user_id DESC, total_amount DESC
        ) = 1
    )
    GROUP BY ALL
),
present AS (
    SELECT user_id, count(*) AS current_purchases, coalesce(sum(total_amount), 0) AS current_value
    FROM current_orders
    GROUP BY ALL
)
SELECT user_id,
    CASE
        WHEN stored_purchases IS NULL THEN 'missing'
        WHEN current_purchases IS NULL THEN 'orphaned'
        WHEN stored_purchases <> current_purchases OR abs(stored_value - current_value) > 0.005 THEN 'stale'
    END AS state,
    stored_purchases, current_purchases, stored_value, current_value
FROM stored FULL JOIN present USING (user_id)
WHERE user_id IS NOT NULL AND state IS NOT NULL
