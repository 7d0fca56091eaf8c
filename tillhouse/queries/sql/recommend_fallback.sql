WITH {shared/pairs},
ranking AS (
    SELECT product_id, count(*) AS user_count,
        row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS item_rank,
        (SELECT count(DISTINCT user_id) FROM pairs) AS all_users
    FROM pairs
    GROUP BY product_id
)
SELECT request_id, item_rank, user_id, product_id, user_count,
    (10000 * user_count // all_users + 5) // 10 / 1000 AS confidence_score, 'fallback' AS serving_mode
FROM rec_requests JOIN ranking ON item_rank <= coalesce(num_recommendations, 5)
WHERE user_id NOT IN (SELECT user_id FROM pairs)
