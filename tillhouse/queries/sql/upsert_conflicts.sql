WITH {shared/merge_sides},
counted AS (
    SELECT order_id, count(*) AS source_rows, count(DISTINCT later) AS source_versions,
        (SELECT count(*) FROM earlier WHERE earlier.order_id = later.order_id) AS target_rows
    FROM later
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, if(target_rows > 0, 'ambiguous_match', 'duplicate_insert') AS conflict,
    source_rows, source_versions, target_rows
FROM counted
WHERE source_rows > 1
