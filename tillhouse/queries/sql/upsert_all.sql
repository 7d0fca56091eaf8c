WITH {shared/merge_sides}
SELECT * FROM unmatched
UNION ALL
SELECT s.*, 'updated' FROM earlier t JOIN source s ON t.order_id = s.order_id
