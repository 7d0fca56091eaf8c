WITH {shared/merge_sides}
SELECT * FROM unmatched
UNION ALL
SELECT t.* REPLACE (coalesce(s.status, t.status) AS status, s.updated_at AS updated_at), 'updated'
FROM earlier t JOIN source s ON t.order_id = s.order_id
