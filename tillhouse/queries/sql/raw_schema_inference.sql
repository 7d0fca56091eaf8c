WITH {shared/messages}
SELECT topic, name AS field_name,
    CASE
        WHEN count(DISTINCT nullif(kind, 'null')) = 1 THEN max(nullif(kind, 'null'))
        WHEN bool_and(nullif(kind, 'null') IN ('long', 'double')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) AS present_count, count(*) FILTER (kind = 'null') AS null_count
FROM fields
GROUP BY topic, name
