-- DuckDB also accepts NaN, Infinity and trailing commas, so those are looked for outside the strings.
checked AS (
    SELECT *, coalesce(json_valid(payload) AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'), false) AS is_json
    FROM (SELECT 'orders' AS topic, * FROM order_log UNION ALL SELECT 'web_events', * FROM web_event_log)
),
classified AS (
    SELECT *, is_json AND regexp_matches(payload, '^\s*\{') AS is_object FROM checked
),
fields AS (
    SELECT topic, log_offset, field.key AS name, field.value ->> '$' AS text,
        CASE
            WHEN field.type IN ('BIGINT', 'UBIGINT') THEN 'long'
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type = 'OBJECT' THEN 'struct'
            ELSE lower(field.type)
        END AS kind
    FROM classified, json_each(if(is_object, payload, NULL)) AS field
    QUALIFY row_number() OVER (PARTITION BY topic, log_offset, field.key ORDER BY field.id DESC) = 1
),
messages AS (
    SELECT *
    FROM classified LEFT JOIN (
        SELECT topic, log_offset, map(list(name), list(text)) AS texts, map(list(name), list(kind)) AS kinds
        FROM fields
        GROUP BY ALL
    ) USING (topic, log_offset)
)
