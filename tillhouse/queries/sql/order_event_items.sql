WITH numbered AS (
    SELECT *, unnest(if(len(line_items) > 0, generate_series(1, len(line_items)), [0]))::INT AS item_no
    FROM (SELECT DISTINCT * FROM order_events)
)
SELECT event_id, item_no, event_type,
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
        THEN try_cast(event_time AS TIMESTAMPTZ) END AS event_time,
    customer_id, order_id, currency,
    line_items[item_no].product_id AS product_id,
    line_items[item_no].quantity AS quantity,
    line_items[item_no].unit_price AS unit_price,
    quantity * unit_price AS line_amount
FROM numbered
