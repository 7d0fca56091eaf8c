WITH {shared/order_messages},
loads (load_no, until) AS (
    VALUES (1, TIMESTAMP '2026-02-01'), (2, TIMESTAMP '2026-02-14'), (3, TIMESTAMP '9999-01-01')
),
bronze AS (
    SELECT * EXCLUDE (log_offset, received_at, kinds, until)
    FROM order_messages JOIN loads ON epoch_us(received_at) < epoch_us(until)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY load_no, order_id
        ORDER BY updated_at DESC, user_id DESC, total_amount DESC, status DESC,
            payment_method DESC, shipping_address DESC, created_at DESC
    ) = 1
),
silver AS (
    SELECT load_no, order_id, epoch_ms(created_at)::DATE AS order_date, total_amount,
        (user_id, total_amount, status, payment_method, shipping_address, created_at, updated_at) AS fields
    FROM (SELECT * REPLACE (trim(order_id, ' ') AS order_id, trim(user_id, ' ') AS user_id) FROM bronze)
    QUALIFY row_number() OVER (
        PARTITION BY load_no, order_id
        ORDER BY updated_at DESC, user_id DESC, total_amount DESC, status DESC,
            payment_method DESC, shipping_address DESC, created_at DESC
    ) = 1
)
SELECT coalesce(new.load_no, old.load_no + 1) AS load_no, coalesce(new.order_date, old.order_date) AS order_date,
    count(*) FILTER (old.order_id IS NULL) AS added,
    count(*) FILTER (old.order_id = new.order_id AND old.fields IS DISTINCT FROM new.fields) AS updated,
    count(*) FILTER (new.order_id IS NULL) AS removed,
    count(new.order_id) AS order_count, coalesce(sum(new.total_amount), 0) AS amount_sum
FROM silver AS new FULL JOIN (SELECT * FROM silver WHERE load_no < 3) AS old
    ON new.load_no = old.load_no + 1 AND new.order_id = old.order_id
    AND new.order_date IS NOT DISTINCT FROM old.order_date
GROUP BY 1, 2
HAVING added + updated + removed > 0
