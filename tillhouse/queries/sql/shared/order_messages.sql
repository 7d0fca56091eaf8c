{shared/messages},
order_messages AS (
    SELECT log_offset, received_at, kinds, texts['order_id'] AS order_id, texts['user_id'] AS user_id,
        CASE WHEN kinds['total_amount'] IN ('long', 'double')
            OR regexp_full_match(texts['total_amount'], '-?[0-9]+(\.[0-9]+)?')
            THEN texts['total_amount']::DOUBLE END AS total_amount,
        texts['status'] AS status, texts['payment_method'] AS payment_method,
        texts['shipping_address'] AS shipping_address,
        if(kinds['created_at'] = 'long', try_cast(texts['created_at'] AS BIGINT), NULL) AS created_at,
        if(kinds['updated_at'] = 'long', try_cast(texts['updated_at'] AS BIGINT), NULL) AS updated_at
    FROM messages
    WHERE topic = 'orders' AND is_object
),
high_value_messages AS (
    SELECT * FROM order_messages
    WHERE total_amount > 1200 AND kinds['total_amount'] <> 'string'
        AND kinds['order_id'] IS NOT NULL AND kinds['user_id'] IS NOT NULL
)
