WITH {shared/messages},
judged AS (
    SELECT *,
        coalesce(kinds['order_id'] || kinds['user_id'] || kinds['status'] || kinds['payment_method']
            || kinds['shipping_address'] = repeat('string', 5), false) AS has_texts,
        CASE WHEN kinds['total_amount'] IN ('long', 'double')
            OR regexp_full_match(texts['total_amount'], '-?[0-9]+(\.[0-9]+)?')
            THEN texts['total_amount']::DOUBLE END AS amount,
        list_transform(['created_at', 'updated_at'], lambda name: CASE
            WHEN kinds[name] = 'long' THEN try_cast(texts[name] AS BIGINT)
            WHEN regexp_full_match(texts[name], '\d+-\d+-\d+T[\d:.]+(Z|[+-][\d:]+)')
                THEN epoch_ms(try_cast(texts[name] AS TIMESTAMPTZ))
        END) AS times
    FROM messages
    WHERE topic = 'orders' AND payload IS NOT NULL
),
letters AS (
    SELECT *, has_texts AND amount IS NOT NULL AND list_count(times) = 2 AS repaired FROM judged
    WHERE NOT coalesce(has_texts AND kinds['total_amount'] IN ('long', 'double')
        AND kinds['created_at'] = 'long' AND kinds['updated_at'] = 'long' AND list_count(times) = 2, false)
)
SELECT log_offset, msg_key, payload, if(is_object, 'schema', 'unreadable') AS cause,
    if(repaired, 'replayed', 'parked') AS outcome, if(repaired, texts['order_id'], NULL) AS order_id,
    if(repaired, amount, NULL) AS total_amount, if(repaired, times[1], NULL) AS created_at,
    if(repaired, times[2], NULL) AS updated_at
FROM letters
