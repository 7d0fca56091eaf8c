WITH {shared/messages},
declared (topic, place, name, accepted, required) AS (
    VALUES ('orders', 1, 'order_id', ['string'], true),
        ('orders', 2, 'user_id', ['string'], true),
        ('orders', 3, 'total_amount', ['long', 'double'], true),
        ('orders', 4, 'status', ['string'], true),
        ('orders', 5, 'payment_method', ['string'], true),
        ('orders', 6, 'shipping_address', ['string'], true),
        ('orders', 7, 'created_at', ['long'], true),
        ('orders', 8, 'updated_at', ['long'], true),
        ('web_events', 1, 'event_id', ['string'], true),
        ('web_events', 2, 'session_id', ['string'], true),
        ('web_events', 3, 'user_id', ['string'], false),
        ('web_events', 4, 'event_type', ['string'], true),
        ('web_events', 5, 'product_id', ['string'], false),
        ('web_events', 6, 'category', ['string'], false),
        ('web_events', 7, 'timestamp', ['long'], true),
        ('web_events', 8, 'ip_address', ['string'], true),
        ('web_events', 9, 'device_type', ['string'], true)
),
offences AS (
    SELECT topic, log_offset, place, name,
        CASE
            WHEN coalesce(kinds[name], 'null') = 'null' THEN if(required, 'missing', NULL)
            WHEN NOT list_contains(accepted, kinds[name]) THEN 'wrong_type'
        END AS problem
    FROM messages JOIN declared USING (topic)
    WHERE is_object AND problem IS NOT NULL
)
SELECT topic, log_offset, arg_min(problem, place) AS problem, arg_min(name, place) AS field_name
FROM offences
GROUP BY ALL
UNION ALL
SELECT topic, log_offset, 'unreadable', NULL FROM messages WHERE NOT is_object
