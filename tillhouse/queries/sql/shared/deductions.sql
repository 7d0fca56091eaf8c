{shared/web_messages},
deductions AS (
    SELECT texts['product_id'] AS product_id, timestamp_ms
    FROM web_messages
    WHERE texts['event_type'] = 'add_to_cart'
        AND kinds['product_id'] IS NOT NULL AND kinds['timestamp'] IS NOT NULL
)
