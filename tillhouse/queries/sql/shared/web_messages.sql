{shared/messages},
web_messages AS (
    SELECT *, if(kinds['timestamp'] = 'long', try_cast(texts['timestamp'] AS BIGINT), NULL) AS timestamp_ms
    FROM messages
    WHERE topic = 'web_events'
)
