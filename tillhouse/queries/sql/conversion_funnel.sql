WITH viewed AS (
    SELECT session_id, min(timestamp_ms) AS since FROM raw_web_events WHERE event_type = 'view_item' GROUP BY ALL
),
carted AS (
    SELECT session_id, min(timestamp_ms) AS since FROM raw_web_events JOIN viewed USING (session_id)
    WHERE event_type = 'add_to_cart' AND timestamp_ms >= viewed.since
    GROUP BY ALL
),
checked_out AS (
    SELECT session_id FROM raw_web_events JOIN carted USING (session_id)
    WHERE event_type = 'checkout' AND timestamp_ms >= since
),
openings AS (
    SELECT * FROM raw_web_events
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY timestamp_ms, event_id) = 1
)
SELECT epoch_ms(timestamp_ms)::DATE AS session_date, device_type, count(*) AS session_count,
    count(*) FILTER (session_id IN (SELECT session_id FROM viewed)) AS viewed,
    count(*) FILTER (session_id IN (SELECT session_id FROM carted)) AS carted,
    count(*) FILTER (session_id IN (SELECT session_id FROM checked_out)) AS checked_out
FROM openings
GROUP BY 1, 2
