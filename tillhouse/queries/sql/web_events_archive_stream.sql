WITH {shared/web_messages}
SELECT log_offset, coalesce(epoch_ms(timestamp_ms), make_timestamp(epoch_us(received_at)))::DATE AS event_date,
    received_at, msg_key, payload
FROM web_messages
