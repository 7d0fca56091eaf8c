SELECT msg_key, log_offset, received_at, payload
FROM order_log
WHERE msg_key IS NOT NULL
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY msg_key) AND payload IS NOT NULL
