WITH {shared/web_messages}
SELECT log_offset, texts['session_id'] || '|' || texts['device_type'] AS rule_output
FROM web_messages
WHERE texts['event_type'] = 'checkout' AND kinds['session_id'] = 'string' AND kinds['device_type'] = 'string'
