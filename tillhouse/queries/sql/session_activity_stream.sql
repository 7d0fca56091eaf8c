WITH {shared/web_messages}
SELECT texts['session_id'] AS session_id, texts['device_type'] AS device, true AS active
FROM web_messages
WHERE kinds['session_id'] IS NOT NULL AND kinds['device_type'] IS NOT NULL
