WITH {shared/order_messages}
SELECT * EXCLUDE (received_at, kinds) FROM order_messages
