SELECT customer_id AS user_id, product_id, sum(quantity)::DOUBLE AS rating, min(event_time) AS first_ordered_at
FROM ({order_event_items})
WHERE event_type = 'order.created' AND quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
