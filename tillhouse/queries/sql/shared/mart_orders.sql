mart_orders AS (
    SELECT o.order_id, o.user_id, o.total_amount, o.status AS order_status,
        coalesce(p.amount, 0) AS amount_paid,
        coalesce(p.status, 'unpaid') AS payment_status,
        epoch_ms(o.created_at) AS ordered_at,
        coalesce(o.status = 'completed' AND p.status = 'succeeded', false) AS is_revenue_confirmed
    FROM raw_orders o LEFT JOIN raw_payments p ON o.order_id = p.order_id
)
