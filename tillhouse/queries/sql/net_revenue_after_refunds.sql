WITH {shared/current_orders},
{shared/settled_payments},
refunds AS (SELECT DISTINCT * FROM raw_refunds),
days AS (
    SELECT order_date AS revenue_date, coalesce(sum(p.amount), 0) AS paid,
        coalesce(sum((SELECT sum(r.amount) FROM refunds r WHERE r.payment_id = p.payment_id)), 0) AS refunded
    FROM current_orders o LEFT JOIN settled_payments p ON o.order_id = p.order_id AND o.status = 'completed'
    GROUP BY order_date
)
SELECT revenue_date, round(paid, 2) AS confirmed_revenue, round(refunded, 2) AS refunded_amount,
    round(paid - refunded, 2) AS net_revenue
FROM days
