-- Every stored order with its payment, if it has one.
SELECT
    o.id AS order_id,
    o.customer_id,
    o.total_price,
    p.status AS payment_status,
    p.attempts,
    p.transaction_id,
    coalesce(p.status IN ('SUCCESS', 'FAILED'), false) AS is_terminal,
    epoch_us(p.created_at) - epoch_us(o.created_at) AS pickup_us
FROM stored_orders AS o
LEFT JOIN payments AS p ON p.order_id = o.id
