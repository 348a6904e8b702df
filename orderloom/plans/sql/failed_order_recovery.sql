-- Each failed order with its customer's first paid order of the following 24 hours.
WITH settled AS (
    SELECT o.id, o.customer_id, o.total_price, epoch_us(o.created_at) AS created_us, p.status
    FROM stored_orders AS o
    JOIN payments AS p ON p.order_id = o.id
)
SELECT
    lost.id AS order_id,
    lost.customer_id,
    lost.total_price AS lost_amount,
    paid.id AS recovery_order_id,
    paid.total_price AS recovery_amount,
    paid.created_us - lost.created_us AS gap_us
FROM settled AS lost
LEFT JOIN (SELECT * FROM settled WHERE status = 'SUCCESS') AS paid
    ON paid.customer_id = lost.customer_id
    AND paid.created_us > lost.created_us
    AND paid.created_us <= lost.created_us + 86400000000
WHERE lost.status = 'FAILED'
QUALIFY row_number() OVER (PARTITION BY lost.id ORDER BY paid.created_us, paid.id) = 1
