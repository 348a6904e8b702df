-- Each customer's orders; the outcomes spell a word whose longest series of F is the failure run.
SELECT
    o.customer_id,
    count(*) AS order_count,
    count(*) FILTER (p.status = 'SUCCESS') AS paid_orders,
    count(*) FILTER (p.status = 'FAILED') AS failed_orders,
    coalesce(sum(o.total_price) FILTER (p.status = 'SUCCESS'), 0) AS confirmed_amount,
    min(o.created_at) AS first_order_at,
    max(o.created_at) AS last_order_at,
    length(list_max(string_split(
        string_agg(
            CASE p.status WHEN 'SUCCESS' THEN 'S' WHEN 'FAILED' THEN 'F' ELSE '' END, ''
            ORDER BY o.created_at, o.id
        ),
        'S'
    ))) AS longest_failure_run
FROM stored_orders AS o
LEFT JOIN payments AS p ON p.order_id = o.id
GROUP BY o.customer_id
