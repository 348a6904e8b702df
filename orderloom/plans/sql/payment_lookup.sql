-- The payments of the orders whose ids are the keys of dead letters.
WITH asked AS (
    SELECT DISTINCT lower(record_key) AS order_id
    FROM topic_records
    WHERE ends_with(topic, '.DLT')
        AND regexp_full_match(record_key, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
)
SELECT
    order_id,
    id IS NOT NULL AS found,
    id AS payment_id,
    customer_id,
    transaction_id,
    status,
    attempts,
    created_at,
    total_price
FROM asked
LEFT JOIN payments USING (order_id)
