-- Live keys without a successful payment, and recent successes without a live key.
WITH live AS (
    SELECT substr(cache_key, length('idempotency:payment:') + 1) AS order_id, expires_at
    FROM idempotency_keys
    WHERE starts_with(cache_key, 'idempotency:payment:')
        AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2025-03-17 12:00:00+00')
)
SELECT order_id, 'key_without_success' AS finding, status AS payment_status, expires_at
FROM live
LEFT JOIN payments USING (order_id)
WHERE status IS DISTINCT FROM 'SUCCESS'
UNION ALL
SELECT order_id, 'success_without_key', status, NULL
FROM payments
ANTI JOIN live USING (order_id)
WHERE status = 'SUCCESS' AND created_at > TIMESTAMPTZ '2025-03-16 12:00:00+00'
