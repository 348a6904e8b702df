-- What becomes of every cache entry, and the entries that recent successes lack.
WITH due AS (
    SELECT
        'idempotency:payment:' || order_id AS cache_key,
        'processed' AS cache_value,
        created_at + INTERVAL 24 HOUR AS expires_at
    FROM payments
    WHERE status = 'SUCCESS'
),
live AS (
    SELECT cache_key
    FROM idempotency_keys
    WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2025-03-17 12:00:00+00'
),
lacking AS (
    SELECT *
    FROM due
    ANTI JOIN live USING (cache_key)
    WHERE expires_at > TIMESTAMPTZ '2025-03-17 12:00:00+00'
)
SELECT *, 'added' AS action
FROM lacking
UNION ALL
SELECT
    *,
    CASE
        WHEN cache_key NOT IN (SELECT cache_key FROM live) THEN 'expired'
        WHEN starts_with(cache_key, 'idempotency:payment:')
            AND cache_key NOT IN (SELECT cache_key FROM due) THEN 'unbacked'
        ELSE 'kept'
    END
FROM idempotency_keys
ANTI JOIN lacking USING (cache_key)
