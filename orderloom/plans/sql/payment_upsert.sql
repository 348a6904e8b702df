-- The payment table after all saves. A stored row counts as a version older than any save.
WITH versions AS (
    SELECT NULL::BIGINT AS save_seq, * FROM payments
    UNION BY NAME
    SELECT * FROM payment_saves
),
judged AS (
    SELECT
        *,
        id = first_value(id) OVER (PARTITION BY order_id ORDER BY save_seq NULLS FIRST) AS accepted
    FROM versions
),
counted AS (
    SELECT
        *,
        bool_or(save_seq IS NULL) OVER (PARTITION BY order_id) AS was_stored,
        count(*) FILTER (NOT accepted) OVER (PARTITION BY order_id) AS refused_saves
    FROM judged
)
SELECT
    order_id, id, customer_id, transaction_id, status, attempts, created_at, total_price,
    CASE WHEN NOT was_stored THEN 'inserted' WHEN save_seq IS NULL THEN 'kept' ELSE 'updated' END
        AS action,
    refused_saves
FROM counted
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY save_seq DESC NULLS LAST) = 1
