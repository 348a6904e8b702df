-- The control totals of the three service tables per day and category.
WITH copied (table_name, created_at, category, amount, text, id) AS (
    SELECT 'stored_orders', created_at, status, total_price, items_json, id FROM stored_orders
    UNION ALL
    SELECT 'payments', created_at, status, total_price, NULL, id FROM payments
    UNION ALL
    SELECT 'outbox_events', createdat, aggregatetype, NULL, payload, id FROM outbox_events
)
SELECT
    table_name,
    (created_at AT TIME ZONE 'UTC')::DATE AS created_day,
    category,
    count(*) AS row_count,
    sum(amount) AS amount,
    sum(strlen(text))::BIGINT AS text_bytes,
    min(id) AS min_id,
    max(id) AS max_id
FROM copied
GROUP BY ALL
