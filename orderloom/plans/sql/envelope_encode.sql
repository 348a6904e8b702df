-- Successful payments as envelopes; a missing transaction makes the whole value null.
SELECT
    order_id AS record_key,
    '{"eventId":' || to_json(id)
    || ',"eventType":"payment-processed","occurredAt":"'
    || strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')
    || '","payload":{"orderId":' || to_json(order_id)
    || ',"transactionId":' || to_json(transaction_id)
    || ',"customerId":' || to_json(customer_id)
    || ',"totalPrice":' || total_price
    || '},"schemaVersion":1}' AS record_value
FROM payments
WHERE status = 'SUCCESS'
