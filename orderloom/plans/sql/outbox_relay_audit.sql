-- For every outbox row, the records that are exact copies of it.
SELECT
    o.id AS outbox_id,
    o.aggregatetype AS topic,
    count(r.topic) AS copies,
    CASE count(r.topic) WHEN 0 THEN 'missing' WHEN 1 THEN 'once' ELSE 'repeated' END AS verdict,
    min(r.record_ts) AS first_published_at,
    epoch_us(min(r.record_ts)) - epoch_us(o.createdat) AS delay_us,
    count(r.topic) = 0 AND o.createdat < TIMESTAMPTZ '2025-03-16 12:00:00+00' AS at_risk
FROM outbox_events AS o
LEFT JOIN topic_records AS r
    ON r.topic = o.aggregatetype AND r.record_key = o.aggregateid AND r.record_value = o.payload
GROUP BY o.id, o.aggregatetype, o.createdat
