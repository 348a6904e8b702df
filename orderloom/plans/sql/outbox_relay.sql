-- Every outbox row as the record that is published for it.
SELECT
    id AS outbox_id,
    aggregatetype AS topic,
    aggregateid AS record_key,
    payload AS record_value,
    type_name AS event_type_header
FROM outbox_events
