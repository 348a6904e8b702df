-- The outbox rows that are at most 24 hours old.
SELECT id, aggregatetype, aggregateid, type_name, payload, createdat
FROM outbox_events
WHERE createdat >= TIMESTAMPTZ '2025-03-16 12:00:00+00'
