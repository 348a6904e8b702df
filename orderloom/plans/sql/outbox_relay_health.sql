-- Per topic and hour, the outbox rows that were never published and the delay of the others.
WITH delays AS (
    SELECT
        o.aggregatetype AS topic,
        time_bucket(INTERVAL 1 HOUR, o.createdat) AS hour_start,
        (epoch_us(min(r.record_ts)) - epoch_us(o.createdat)) / 1000 AS ms
    FROM outbox_events AS o
    LEFT JOIN topic_records AS r
        ON r.topic = o.aggregatetype AND r.record_key = o.aggregateid AND r.record_value = o.payload
    GROUP BY o.id, o.aggregatetype, o.createdat
)
SELECT
    topic,
    hour_start,
    count(*) AS outbox_rows,
    count(*) - count(ms) AS missing_rows,
    CASE count(ms) WHEN count(*) THEN 'UP' WHEN 0 THEN 'DOWN' ELSE 'DEGRADED' END AS status,
    quantile_cont(ms, 0.5) AS med_delay_ms,
    quantile_cont(ms, 0.95) AS p95_delay_ms,
    max(ms) AS max_delay_ms
FROM delays
GROUP BY topic, hour_start
