-- The hours, starting every 15 minutes, in which at least a tenth of five or more outcomes failed.
WITH windowed AS (
    SELECT
        topic,
        time_bucket(INTERVAL 15 MINUTE, record_ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM topic_records
    WHERE topic IN ('payment-processed', 'order-failed')
)
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS outcomes,
    count(*) FILTER (topic = 'order-failed') AS failures,
    failures / outcomes AS failure_rate
FROM windowed
GROUP BY window_start
HAVING outcomes >= 5 AND failures * 10 >= outcomes
