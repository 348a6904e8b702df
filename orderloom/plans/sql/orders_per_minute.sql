-- Order records with a value, per minute, however late they came.
SELECT
    time_bucket(INTERVAL 1 MINUTE, record_ts) AS window_start,
    time_bucket(INTERVAL 1 MINUTE, record_ts) + INTERVAL 1 MINUTE AS window_end,
    count(*) AS order_count
FROM topic_records
WHERE topic = 'order-placed' AND record_value IS NOT NULL
GROUP BY ALL
