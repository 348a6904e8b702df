-- Order records per key and minute, without those whose partition had reached a later minute.
WITH on_time AS (
    SELECT record_key, time_bucket(INTERVAL 1 MINUTE, record_ts) AS window_start
    FROM topic_records
    WHERE topic = 'order-placed' AND record_key IS NOT NULL AND record_value IS NOT NULL
    QUALIFY window_start = max(window_start) OVER (PARTITION BY partition_id ORDER BY record_offset)
)
SELECT record_key, window_start, count(*) AS order_count
FROM on_time
GROUP BY ALL
