-- Each key's latest minute among those that began from a minute ago up to now.
WITH on_time AS (
    SELECT record_key, time_bucket(INTERVAL 1 MINUTE, record_ts) AS window_start
    FROM topic_records
    WHERE topic = 'order-placed' AND record_key IS NOT NULL AND record_value IS NOT NULL
    QUALIFY window_start = max(window_start) OVER (PARTITION BY partition_id ORDER BY record_offset)
)
SELECT record_key, window_start, count(*) AS order_count
FROM on_time
WHERE window_start
    BETWEEN TIMESTAMPTZ '2025-03-17 11:59:00+00' AND TIMESTAMPTZ '2025-03-17 12:00:00+00'
GROUP BY record_key, window_start
QUALIFY window_start = max(window_start) OVER (PARTITION BY record_key)
