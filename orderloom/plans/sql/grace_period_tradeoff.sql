-- Per topic and grace period, the records that come after their minute and its grace have ended.
WITH arrivals AS (
    SELECT
        topic,
        time_bucket(INTERVAL 1 MINUTE, record_ts) + INTERVAL 1 MINUTE AS window_end,
        max(record_ts) OVER (
            PARTITION BY topic, partition_id ORDER BY record_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS stream_time,
        unnest([0, 10, 60, 600, 3600, 86400]) AS grace_seconds
    FROM topic_records
    WHERE record_key IS NOT NULL AND record_value IS NOT NULL
)
SELECT
    topic,
    grace_seconds,
    count(*) AS records,
    count(*) FILTER (window_end + to_seconds(grace_seconds) <= stream_time) AS dropped,
    dropped / records AS dropped_share
FROM arrivals
GROUP BY topic, grace_seconds
