-- The lag at every commit, summarised per group, topic and hour.
WITH ends AS (
    SELECT
        topic,
        partition_id,
        record_ts,
        max(max(record_offset)) OVER (PARTITION BY topic, partition_id ORDER BY record_ts) + 1
            AS end_offset
    FROM topic_records
    GROUP BY topic, partition_id, record_ts
),
lags AS (
    SELECT c.*, greatest(e.end_offset - c.committed_offset, 0) AS behind
    FROM (SELECT DISTINCT * FROM consumer_commits) AS c
    ASOF LEFT JOIN ends AS e
        ON c.topic = e.topic AND c.partition_id = e.partition_id AND c.committed_at >= e.record_ts
)
SELECT
    group_id,
    topic,
    time_bucket(INTERVAL 1 HOUR, committed_at) AS hour_start,
    count(*) AS commits,
    max(behind) AS max_lag,
    avg(behind) AS avg_lag,
    first(partition_id ORDER BY behind DESC, partition_id) AS worst_partition
FROM lags
GROUP BY ALL
