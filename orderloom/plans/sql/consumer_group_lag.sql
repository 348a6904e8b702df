-- Each group's latest commit per partition against the records that the partition holds.
WITH positions AS (
    SELECT DISTINCT ON (group_id, topic, partition_id) *
    FROM consumer_commits
    ORDER BY committed_at DESC, committed_offset DESC
)
SELECT
    group_id,
    topic,
    partition_id,
    committed_offset,
    max(record_offset) + 1 AS end_offset,
    max(record_offset) + 1 - committed_offset AS offset_lag,
    count(*) FILTER (record_offset >= committed_offset) AS unread_records,
    min(record_ts) FILTER (record_offset >= committed_offset) AS oldest_unread_at,
    count(*) FILTER (
        record_offset >= committed_offset
        AND retention_ms >= 0
        AND epoch_us(TIMESTAMPTZ '2025-03-17 12:00:00+00') - epoch_us(record_ts)
            > retention_ms::HUGEINT * 1000
    ) AS expired_unread
FROM positions
LEFT JOIN topic_records USING (topic, partition_id)
LEFT JOIN topic_settings USING (topic)
GROUP BY group_id, topic, partition_id, committed_offset
