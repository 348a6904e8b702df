-- Per partition, the records that its topic's retention keeps and removes.
WITH judged AS (
    SELECT
        *,
        coalesce(
            retention_ms < 0
            OR epoch_us(TIMESTAMPTZ '2025-03-17 12:00:00+00') - epoch_us(record_ts)
                <= retention_ms::HUGEINT * 1000,
            true
        ) AS stays
    FROM topic_records
    LEFT JOIN topic_settings USING (topic)
)
SELECT
    topic,
    partition_id,
    count(*) FILTER (stays) AS kept_records,
    count(*) FILTER (NOT stays) AS expired_records,
    min(record_offset) FILTER (stays) AS first_kept_offset,
    min(record_ts) FILTER (stays) AS oldest_kept_at
FROM judged
GROUP BY ALL
