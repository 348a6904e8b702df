-- Order records whose minute had ended by the latest time seen earlier in their partition.
WITH arrivals AS (
    SELECT
        partition_id,
        record_offset,
        record_key,
        record_ts,
        time_bucket(INTERVAL 1 MINUTE, record_ts) AS window_start,
        max(record_ts) OVER (
            PARTITION BY partition_id ORDER BY record_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS stream_time
    FROM topic_records
    WHERE topic = 'order-placed' AND record_key IS NOT NULL AND record_value IS NOT NULL
)
SELECT *, epoch_us(stream_time) - epoch_us(window_start + INTERVAL 1 MINUTE) AS late_by_us
FROM arrivals
WHERE late_by_us >= 0
