-- The offsets missing between neighbouring records of a partition.
SELECT
    topic,
    partition_id,
    lag(record_offset) OVER arrival + 1 AS first_missing,
    record_offset - 1 AS last_missing,
    record_offset - lag(record_offset) OVER arrival - 1 AS missing_offsets,
    lag(record_ts) OVER arrival AS before_ts,
    record_ts AS after_ts
FROM topic_records
WINDOW arrival AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY missing_offsets > 0
