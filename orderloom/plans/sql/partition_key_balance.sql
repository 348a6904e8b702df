-- Per partition its keys, the busiest one, and those that also occur in another partition.
WITH keys AS (
    SELECT
        topic,
        partition_id,
        record_key,
        count(*) AS key_records,
        count(record_key) OVER (PARTITION BY topic, record_key) > 1 AS is_split
    FROM topic_records
    GROUP BY topic, partition_id, record_key
)
SELECT
    topic,
    partition_id,
    sum(key_records)::BIGINT AS records,
    count(record_key) AS distinct_keys,
    count(*) FILTER (is_split) AS split_keys,
    any_value(record_key ORDER BY key_records DESC, record_key) AS busiest_key,
    max(key_records) FILTER (record_key IS NOT NULL) / sum(key_records) AS busiest_share
FROM keys
GROUP BY topic, partition_id
