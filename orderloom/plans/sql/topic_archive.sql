-- What the archive holds per topic, partition and day.
SELECT
    topic,
    partition_id,
    (record_ts AT TIME ZONE 'UTC')::DATE AS record_day,
    count(*) AS records,
    count(*) - count(record_key) AS null_keys,
    count(*) - count(record_value) AS null_values,
    coalesce(sum(strlen(record_value)), 0)::BIGINT AS value_bytes,
    coalesce(sum(len(headers)), 0)::BIGINT AS header_count,
    min(record_offset) AS min_offset,
    max(record_offset) AS max_offset
FROM topic_records
GROUP BY ALL
