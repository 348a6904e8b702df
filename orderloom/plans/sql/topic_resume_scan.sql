-- The records at or after each group's position. Only the analytics read without a commit.
WITH subscriptions (group_id, topic) AS (
    VALUES
        ('payment-service', 'order-placed'),
        ('payment-service', 'payment-retry'),
        ('notification-service', 'payment-processed'),
        ('notification-service', 'order-failed'),
        ('analytics-service', 'order-placed'),
        ('analytics-service', 'payment-processed'),
        ('analytics-service', 'order-failed')
),
positions AS (
    SELECT DISTINCT ON (group_id, topic, partition_id) *
    FROM consumer_commits
    ORDER BY committed_at DESC, committed_offset DESC
)
SELECT group_id, topic, partition_id, record_offset, record_key, record_ts
FROM topic_records
JOIN subscriptions USING (topic)
LEFT JOIN positions USING (group_id, topic, partition_id)
WHERE coalesce(record_offset >= committed_offset, group_id = 'analytics-service')
