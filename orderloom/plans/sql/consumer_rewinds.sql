-- The commits whose offset is below that of the same group's commit before.
SELECT
    group_id,
    topic,
    partition_id,
    committed_at,
    lag(max(committed_offset)) OVER in_turn AS from_offset,
    max(committed_offset) AS to_offset,
    from_offset - to_offset AS rewound_offsets
FROM consumer_commits
GROUP BY group_id, topic, partition_id, committed_at
WINDOW in_turn AS (PARTITION BY group_id, topic, partition_id ORDER BY committed_at)
QUALIFY rewound_offsets > 0
