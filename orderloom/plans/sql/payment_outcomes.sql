-- The records of the two outcome topics, whatever they hold.
SELECT
    CASE topic WHEN 'payment-processed' THEN 'SUCCESS' ELSE 'FAILED' END AS outcome,
    count(*) AS outcome_count,
    count(*) / sum(count(*)) OVER () AS outcome_share
FROM topic_records
WHERE topic IN ('payment-processed', 'order-failed')
GROUP BY topic
