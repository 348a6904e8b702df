-- Payments and their amounts by outcome, per hour, per day and overall.
WITH dated AS (
    SELECT
        *,
        time_bucket(INTERVAL 24 HOUR, created_at) AS day_start,
        time_bucket(INTERVAL 1 HOUR, created_at) AS hour_start,
        status NOT IN ('SUCCESS', 'FAILED') AS is_open
    FROM payments
)
SELECT
    CASE grouping(day_start, hour_start) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'all' END
        AS grain,
    coalesce(hour_start, day_start) AS period_start,
    count(*) FILTER (status = 'SUCCESS') AS successes,
    count(*) FILTER (status = 'FAILED') AS failures,
    count(*) FILTER (is_open) AS unsettled,
    coalesce(sum(total_price) FILTER (status = 'SUCCESS'), 0) AS revenue,
    coalesce(sum(total_price) FILTER (status = 'FAILED'), 0) AS lost_amount,
    coalesce(sum(total_price) FILTER (is_open), 0) AS unsettled_amount,
    failures / nullif(successes + failures, 0) AS failure_rate
FROM dated
GROUP BY ROLLUP (day_start, hour_start)
