-- Each run's accepted orders per second: overall, in its best minute and in its best second.
WITH requests AS (
    SELECT DISTINCT *, epoch_us(sent_at) // 1000000 AS sent_s, http_status = 201 AS accepted
    FROM http_samples
    WHERE scenario = 'order_load'
),
counted AS (
    SELECT
        *,
        count(*) FILTER (accepted) OVER (PARTITION BY run_id, sent_s) AS in_second,
        count(*) FILTER (accepted) OVER (PARTITION BY run_id ORDER BY sent_s RANGE 59 PRECEDING)
            AS in_minute
    FROM requests
)
SELECT
    run_id,
    count(*) AS requests,
    count(*) FILTER (accepted) AS accepted_orders,
    max(sent_s) - min(sent_s) + 1 AS seconds,
    accepted_orders / seconds AS mean_rate,
    max(in_minute) / least(seconds, 60) AS sustained_rate,
    max(in_second) AS peak_rate
FROM counted
GROUP BY run_id
