-- Unbroken series of 10-second buckets that are slow or failing.
WITH buckets AS (
    SELECT
        run_id,
        time_bucket(INTERVAL 10 SECOND, sent_at) AS bucket,
        count(*) AS requests,
        count(*) FILTER (http_status NOT BETWEEN 200 AND 399) AS failures,
        quantile_cont(duration_ms, 0.95) FILTER (isfinite(duration_ms)) >= 2000 AS slow,
        failures * 10 >= requests AS failing
    FROM (SELECT DISTINCT * FROM http_samples WHERE scenario = 'order_load')
    GROUP BY run_id, bucket
),
breaches AS (
    SELECT
        *,
        epoch(bucket) - 10 * row_number() OVER (PARTITION BY run_id ORDER BY bucket) AS episode
    FROM buckets
    WHERE slow OR failing
)
SELECT
    run_id,
    min(bucket) AS episode_start,
    max(bucket) + INTERVAL 10 SECOND AS episode_end,
    sum(requests)::BIGINT AS requests,
    sum(failures)::BIGINT AS failed_requests,
    (count(*) FILTER (slow))::INT AS slow_buckets,
    (count(*) FILTER (failing))::INT AS failing_buckets
FROM breaches
GROUP BY run_id, episode
