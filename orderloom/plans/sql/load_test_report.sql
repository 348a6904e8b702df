-- Each run's order requests, judged by their 95th percentile and their failure rate.
WITH requests AS (
    SELECT DISTINCT *, CASE WHEN isfinite(duration_ms) THEN duration_ms END AS ms
    FROM http_samples
    WHERE scenario = 'order_load'
)
SELECT
    run_id,
    count(*) AS requests,
    avg((http_status NOT BETWEEN 200 AND 399)::INT) AS failure_rate,
    avg(ms) AS avg_ms,
    min(ms) AS min_ms,
    quantile_cont(ms, 0.5) AS med_ms,
    quantile_cont(ms, 0.9) AS p90_ms,
    quantile_cont(ms, 0.95) AS p95_ms,
    quantile_cont(ms, 0.99) AS p99_ms,
    max(ms) AS max_ms,
    coalesce(p95_ms < 2000, false) AS latency_ok,
    failure_rate < 0.1 AS failures_ok,
    latency_ok AND failures_ok AS passed
FROM requests
GROUP BY run_id
