-- Latency and failures per band of 50 users, compared with the run's lowest band.
WITH requests AS (
    SELECT DISTINCT *, CASE WHEN isfinite(duration_ms) THEN duration_ms END AS ms
    FROM http_samples
    WHERE scenario = 'order_load' AND active_vus IS NOT NULL
),
bands AS (
    SELECT
        run_id,
        (floor(active_vus / 50) * 50)::INT AS load_band,
        count(*) AS requests,
        avg((http_status NOT BETWEEN 200 AND 399)::INT) AS failure_rate,
        quantile_cont(ms, 0.5) AS med_ms,
        quantile_cont(ms, 0.95) AS p95_ms
    FROM requests
    GROUP BY ALL
)
SELECT
    *,
    p95_ms / nullif(first_value(p95_ms) OVER (PARTITION BY run_id ORDER BY load_band), 0)
        AS p95_growth
FROM bands
