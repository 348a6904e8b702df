-- Each run's latencies against those of the run before it.
WITH requests AS (
    SELECT DISTINCT * FROM http_samples WHERE scenario = 'order_load' AND isfinite(duration_ms)
),
runs AS (
    SELECT run_id, min(sent_at) AS began, quantile_cont(duration_ms, 0.95) AS p95_ms
    FROM requests
    GROUP BY run_id
),
neighbours AS (
    SELECT
        run_id,
        lag(run_id) OVER in_turn AS previous_run_id,
        p95_ms,
        lag(p95_ms) OVER in_turn AS previous_p95_ms
    FROM runs
    WINDOW in_turn AS (ORDER BY began, run_id)
    QUALIFY previous_run_id IS NOT NULL
),
gaps AS (
    SELECT
        n.*,
        count(*) FILTER (r.run_id = n.run_id) OVER so_far
            / count(*) FILTER (r.run_id = n.run_id) OVER whole
        - count(*) FILTER (r.run_id != n.run_id) OVER so_far
            / count(*) FILTER (r.run_id != n.run_id) OVER whole AS gap
    FROM neighbours AS n
    JOIN requests AS r ON r.run_id IN (n.run_id, n.previous_run_id)
    WINDOW whole AS (PARTITION BY n.run_id), so_far AS (whole ORDER BY r.duration_ms)
)
SELECT
    run_id,
    previous_run_id,
    p95_ms,
    previous_p95_ms,
    p95_ms / nullif(previous_p95_ms, 0) AS p95_ratio,
    max(abs(gap)) AS max_cdf_gap
FROM gaps
GROUP BY run_id, previous_run_id, p95_ms, previous_p95_ms
