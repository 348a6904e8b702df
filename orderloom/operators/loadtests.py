"""Latency, throughput and failure reports for load test order requests."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    lag,
    least,
    lit,
    map_contains_key,
    map_from_arrays,
    percentile_approx,
    pmod,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from orderloom.algorithms.percentiles import describe, interpolate_percentile
from orderloom.algorithms.running import (
    preceding_agg,
    group_agg,
    add_running_aggregates,
)
from orderloom.algorithms.skew import broadcast_or_salted_join
from orderloom.functions.rows import is_true, alias_columns
from orderloom.functions.strict_json import parse_strict
from orderloom.functions.time import to_micros, period_start, shift_timestamp
from orderloom.model import Thresholds
from orderloom.operators.requests import CREATED
from orderloom.session import checkpoint

ORDER_SCENARIO = "order_load"
LOAD_BAND_USERS = 50
SUSTAINED_SECONDS = 60
EPISODE_BUCKET = timedelta(seconds=10)
ESTIMATED_PERCENTILES = (50, 90, 95, 99)

# The relative rank error of `percentile_approx` is at most 1 / ESTIMATE_ACCURACY.
ESTIMATE_ACCURACY = 2000


def deduplicate_samples(samples: DataFrame, **columns: Column) -> DataFrame:
    """Project samples to the request key and `columns`, then drop duplicate rows."""
    return samples.select(
        "run_id", "vu_id", "iteration", "endpoint", *alias_columns(**columns)
    ).distinct()


def _get_order_requests(samples: DataFrame, **columns: Column) -> DataFrame:
    return deduplicate_samples(
        samples.filter(col("scenario") == ORDER_SCENARIO), **columns
    )


def _finite_duration_ms() -> Column:
    return when(F.abs("duration_ms") < float("inf"), col("duration_ms"))


def _is_failed_request() -> Column:
    return ~col("http_status").between(200, 399)


def _aggregate_request_metrics(
    requests: DataFrame, group_keys: list[str], percentiles: dict[str, float]
) -> DataFrame:
    summary = describe(
        requests,
        group_keys,
        "ms",
        percentiles,
        requests=count("*"),
        failures=count_if("failed"),
    )
    return summary.withColumn("failure_rate", col("failures") / col("requests"))


def build_run_report(samples: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compute each run's latency and failure rate and check them against the thresholds."""
    percentiles = {"med_ms": 0.5, "p90_ms": 0.9, "p95_ms": 0.95, "p99_ms": 0.99}
    requests = _get_order_requests(
        samples, ms=_finite_duration_ms(), failed=_is_failed_request()
    )
    latency_ok = is_true(col("p95_ms") < thresholds.max_p95_ms)
    failures_ok = col("failure_rate") < thresholds.max_failure_rate
    return _aggregate_request_metrics(requests, ["run_id"], percentiles).select(
        "run_id",
        "requests",
        "failure_rate",
        *alias_columns(avg_ms=col("mean"), min_ms=col("lowest")),
        *percentiles,
        *alias_columns(
            max_ms=col("highest"), latency_ok=latency_ok, failures_ok=failures_ok
        ),
        (latency_ok & failures_ok).alias("passed"),
    )


def every_run_passed(report: DataFrame) -> bool:
    return report.filter("not passed").isEmpty()


def compute_throughput(samples: DataFrame) -> DataFrame:
    """Compute each run's mean, sustained (best minute) and peak accepted orders per second.

    The window input has one row per second, so partition size scales with run duration, not traffic.
    """
    is_accepted = col("http_status") == CREATED
    minute_window = (
        Window.partitionBy("run_id")
        .orderBy("second")
        .rangeBetween(1 - SUSTAINED_SECONDS, 0)
    )
    run_seconds = F.max("second") - F.min("second") + 1
    metrics = alias_columns(
        requests=F.sum("requests"),
        accepted_orders=F.sum("orders"),
        seconds=run_seconds,
        mean_rate=F.sum("orders") / run_seconds,
        sustained_rate=F.max("in_minute") / least(run_seconds, lit(SUSTAINED_SECONDS)),
        peak_rate=F.max("orders"),
    )
    return (
        _get_order_requests(
            samples, second=unix_seconds("sent_at"), accepted=is_accepted
        )
        .groupBy("run_id", "second")
        .agg(count("*").alias("requests"), count_if("accepted").alias("orders"))
        .withColumn("in_minute", F.sum("orders").over(minute_window))
        .groupBy("run_id")
        .agg(*metrics)
    )


def summarize_response_checks(samples: DataFrame) -> DataFrame:
    """Count passes and failures per run for the response status and `orderId` checks."""
    body = parse_strict(col("response_body"), "map<string,string>")
    checks = {
        "status is 201": col("http_status") == CREATED,
        "has orderId": map_contains_key(body, "orderId"),
    }
    return (
        _get_order_requests(samples, **checks)
        .groupBy("run_id")
        .agg(
            count("*").alias("taken"), *(count_if(name).alias(name) for name in checks)
        )
        .unpivot(["run_id", "taken"], list(checks), "check_name", "passes")
        .selectExpr(
            "run_id",
            "check_name",
            "passes",
            "taken - passes as fails",
            "passes / taken as pass_rate",
        )
    )


def summarize_load_bands(samples: DataFrame) -> DataFrame:
    """Summarize latency and failures per concurrency band, comparing p95 to the run's lowest band."""
    active_users = col("active_vus")
    requests = _get_order_requests(
        samples.filter(active_users.isNotNull()),
        load_band=active_users - pmod(active_users, LOAD_BAND_USERS),
        ms=_finite_duration_ms(),
        failed=_is_failed_request(),
    )
    group_keys = ["run_id", "load_band"]
    percentiles = {"med_ms": 0.5, "p95_ms": 0.95}
    baseline_p95 = first("p95_ms").over(
        Window.partitionBy("run_id").orderBy("load_band")
    )
    p95_growth = try_divide("p95_ms", baseline_p95).alias("p95_growth")
    bands = _aggregate_request_metrics(requests, group_keys, percentiles)
    return bands.select(
        *group_keys, "requests", "failure_rate", *percentiles, p95_growth
    )


def _flag_breached_buckets(samples: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Aggregate each run into time buckets with `slow` and `failing` threshold flags.

    Comparing p95 to its threshold needs no sort, only the count of durations below the threshold
    and the nearest duration on each side of it.
    """
    requests = _get_order_requests(
        samples,
        bucket=period_start("sent_at", EPISODE_BUCKET),
        ms=_finite_duration_ms(),
        failed=_is_failed_request(),
    )
    ms, limit = col("ms"), thresholds.max_p95_ms
    nearest_below = F.max(when(ms < limit, ms))
    nearest_above = F.min(when(ms >= limit, ms))
    p95_rank_offset = (count(ms) - 1) * 0.95 - (count_if(ms < limit) - 1)
    interpolated_ms = nearest_below + (nearest_above - nearest_below) * p95_rank_offset
    failure_count = count_if("failed")
    return requests.groupBy("run_id", "bucket").agg(
        count("*").alias("requests"),
        failure_count.alias("failed_requests"),
        is_true((p95_rank_offset >= 1) | (interpolated_ms >= limit)).alias("slow"),
        (failure_count / count("*") >= thresholds.max_failure_rate).alias("failing"),
    )


def find_breach_episodes(samples: DataFrame, thresholds: Thresholds) -> DataFrame:
    """The unbroken stretches of each run whose buckets are slow or failing.

    The window sees one row per bucket, so its size follows a run's length and not its traffic.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy("run_id").orderBy("bucket"))
        .cast("bigint")
    )
    return (
        _flag_breached_buckets(samples, thresholds)
        .filter("slow or failing")
        .withColumn(
            "episode", unix_micros("bucket") - row_number * to_micros(EPISODE_BUCKET)
        )
        .groupBy("run_id", "episode")
        .agg(
            F.min("bucket").alias("episode_start"),
            shift_timestamp(F.max("bucket"), EPISODE_BUCKET).alias("episode_end"),
            F.sum("requests").alias("requests"),
            F.sum("failed_requests").alias("failed_requests"),
            count_if("slow").cast("int").alias("slow_buckets"),
            count_if("failing").cast("int").alias("failing_buckets"),
        )
        .drop("episode")
    )


def _build_paired_histograms(samples: DataFrame) -> DataFrame:
    """Count requests by duration for each run (`new`) and its previous run (`old`)."""
    histogram = checkpoint(
        _get_order_requests(samples, ms=_finite_duration_ms(), sent_at=col("sent_at"))
        .filter("ms is not null")
        .groupBy(col("run_id").alias("source"), "ms")
        .agg(count("*").alias("weight"), F.min("sent_at").alias("began"))
    )
    previous_run_id = lag("source").over(Window.orderBy("began", "source"))
    run_pairs = (
        histogram.groupBy("source")
        .agg(F.min("began").alias("began"))
        .select(col("source").alias("run_id"), previous_run_id.alias("previous_run_id"))
        .filter("previous_run_id is not null")
        .withColumn("source", explode(array("run_id", "previous_run_id")))
    )
    return (
        broadcast_or_salted_join(histogram, run_pairs, ["source"])
        .groupBy("run_id", "previous_run_id", "ms")
        .agg(
            expr("sum(if(source = run_id, weight, 0)) as new"),
            expr("sum(if(source = run_id, 0, weight)) as old"),
        )
    )


def compare_consecutive_runs(samples: DataFrame) -> DataFrame:
    """Compare each run's latency to the previous run by p95 ratio and Kolmogorov-Smirnov distance."""
    pair_keys = ["run_id", "previous_run_id"]
    cumulative_counts = add_running_aggregates(
        checkpoint(_build_paired_histograms(samples)),
        pair_keys,
        ["ms"],
        new_below=preceding_agg(F.sum, "new"),
        old_below=preceding_agg(F.sum, "old"),
        new_size=group_agg(F.sum, "new"),
        old_size=group_agg(F.sum, "old"),
    )

    def empirical_cdf(side: str) -> Column:
        return expr(f"(coalesce({side}_below, 0) + {side}) / {side}_size")

    def p95(side: str) -> Column:
        observed_ms = when(col(side) > 0, col("ms"))
        return interpolate_percentile(
            0.95, observed_ms, f"{side}_below", f"{side}_size"
        )

    new_p95, old_p95 = p95("new"), p95("old")
    return cumulative_counts.groupBy(pair_keys).agg(
        new_p95.alias("p95_ms"),
        old_p95.alias("previous_p95_ms"),
        try_divide(new_p95, old_p95).alias("p95_ratio"),
        F.max(F.abs(empirical_cdf("new") - empirical_cdf("old"))).alias("max_cdf_gap"),
    )


def estimate_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate endpoint latency percentiles with sketches, per run and overall (null `run_id`)."""
    quantiles = [percentile / 100 for percentile in ESTIMATED_PERCENTILES]
    estimates = map_from_arrays(
        lit(list(ESTIMATED_PERCENTILES)),
        percentile_approx("ms", quantiles, ESTIMATE_ACCURACY),
    )
    return (
        deduplicate_samples(samples, ms=_finite_duration_ms())
        .filter("ms is not null")
        .groupingSets([["run_id", "endpoint"], ["endpoint"]], "run_id", "endpoint")
        .agg(count("*").alias("samples"), estimates.alias("estimates"))
        .select("*", explode("estimates").alias("percentile", "estimate_ms"))
        .select("run_id", "endpoint", "percentile", "samples", "estimate_ms")
    )
