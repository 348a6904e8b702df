"""Windowed counts backed by Spark's state store.

These streams have no watermark, so a record is counted in its event-time window however late it is.
State is one row per window and grows with time, not data volume. Spark opens a state store per
shuffle partition, so keep `spark.sql.shuffle.partitions` low regardless of input size.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, window

from orderloom.model import ORDER_FAILED, ORDER_PLACED, OUTCOME_TOPICS
from orderloom.sources.store import Store, Table, add
from orderloom.streaming.runner import StreamOptions, run_micro_batches

ALERT_MIN_OUTCOMES = 5
ALERT_FAILURE_RATE = Fraction(1, 10)

MINUTE_TOTALS = Table(
    "minute_totals",
    "window_start timestamp, window_end timestamp, order_count bigint",
    key=("window_start",),
)
FAILURE_WINDOWS = Table(
    "failure_windows",
    "window_start timestamp, window_end timestamp, outcomes bigint, failures bigint,"
    " failure_rate double, is_alert boolean",
    key=("window_start",),
)

_WINDOW_BOUNDS = ["window.start as window_start", "window.end as window_end"]


def count_orders_per_minute(
    records: DataFrame, store: Store, options: StreamOptions
) -> None:
    """Maintain the count of order records per minute across all keys and partitions."""
    minute_counts = (
        records.filter((col("topic") == ORDER_PLACED) & isnotnull("record_value"))
        .groupBy(window("record_ts", "1 minute"))
        .count()
        .selectExpr(*_WINDOW_BOUNDS, "count as order_count")
    )
    _upsert_aggregates(store, MINUTE_TOTALS, minute_counts, options)


def monitor_failure_rate(
    records: DataFrame, store: Store, options: StreamOptions
) -> None:
    """Maintain the failure rate per one-hour sliding window; late records can clear `is_alert`."""
    outcomes = col("outcomes")
    failures = col("failures")
    meets_threshold = (
        failures * ALERT_FAILURE_RATE.denominator
        >= outcomes * ALERT_FAILURE_RATE.numerator
    )
    failure_rates = (
        records.filter(col("topic").isin(*OUTCOME_TOPICS))
        .groupBy(window("record_ts", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("outcomes"),
            count_if(col("topic") == ORDER_FAILED).alias("failures"),
        )
        .selectExpr(
            *_WINDOW_BOUNDS,
            "outcomes",
            "failures",
            "failures / outcomes as failure_rate"
        )
        .withColumn("is_alert", (outcomes >= ALERT_MIN_OUTCOMES) & meets_threshold)
    )
    _upsert_aggregates(store, FAILURE_WINDOWS, failure_rates, options)


def _upsert_aggregates(
    store: Store, table: Table, aggregates: DataFrame, options: StreamOptions
) -> None:
    run_micro_batches(
        store,
        table.name,
        aggregates,
        lambda batch: [add(table, batch)],
        options,
        aggregated=True,
    )
