"""Order lifecycle reconstruction from events that may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    least,
    when,
    zeroifnull,
)

from orderloom.algorithms.percentiles import describe
from orderloom.functions.messages import decode_valid_events
from orderloom.functions.rows import (
    first_in_log_order,
    is_true,
    explode_matching_labels,
)
from orderloom.functions.time import HOUR, micros_between, period_start
from orderloom.model import (
    FAILED,
    LIFECYCLE_TOPICS,
    ORDER_FAILED,
    ORDER_PLACED,
    PAYMENT_PROCESSED,
    PAYMENT_RETRY,
    RETRYING,
    SUCCESS,
    VIEW_TOPICS,
    RetryPolicy,
)
from orderloom.session import checkpoint


def _event_time_for_topic(topic: str) -> Column:
    return when(col("topic") == topic, col("occurred_at"))


def _aggregate_milestones(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each order's earliest placed, paid, failed and settled times, plus `extra_aggs`."""
    orders = events.groupBy("order_id").agg(
        F.min(_event_time_for_topic(ORDER_PLACED)).alias("placed_at"),
        F.min(_event_time_for_topic(PAYMENT_PROCESSED)).alias("paid_at"),
        F.min(_event_time_for_topic(ORDER_FAILED)).alias("failed_at"),
        *extra_aggs,
    )
    return orders.withColumn("settled_at", least("paid_at", "failed_at"))


def build_order_histories(records: DataFrame) -> DataFrame:
    """Return one row per order with its placement and settlement times, retry count and state."""
    retries = count_distinct("attempts").cast("int").alias("retries")
    state = (
        when(col("paid_at") == col("settled_at"), SUCCESS)
        .when(isnotnull("settled_at"), FAILED)
        .when(col("retries") > 0, RETRYING)
        .otherwise("PLACED")
    )
    return _aggregate_milestones(
        decode_valid_events(records, *LIFECYCLE_TOPICS), retries
    ).select(
        "order_id",
        "placed_at",
        "retries",
        "settled_at",
        state.alias("order_state"),
        micros_between("placed_at", "settled_at").alias("settle_us"),
    )


def compute_hourly_settlement_latency(records: DataFrame) -> DataFrame:
    """Compute settlement latency statistics in milliseconds, grouped by order placement hour."""
    latencies = (
        _aggregate_milestones(decode_valid_events(records, *VIEW_TOPICS))
        .filter("placed_at is not null")
        .select(
            period_start("placed_at", HOUR).alias("hour_start"),
            micros_between("placed_at", "settled_at").cast("double").alias("us"),
        )
    )
    # Aggregate whole microseconds and convert to milliseconds last to avoid rounding errors.
    percentiles = {"median": 0.5, "p95": 0.95}
    summary = describe(
        latencies, ["hour_start"], "us", percentiles, placed_orders=count("*")
    )
    return summary.selectExpr(
        "hour_start",
        "placed_orders",
        "size as settled_orders",
        "mean / 1000 as avg_ms",
        "median / 1000 as med_ms",
        "p95 / 1000 as p95_ms",
        "highest / 1000 as max_ms",
    )


def find_sequence_violations(records: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Return one `violation` row per payment rule that an order's event sequence breaks."""
    orders = _aggregate_milestones(
        decode_valid_events(records, *LIFECYCLE_TOPICS),
        F.max(_event_time_for_topic(PAYMENT_RETRY)).alias("last_retry_at"),
        F.min("attempts").alias("lowest_attempt"),
        F.max("attempts").alias("highest_attempt"),
        count_distinct("attempts").alias("retries"),
        count_distinct("event_id").alias("distinct_events"),
    )
    highest_attempt = col("highest_attempt")
    is_failed = isnotnull("failed_at")
    violations = {
        "not_placed": isnull("placed_at"),
        "both_outcomes": is_failed & isnotnull("paid_at"),
        "attempt_gap": (col("lowest_attempt") != 1)
        | (highest_attempt != col("retries")),
        "over_limit": highest_attempt > policy.max_attempts,
        "failed_early": is_failed & ~is_true(highest_attempt >= policy.max_attempts),
        "retry_after_outcome": col("last_retry_at") > col("settled_at"),
    }
    return orders.select(
        "order_id",
        explode_matching_labels(violations).alias("violation"),
        "distinct_events",
    )


def build_retry_funnel(records: DataFrame) -> DataFrame:
    """Aggregate placed order counts and amounts by number of failed attempts and final outcome."""
    topic = col("topic")
    outcome = (
        when(bool_or(topic == PAYMENT_PROCESSED), SUCCESS)
        .when(bool_or(topic == ORDER_FAILED), FAILED)
        .otherwise("OPEN")
    )
    stages = checkpoint(
        decode_valid_events(records, *LIFECYCLE_TOPICS)
        .groupBy("order_id")
        .agg(
            first_in_log_order("total_price", where=topic == ORDER_PLACED).alias(
                "placed"
            ),
            zeroifnull(F.max("attempts")).alias("failed_attempts"),
            outcome.alias("outcome"),
        )
        .filter("placed is not null")
        .groupBy("failed_attempts", "outcome")
        .agg(
            count("*").alias("order_count"), F.sum("placed.total_price").alias("amount")
        )
    )
    total_orders = stages.agg(F.sum("order_count")).scalar()
    return stages.withColumn("order_share", col("order_count") / total_orders)
