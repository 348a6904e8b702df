"""Per-stage latency from order creation to customer notification."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from orderloom.algorithms.percentiles import describe
from orderloom.functions.messages import decode_valid_events
from orderloom.functions.rows import first_in_log_order, alias_columns
from orderloom.functions.time import HOUR, micros_between, period_start
from orderloom.model import ORDER_PLACED, VIEW_TOPICS
from orderloom.operators.consumers import NOTIFICATION_GROUP, with_commit_time
from orderloom.session import checkpoint

# Each stage is the interval between two consecutive timestamp columns.
STAGES = ("relay", "queue", "payment", "notification")
STAGE_TIMESTAMP_COLUMNS = (
    "created_at",
    "published_at",
    "picked_up_at",
    "settled_at",
    "notified_at",
)


def get_stage_timestamps(
    orders: DataFrame, records: DataFrame, payments: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return each stored order's `STAGE_TIMESTAMP_COLUMNS`, with null for any not yet reached."""
    is_order = col("topic") == ORDER_PLACED
    aggregations = alias_columns(
        published_at=F.min(when(is_order, col("record_ts"))),
        outcome=first_in_log_order(where=~is_order),
    )
    events = checkpoint(
        decode_valid_events(records, *VIEW_TOPICS)
        .groupBy("order_id")
        .agg(*aggregations)
    )
    outcomes = events.filter("outcome is not null").select("order_id", "outcome.*")
    notifications = with_commit_time(outcomes, commits, NOTIFICATION_GROUP)
    return (
        orders.selectExpr("id as order_id", "created_at")
        .join(
            events.withColumn("settled_at", col("outcome.record_ts")),
            "order_id",
            "left",
        )
        .join(
            payments.selectExpr("order_id", "created_at as picked_up_at"),
            "order_id",
            "left",
        )
        .join(
            notifications.selectExpr("order_id", "passed_at as notified_at"),
            "order_id",
            "left",
        )
        .select("order_id", *STAGE_TIMESTAMP_COLUMNS)
    )


def compute_hourly_stage_latency(stage_timestamps: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and waiting order counts per creation hour and stage."""
    stage_columns = [
        alias_columns(
            stage=lit(stage),
            ms=micros_between(start, end) / 1000,
            is_waiting=isnotnull(start) & isnull(end),
        )
        for stage, (start, end) in zip(STAGES, pairwise(STAGE_TIMESTAMP_COLUMNS))
    ]
    hour = period_start("created_at", HOUR).alias("hour_start")
    durations = stage_timestamps.select(
        hour, inline(array(*map(struct, stage_columns)))
    )
    group_keys = ["hour_start", "stage"]
    percentiles = {"med_ms": 0.5, "p95_ms": 0.95}
    stats = describe(
        durations, group_keys, "ms", percentiles, waiting=count_if("is_waiting")
    )
    return stats.selectExpr(
        *group_keys, "size as measured", "waiting", *percentiles, "highest as max_ms"
    )
