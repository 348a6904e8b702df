"""Replay archived records through the payment consumer logic, starting from an empty payment table.

Only two records per order affect how the others are handled: the one that opens its payment and the
one that settles it. Both are found by aggregation and joined back, so an order's records are never
processed sequentially in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from orderloom.algorithms.skew import salted_join
from orderloom.functions.messages import decode_records
from orderloom.functions.rows import is_true, alias_columns
from orderloom.functions.time import shift_timestamp
from orderloom.model import (
    IDEMPOTENCY_TTL,
    ORDER_PLACED,
    PAYMENT_INPUT_TOPICS,
    RETRYING,
    SUCCESS,
    RetryPolicy,
)
from orderloom.operators.guards import get_payment_keys
from orderloom.operators.payments import (
    action_for,
    retry_result,
    topic_for,
    winning_attempts,
)
from orderloom.session import checkpoint


def _is_order_placed() -> Column:
    return col("place.topic") == ORDER_PLACED


def _evaluate_deliveries(
    records: DataFrame,
    payments: DataFrame,
    draws: DataFrame,
    keys: DataFrame,
    policy: RetryPolicy,
) -> DataFrame:
    """Return each record's `result` if processed, and whether a stale idempotency key `blocked` it.

    A key without a successful payment was left by a rollback and stays active for its 24-hour TTL.
    """
    events = decode_records(records, *PAYMENT_INPUT_TOPICS).selectExpr(
        "struct(record_ts, topic, partition_id, record_offset) as place",
        "order_id",
        "coalesce(attempts, 0) as attempts",
    )
    order_state = (
        payments.selectExpr("order_id", "status as stored_status")
        .join(winning_attempts(draws, policy), "order_id", "full")
        .join(get_payment_keys(keys), "order_id", "full")
    )
    record_ts = col("place.record_ts")
    expiry = col("expires_at")
    is_stale = col("has_key") & ~col("stored_status").eqNullSafe(SUCCESS)
    is_active = expiry.isNull() | (
        (record_ts < expiry) & (record_ts >= shift_timestamp(expiry, -IDEMPOTENCY_TTL))
    )
    return salted_join(checkpoint(events), order_state, ["order_id"], "left").select(
        "place",
        "order_id",
        "stored_status",
        *alias_columns(
            result=retry_result(policy), blocked=is_true(is_stale & is_active)
        ),
    )


def _get_payment_milestones(deliveries: DataFrame) -> DataFrame:
    """Return the position and result of the records that `opened` and `settled` each payment."""
    unblocked = deliveries.filter("not blocked")
    milestone = struct("place", "result")
    opened = (
        unblocked.filter(_is_order_placed())
        .groupBy("order_id")
        .agg(F.min(milestone).alias("opened"))
    )
    terminal_retries = unblocked.filter(
        ~_is_order_placed() & (col("result") != RETRYING)
    )
    closed = (
        salted_join(terminal_retries, opened, ["order_id"])
        .filter("place > opened.place")
        .groupBy("order_id")
        .agg(F.min(milestone).alias("closed"))
    )
    settled = when(col("opened.result") == SUCCESS, col("opened")).otherwise(
        col("closed")
    )
    return opened.join(closed, "order_id", "left").select(
        "order_id", "opened", settled.alias("settled")
    )


def replay_deliveries(
    records: DataFrame,
    payments: DataFrame,
    draws: DataFrame,
    keys: DataFrame,
    policy: RetryPolicy,
) -> DataFrame:
    """Return the consumer's `action` and the resulting status for each order and retry record.

    `cause` explains a skip or a dead letter. An order redelivered while its payment is open would
    create a duplicate payment, which the table rejects. `replayed_status` is the order's final
    payment status after replay, for comparison with `stored_status`.
    """
    deliveries = checkpoint(
        _evaluate_deliveries(records, payments, draws, keys, policy)
    )
    position = col("place")
    opened_pos = col("opened.place")
    settled_pos = col("settled.place")
    outcome = col("settled.result")
    cause = col("cause")
    is_key_active = (outcome == SUCCESS) & (
        position["record_ts"]
        < shift_timestamp(settled_pos["record_ts"], IDEMPOTENCY_TTL)
    )
    cause_expr = (
        when(isnull("order_id"), "unreadable")
        .when(col("blocked"), "stale_key")
        .when(
            position > settled_pos,
            when(is_key_active, "live_key").otherwise("terminal_payment"),
        )
        .when(~is_true(position >= opened_pos), "no_payment")
        .when(_is_order_placed() & (position > opened_pos), "second_payment")
    )
    applied_result = when(cause.isNull(), col("result"))
    is_skipped = cause.isin("stale_key", "live_key", "terminal_payment")
    columns = alias_columns(
        action=coalesce(
            action_for(applied_result),
            when(is_skipped, "skip").otherwise("dead_letter"),
        ),
        cause=cause,
        emit_topic=topic_for(applied_result),
        status_after=when(position >= settled_pos, outcome).when(
            position >= opened_pos, RETRYING
        ),
        replayed_status=coalesce(outcome, "opened.result"),
    )
    return (
        salted_join(
            deliveries, _get_payment_milestones(deliveries), ["order_id"], "left"
        )
        .withColumn("cause", cause_expr)
        .select(
            "place.topic",
            "place.partition_id",
            "place.record_offset",
            "place.record_ts",
            "order_id",
            *columns,
            "stored_status",
        )
    )
