"""Batch processing logic for the two payment consumers, with one attempt per delivery.

Each delivery sees the effects of earlier ones. Only two of an order's deliveries affect the others:
the one that creates its payment and the one that settles it. Both are found by aggregation and
joined back, so no task has to iterate over an order's deliveries.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
    zeroifnull,
)

from orderloom.algorithms.skew import salted_join
from orderloom.functions.identifiers import derived_uuid
from orderloom.functions.money import fits_table_money, to_table_money
from orderloom.functions.rows import is_true, alias_columns
from orderloom.functions.time import timestamp_literal
from orderloom.model import (
    FAILURE_REASON,
    IDEMPOTENCY_TTL,
    PAYMENT_RETRY,
    RETRYING,
    SUCCESS,
    RetryPolicy,
)
from orderloom.operators.dead_letters import letter_columns, why_unreadable
from orderloom.operators.guards import (
    is_already_processed,
    build_key_columns,
    with_idempotency_state,
)
from orderloom.operators.outbox import outbox_columns
from orderloom.operators.payments import (
    EMITTED_TOPICS,
    action_for,
    retry_result,
    topic_for,
    winning_attempts,
)
from orderloom.session import checkpoint


def _is_retry() -> Column:
    return col("topic") == PAYMENT_RETRY


def handle(
    deliveries: DataFrame,
    payments: DataFrame,
    idempotency_keys: DataFrame,
    draws: DataFrame,
    policy: RetryPolicy,
    now: datetime,
    id_seed: str,
) -> DataFrame:
    """Add each delivery's `action` and the resulting `status` of its order's payment.

    `deliveries` must be checkpointed, decoded order and retry records, ordered by a unique `turn`.
    Deliveries that trigger an attempt get a `result`, the target `payment`, and an `attempt` ID
    derived from `id_seed`.
    """
    seq = col("turn")
    result = col("result")
    opening_seq = col("opener.turn")
    candidate = struct(
        seq, "customer_id", to_table_money("total_price").alias("total_price")
    )
    first = F.min(
        when(~_is_retry() & fits_table_money("total_price"), candidate)
    ).alias("opener")
    orders = deliveries.filter("readable").groupBy("order_id").agg(first)
    stored_payments = payments.select("*", struct("*").alias("stored"))
    order_state = with_idempotency_state(
        orders, stored_payments, idempotency_keys, now, "stored"
    ).join(winning_attempts(draws, policy), "order_id", "left")

    is_stored = isnotnull("stored")
    is_eligible = when(_is_retry(), is_stored | (seq > opening_seq)).when(
        ~is_stored, seq == opening_seq
    )
    evaluated = checkpoint(
        salted_join(deliveries, order_state, ["order_id"], "left")
        .withColumn("attempts", zeroifnull("attempts"))
        .withColumn(
            "result", when(is_eligible & ~is_already_processed(), retry_result(policy))
        )
    )
    terminal_by_order = evaluated.filter(result != RETRYING).groupBy("order_id")
    settlements = terminal_by_order.agg(F.min(struct(seq, result)).alias("settled"))

    is_after_settlement = is_true(seq > col("settled.turn"))
    fallback_action = when(_is_retry(), "no_payment").otherwise("refused")
    payment_fields = alias_columns(
        id=coalesce("stored.id", derived_uuid("payment", "order_id")),
        customer_id=coalesce("stored.customer_id", "opener.customer_id"),
        created_at=coalesce("stored.created_at", timestamp_literal(now)),
        total_price=coalesce("stored.total_price", "opener.total_price"),
    )
    columns = {
        "action": when(~col("readable"), "unreadable")
        .when(is_already_processed() | is_after_settlement, "skip")
        .otherwise(coalesce(action_for(result), fallback_action)),
        "status": when(seq >= col("settled.turn"), col("settled.result"))
        .when(is_stored, col("stored.status"))
        .when((seq >= opening_seq) & ~is_already_processed(), RETRYING),
        "result": when(~is_after_settlement, result),
        "payment": struct(*payment_fields),
        "attempt": derived_uuid("attempt", lit(id_seed), to_json(seq)),
    }
    return salted_join(evaluated, settlements, ["order_id"], "left").withColumns(
        columns
    )


def _transaction_id() -> Column:
    return when(col("result") == SUCCESS, derived_uuid("transaction", "attempt"))


def _next_attempts() -> Column:
    return when(col("result") == RETRYING, col("attempts") + 1)


def build_payment_updates(handled_deliveries: DataFrame) -> DataFrame:
    """Build the updated payment rows. Only a declined attempt increments `attempts`."""
    declined_seq = when(col("result") == RETRYING, col("turn"))
    aggregations = alias_columns(
        status=max_by("status", "turn"),
        attempts=coalesce(
            max_by(_next_attempts(), declined_seq), "stored.attempts", lit(1)
        ),
        transaction_id=coalesce(F.max(_transaction_id()), "stored.transaction_id"),
    )
    per_order = handled_deliveries.filter("result is not null").groupBy(
        "order_id", "payment", "stored"
    )
    return per_order.agg(*aggregations).select("*", "payment.*")


def build_outbox_events(handled_deliveries: DataFrame, now: datetime) -> DataFrame:
    """Build one outbox row per attempt. Successful retries use values from the payment table."""
    is_successful_retry = _is_retry() & (col("result") == SUCCESS)
    payload = {
        name: when(is_successful_retry, col("payment")[name]).otherwise(col(name))
        for name in ("customer_id", "total_price")
    }
    events = handled_deliveries.filter("result is not null").select(
        "order_id",
        "items",
        "attempt",
        *alias_columns(
            topic=topic_for(col("result")), reason=lit(FAILURE_REASON), **payload
        ),
        *alias_columns(attempts=_next_attempts(), transaction_id=_transaction_id()),
    )
    return events.select(
        outbox_columns(
            EMITTED_TOPICS, timestamp_literal(now), timestamp_literal(now), "attempt"
        )
    )


def build_idempotency_keys(handled_deliveries: DataFrame, now: datetime) -> DataFrame:
    successful_attempts = handled_deliveries.filter(col("result") == SUCCESS)
    return successful_attempts.select(
        build_key_columns(timestamp_literal(now + IDEMPOTENCY_TTL))
    )


def build_dead_letter() -> Column:
    """Build the dead-letter struct `letter` for unprocessable deliveries; null for all others."""
    action = col("action")
    cause = (
        when(action == "unreadable", why_unreadable())
        .when(action == "no_payment", action)
        .when(fits_table_money("total_price"), "second_payment")
        .otherwise("amount_too_large")
    )
    is_rejected = action.isin("unreadable", "no_payment", "refused")
    return when(is_rejected, struct(*letter_columns(cause))).alias("letter")
