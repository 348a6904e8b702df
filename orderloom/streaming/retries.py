"""Delayed payment retries, queued in a table so that they do not block the consumer."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderloom.algorithms.skew import build_prefilter
from orderloom.functions.messages import decode_valid_events
from orderloom.functions.rows import alias_columns
from orderloom.functions.time import timestamp_literal
from orderloom.model import ORDER_PLACED, PAYMENT_RETRY, RetryPolicy
from orderloom.operators.guards import get_unattempted_orders, with_order_id
from orderloom.operators.payments import retry_due_at, states_at
from orderloom.session import checkpoint
from orderloom.sources.store import Change, Store, Table, add, replace
from orderloom.sources.tables import SCHEMAS
from orderloom.streaming.minima import new_minima
from orderloom.streaming.runner import StreamOptions, resolve_now, run_micro_batches

PAYMENT_STATES = Table(
    "payment_states",
    "order_id string, started_at timestamp, status string, attempts int,"
    " last_attempt_at timestamp, next_due_at timestamp",
    key=("order_id",),
)
WAITING_PAYMENTS = Table(
    "waiting_payments", "order_id string, started_at timestamp, next_due_at timestamp"
)

_RETRY_QUEUE_SCHEMA = (
    f"{SCHEMAS['topic_records']}, order_id string, attempts int, exhausted boolean,"
    " due_at timestamp"
)
WAITING_RETRIES = Table("waiting_retries", _RETRY_QUEUE_SCHEMA)
RELEASED_RETRIES = Table("released_retries", _RETRY_QUEUE_SCHEMA)


def track_payments(
    records: DataFrame,
    read_table: Callable[[str], DataFrame],
    store: Store,
    options: StreamOptions,
    policy: RetryPolicy,
    now: datetime | None = None,
) -> None:
    """Maintain the payment state of each new order, advancing pending payments as they fall due.

    `read_table` loads the payments, idempotency keys and draws by table name on every batch.
    """

    def get_due_payments() -> DataFrame:
        due_payments = store.read(WAITING_PAYMENTS).filter(
            col("next_due_at") <= timestamp_literal(resolve_now(now))
        )
        return due_payments.select("order_id", "started_at")

    def process_batch(batch: DataFrame) -> list[Change]:
        due_payments = get_due_payments()
        as_of = resolve_now(now)
        prefilter = build_prefilter(batch.union(due_payments).select("order_id"))
        payments = prefilter(read_table("payments"))
        draws = prefilter(read_table("payment_draws"))
        idempotency_keys = prefilter(with_order_id(read_table("idempotency_keys")))
        to_update = get_unattempted_orders(
            batch, payments, idempotency_keys, as_of
        ).union(due_payments)
        to_update = to_update.groupBy("order_id").agg(
            F.min("started_at").alias("started_at")
        )
        states = checkpoint(states_at(to_update, draws, policy, as_of))
        unchanged = store.read(WAITING_PAYMENTS).join(states, "order_id", "left_anti")
        unsettled = states.filter("next_due_at is not null").select(unchanged.columns)
        return [
            add(PAYMENT_STATES, states),
            replace(WAITING_PAYMENTS, unchanged.union(unsettled)),
        ]

    orders = decode_valid_events(records, ORDER_PLACED).withColumnRenamed(
        "record_ts", "started_at"
    )
    start_times = new_minima(orders, "order_id", "started_at")
    run_micro_batches(
        store,
        PAYMENT_STATES.name,
        start_times,
        process_batch,
        options,
        aggregated=True,
        due=get_due_payments,
    )


def delay_retries(
    records: DataFrame,
    store: Store,
    options: StreamOptions,
    policy: RetryPolicy,
    now: datetime | None = None,
) -> None:
    """Release each retry record after its delay, or immediately if its attempts are exhausted."""
    exhausted = col("attempts") >= policy.max_attempts
    due_at = retry_due_at(policy)
    retries = decode_valid_events(records, PAYMENT_RETRY).select(
        *records.columns,
        "order_id",
        "attempts",
        *alias_columns(exhausted=exhausted, due_at=due_at),
    )

    def is_due() -> Column:
        return col("due_at") <= timestamp_literal(resolve_now(now))

    def get_due_retries() -> DataFrame:
        return store.read(WAITING_RETRIES).filter(is_due())

    def process_batch(batch: DataFrame) -> list[Change]:
        queue = checkpoint(batch).unionByName(store.read(WAITING_RETRIES))
        is_ready = is_due()
        return [
            add(RELEASED_RETRIES, queue.filter(is_ready)),
            replace(WAITING_RETRIES, queue.filter(~is_ready)),
        ]

    run_micro_batches(
        store,
        RELEASED_RETRIES.name,
        retries,
        process_batch,
        options,
        due=get_due_retries,
    )


def read_delay_queue(store: Store) -> DataFrame:
    """Return all released and waiting retries with their `queue_state`."""
    released = store.read(RELEASED_RETRIES).withColumn("queue_state", lit("released"))
    return released.union(
        store.read(WAITING_RETRIES).withColumn("queue_state", lit("waiting"))
    )
