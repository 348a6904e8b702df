"""Sessionize customer orders and detect bursts of orders placed in quick succession.

Event time is bucketed into slots the length of the session gap, so a slot never spans two sessions.
Each slot's order counts are grouped by the slot in which the order previously appeared. A session's
distinct orders are those with no previous appearance in that session, which holds even when late
records extend or merge sessions. A micro-batch therefore only needs to read the history of its own
orders and the slot totals of the affected sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when

from orderloom.algorithms.skew import salted_join
from orderloom.functions.messages import decode_valid_events
from orderloom.functions.rows import is_true
from orderloom.functions.time import (
    min_time_subquery,
    to_micros,
    micros_between,
    period_start,
    shift_timestamp,
    utc_date,
)
from orderloom.model import ORDER_PLACED
from orderloom.session import checkpoint
from orderloom.sources.ledger import Ledger
from orderloom.sources.store import Change, Store, Table, add
from orderloom.streaming.runner import StreamOptions, run_micro_batches

SESSION_GAP = timedelta(minutes=10)
BURST_MIN_ORDERS = 3

ORDER_SLOTS = Table(
    "order_slots", "customer_id string, order_id string, slot timestamp"
)
SLOT_TOTALS = Table(
    "slot_totals",
    "customer_id string, slot timestamp, previous_slot timestamp, first_at timestamp,"
    " last_at timestamp, deliveries bigint, orders bigint",
)
SESSIONS = Ledger(
    "customer_sessions",
    time="session_end",
    customer_id="string",
    session_start="timestamp",
    session_end="timestamp",
    order_count="bigint",
    deliveries="bigint",
)

_ORDER_KEY = ["customer_id", "order_id"]
_SLOT_KEY = ["customer_id", "slot"]


def track_customer_sessions(
    records: DataFrame, store: Store, options: StreamOptions
) -> None:
    """Maintain all sessions, recomputing from each customer's earliest affected session onward."""
    orders = decode_valid_events(records, ORDER_PLACED).select(*_ORDER_KEY, "record_ts")

    def process_batch(batch: DataFrame) -> list[Change]:
        batch_slots = checkpoint(
            batch.groupBy(
                *_ORDER_KEY, period_start("record_ts", SESSION_GAP).alias("slot")
            ).agg(
                F.min("record_ts").alias("first_at"),
                F.max("record_ts").alias("last_at"),
                count("*").alias("deliveries"),
            )
        )
        stored_slots = store.lookup(ORDER_SLOTS, batch_slots.select(_ORDER_KEY))
        deltas = checkpoint(_compute_slot_deltas(batch_slots, stored_slots))
        affected_sessions, totals = _get_affected_sessions(store, batch_slots)
        return [
            add(
                ORDER_SLOTS,
                batch_slots.join(stored_slots, stored_slots.columns, "left_anti"),
            ),
            add(SLOT_TOTALS, deltas, day=utc_date("slot")),
            SESSIONS.correct(affected_sessions, _sessionize(totals.union(deltas))),
        ]

    run_micro_batches(store, SESSIONS.table.name, orders, process_batch, options)


def get_burst_sessions(store: Store) -> DataFrame:
    """Return the stored sessions with at least `BURST_MIN_ORDERS` distinct orders."""
    return SESSIONS.read(store).filter(col("order_count") >= BURST_MIN_ORDERS)


def _get_affected_sessions(
    store: Store, batch_slots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return sessions not closed before the customer's earliest new record, and their totals."""
    cutoffs = batch_slots.groupBy("customer_id").agg(
        shift_timestamp(F.min("first_at"), -SESSION_GAP).alias("reach")
    )
    recent = SESSIONS.lookup(
        store, cutoffs.select("customer_id"), min_time_subquery(cutoffs, "reach")
    )
    affected = checkpoint(
        recent.join(cutoffs, "customer_id").filter("session_end > reach")
    )
    starts = affected.groupBy("customer_id").agg(
        period_start(F.min("session_start"), SESSION_GAP).alias("since")
    )
    slot_filter = col("slot") >= min_time_subquery(starts, "since")
    totals = store.lookup(SLOT_TOTALS, starts.select("customer_id"), slot_filter)
    return affected, totals.join(starts, "customer_id").filter("slot >= since").drop(
        "since"
    )


def _compute_slot_deltas(batch_slots: DataFrame, stored_slots: DataFrame) -> DataFrame:
    """Return deltas to the slot totals: the batch orders' new counts minus their old counts."""
    previous_slot = lag("slot").over(Window.partitionBy(_ORDER_KEY).orderBy("slot"))

    def with_signed_counts(slots: DataFrame, sign: int) -> DataFrame:
        return slots.withColumns({"previous_slot": previous_slot, "orders": lit(sign)})

    return (
        with_signed_counts(
            batch_slots.join(stored_slots, stored_slots.columns, "full"), 1
        )
        .unionByName(with_signed_counts(stored_slots, -1), allowMissingColumns=True)
        .groupBy(*_SLOT_KEY, "previous_slot")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("orders").alias("orders"),
        )
    )


def _sessionize(totals: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap_us = micros_between(lag("last_at").over(customer_window), "first_at")
    sessions = (
        totals.groupBy(_SLOT_KEY)
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn(
            "opening", when(~is_true(gap_us < to_micros(SESSION_GAP)), col("first_at"))
        )
        .select(
            *_SLOT_KEY, F.max("opening").over(customer_window).alias("session_start")
        )
    )
    seen_in_session = is_true(
        col("previous_slot") >= period_start("session_start", SESSION_GAP)
    )
    return (
        salted_join(totals, sessions, _SLOT_KEY)
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum(when(~seen_in_session, col("orders"))).alias("order_count"),
            F.sum("deliveries").alias("deliveries"),
        )
    )
