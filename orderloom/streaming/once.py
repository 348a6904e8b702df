"""Streaming jobs that deduplicate by order, keeping each order's earliest record."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, unix_micros

from orderloom.algorithms.quiet_periods import throttle_rows
from orderloom.functions.messages import decode_valid_events
from orderloom.functions.money import EVENT_MONEY
from orderloom.functions.time import (
    DAY,
    EPOCH,
    HOUR,
    MICROSECOND,
    min_time_subquery,
    timestamp_literal,
    period_start,
    shift_timestamp,
    utc_date,
)
from orderloom.jobs.retention import delete_expired_rows
from orderloom.model import IDEMPOTENCY_TTL, ORDER_PLACED, PAYMENT_PROCESSED
from orderloom.session import checkpoint
from orderloom.sources.ledger import Ledger
from orderloom.sources.store import Change, Store, Table, add
from orderloom.streaming.minima import new_minima
from orderloom.streaming.runner import StreamOptions, resolve_now, run_micro_batches

# Matches the longest topic retention period.
MAX_LATENESS_DAYS = 30

FIRST_DELIVERIES = Ledger(
    "first_deliveries",
    time="expires_at",
    partition_id="bigint",
    record_offset="bigint",
    order_id="string",
    record_ts="timestamp",
    expires_at="timestamp",
)
RECENT_DELIVERIES = Table(
    "recent_deliveries",
    "order_id string, record_ts timestamp, partition_id bigint, record_offset bigint",
)
_EVICTION_CUTOFF_KEY = "recent_deliveries.forgotten_before"

COUNTED_PAYMENTS = Table(
    "counted_payments",
    "order_id string, counted struct<record_ts:timestamp,partition_id:bigint,"
    f"record_offset:bigint,total_price:{EVENT_MONEY}>",
    key=("order_id",),
)
HOURLY_REVENUE = Table(
    "hourly_revenue",
    f"hour_start timestamp, paid_orders bigint, revenue {EVENT_MONEY}",
    key=("hour_start",),
    additive=True,
)


def deduplicate_deliveries(
    records: DataFrame,
    store: Store,
    options: StreamOptions,
    now: datetime | None = None,
    max_lateness: timedelta = timedelta(days=MAX_LATENESS_DAYS),
    ttl: timedelta = IDEMPOTENCY_TTL,
) -> None:
    """Emit an order's first delivery and drop duplicates for `ttl`, regardless of arrival order.

    Each batch recomputes its orders from their earliest new record onward, so a late record
    supersedes an emitted one with a later timestamp. Entries that had expired by then are not read.
    """
    columns = ["order_id", "record_ts", "partition_id", "record_offset"]

    def process_batch(batch: DataFrame) -> list[Change]:
        incoming = checkpoint(batch)
        _evict_old_deliveries(store, incoming, resolve_now(now), max_lateness)
        order_ids = incoming.select("order_id")
        since = min_time_subquery(incoming, "record_ts")
        starts = incoming.groupBy("order_id").agg(F.min("record_ts").alias("since"))
        emitted = FIRST_DELIVERIES.lookup(store, order_ids, since).join(
            starts, "order_id"
        )
        stored = store.lookup(RECENT_DELIVERIES, order_ids, col("record_ts") >= since)
        to_replay = (
            stored.join(starts, "order_id").filter("record_ts >= since").select(columns)
        )

        deliveries = incoming.union(to_replay).selectExpr(
            "order_id", "struct(record_ts as at, partition_id, record_offset) as place"
        )
        unexpired = emitted.filter("record_ts < since and since < expires_at")
        deduplicated = (
            throttle_rows(
                deliveries, "order_id", unexpired.select("order_id", "expires_at"), ttl
            )
            .select(
                "order_id",
                "place.*",
                shift_timestamp("place.at", ttl).alias("expires_at"),
            )
            .withColumnRenamed("at", "record_ts")
        )
        return [
            FIRST_DELIVERIES.correct(
                emitted.filter("record_ts >= since"), deduplicated
            ),
            add(RECENT_DELIVERIES, incoming, day=utc_date("record_ts")),
        ]

    deliveries = decode_valid_events(records, ORDER_PLACED).select(columns)
    run_micro_batches(
        store, FIRST_DELIVERIES.table.name, deliveries, process_batch, options
    )


def _evict_old_deliveries(
    store: Store, batch: DataFrame, now: datetime, max_lateness: timedelta
) -> None:
    """Evict whole days of deliveries more than `max_lateness` older than both the batch and `now`.

    Using the earlier of the two stops a producer with a fast clock from evicting state too soon.
    """
    reference_ts = least(F.min("record_ts"), timestamp_literal(now))
    cutoff = period_start(shift_timestamp(reference_ts, -max_lateness), DAY)
    oldest_us, cutoff_us = batch.agg(
        *map(unix_micros, (F.min("record_ts"), cutoff))
    ).first()
    if oldest_us is None or not store.folders(RECENT_DELIVERIES):
        return
    prev_cutoff_us = store.progress.get(_EVICTION_CUTOFF_KEY)
    if prev_cutoff_us is not None and oldest_us < prev_cutoff_us:
        raise ValueError(
            f"a record is older than {EPOCH + prev_cutoff_us * MICROSECOND}, before which deliveries"
            " are forgotten; start a new output that allows more lateness"
        )
    if prev_cutoff_us is None or cutoff_us > prev_cutoff_us:
        delete_expired_rows(
            store,
            RECENT_DELIVERIES,
            lambda df: df.withColumn("kept_until", col("record_ts")),
            EPOCH + cutoff_us * MICROSECOND,
            progress={_EVICTION_CUTOFF_KEY: cutoff_us},
        )


def aggregate_deduplicated_revenue(
    records: DataFrame, store: Store, options: StreamOptions
) -> None:
    """Maintain hourly revenue, counting only each order's first payment record in log order.

    If an earlier record arrives late, the previously counted one is retracted from its hour.
    """
    payments = decode_valid_events(records, PAYMENT_PROCESSED).selectExpr(
        "order_id",
        "struct(record_ts, partition_id, record_offset, total_price) as record",
    )

    def process_batch(batch: DataFrame) -> list[Change]:
        # A superseded record is never older than its replacement, so older files can be skipped.
        time_filter = col("counted.record_ts") >= min_time_subquery(
            batch, "record.record_ts"
        )
        counted_payments = store.lookup(
            COUNTED_PAYMENTS, batch.select("order_id"), time_filter
        )
        changed = checkpoint(
            batch.withColumnRenamed("record", "first")
            .join(counted_payments, "order_id", "left")
            .filter("counted is null or first < counted")
        )
        deltas = (
            changed.selectExpr("stack(2, 1, first, -1, counted) as (sign, record)")
            .filter("record is not null")
            .groupBy(period_start("record.record_ts", HOUR).alias("hour_start"))
            .agg(
                F.sum("sign").alias("paid_orders"),
                expr("sum(sign * record.total_price) as revenue"),
            )
        )
        return [
            add(COUNTED_PAYMENTS, changed.selectExpr("order_id", "first as counted")),
            add(HOURLY_REVENUE, deltas),
        ]

    first_payments = new_minima(payments, "order_id", "record")
    run_micro_batches(
        store,
        HOURLY_REVENUE.name,
        first_payments,
        process_batch,
        options,
        aggregated=True,
    )
