"""Payment processing and payment table maintenance."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from orderloom.algorithms.skew import build_prefilter
from orderloom.jobs import charging, corrections, screening
from orderloom.model import (
    ORDER_PLACED,
    PAYMENT_INPUT_TOPICS,
    PAYMENT_RETRY,
    RetryPolicy,
)
from orderloom.operators.orders import ids_on_dead_letters, payments_of, valid_ids
from orderloom.plans import EXPORTED_AT, StreamTime, resolve_stream_time
from orderloom.session import checkpoint
from orderloom.sources.catalog import IDEMPOTENCY_KEYS, PAYMENTS, open_store
from orderloom.sources.postgres import Databases
from orderloom.sources.store import Store
from orderloom.sources.tables import read_table, read_tables
from orderloom.streaming import once, retries, services
from orderloom.streaming.runner import StreamOptions, read_record_stream


def payment_processing(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    policy: RetryPolicy = RetryPolicy(),
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Settle each open order once and return all payments, flagging those changed by this run.

    An order is open unless it has an unexpired idempotency key or a payment in SUCCESS or FAILED.
    Attempts resume from the stored count until a draw succeeds or the limit is reached. Payments,
    outbox events, keys for successful payments and dead letters are committed together. An order
    record whose amount is out of range for the payment table is dead-lettered instead of charged.
    """
    store = open_store(spark, output, data_dir, PAYMENTS, IDEMPOTENCY_KEYS)
    records, draws = read_tables(spark, data_dir, "topic_records", "payment_draws")
    charging.process_payments(store, records, draws, policy, now)
    return charging.payment_overview(store, changed_after=store.version - 1)


def payment_service_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions = StreamOptions(),
    policy: RetryPolicy = RetryPolicy(),
    now: StreamTime = None,
) -> DataFrame:
    """Settle incoming orders, write events, keys and dead letters, and return all payments.

    Applies the `payment_processing` rules to each micro-batch. `changed` flags the payments settled
    by the stream. On Kafka, a new job starts from the latest offsets.
    """
    store = open_store(spark, output, data_dir, PAYMENTS, IDEMPOTENCY_KEYS)
    records = read_record_stream(
        spark, data_dir, stream, *PAYMENT_INPUT_TOPICS, default_start="latest"
    )
    load_draws = partial(read_table, spark, data_dir, "payment_draws")
    services.settle_payments(
        records, load_draws, store, stream, policy, resolve_stream_time(now, stream)
    )
    return charging.payment_overview(store, changed_after=0)


def payment_retry_handler(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    policy: RetryPolicy = RetryPolicy(),
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Determine the action for each retry record and dead-letter the unprocessable ones.

    Each record is evaluated independently against the same table snapshot. It is skipped if its
    order is already processed, and dead-lettered if it is malformed or has no payment. The order
    fails once its attempts are exhausted; otherwise the next draw determines success or retry.
    """
    store = open_store(spark, output, data_dir, PAYMENTS, IDEMPOTENCY_KEYS)
    records, draws = read_tables(spark, data_dir, "topic_records", "payment_draws")
    return charging.handle_retries(store, records, draws, policy, now)


def payment_retry_loop(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    policy: RetryPolicy = RetryPolicy(),
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Run the retry loop for each new order, then store and return all emitted events.

    A new order has neither a payment nor an unexpired idempotency key. It emits a retry event for
    each failed attempt and then exactly one outcome, numbered by `round_no`. The payment table is
    not modified.
    """
    store = open_store(spark, output, data_dir, PAYMENTS, IDEMPOTENCY_KEYS)
    records, draws = read_tables(spark, data_dir, "topic_records", "payment_draws")
    events = charging.announce_new_orders(store, records, draws, policy, now)
    return events.drop("items", "transaction_id", "occasion")


def payment_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    order_ids: tuple[str, ...] | None = None,
    source: Databases = Databases(),
) -> DataFrame:
    """Look up payments for the given orders, defaulting to dead-lettered orders.

    Orders without a payment are included. IDs are case-insensitive UUIDs; invalid IDs are ignored.
    Explicit IDs are pushed down to the scan or database query, so only their payments are fetched.
    """
    payments = source.read(spark, data_dir, "payments")
    if order_ids is None:
        ids_df = checkpoint(
            ids_on_dead_letters(read_table(spark, data_dir, "topic_records"))
        )
        return payments_of(ids_df, build_prefilter(ids_df)(payments))
    requested_ids = valid_ids(order_ids)
    ids_df = spark.range(1).select(
        explode(lit(requested_ids).cast("array<string>")).alias("order_id")
    )
    return payments_of(ids_df, payments.filter(col("order_id").isin(requested_ids)))


def payment_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert saved rows into the payment table and return it with the action taken per order.

    The latest save of an order's payment replaces the whole row. A save with a different payment ID
    would give the order two payments, so it is rejected, counted and written to a separate table.
    """
    store = open_store(spark, output, data_dir, PAYMENTS)
    actions = corrections.upsert_payments(
        store, read_table(spark, data_dir, "payment_saves")
    )
    merged = store.read(PAYMENTS).join(actions, "order_id", "left")
    return merged.fillna({"action": "kept", "refused_saves": 0})


def payment_amount_backfill(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill zero-amount payments and report the source of each amount.

    Payments that predate the amount column have an amount of 0. The stored order is the preferred
    source, then the order's first event with an in-range amount. Payments with neither are left
    unchanged.
    """
    store = open_store(spark, output, data_dir, PAYMENTS)
    orders, records = read_tables(spark, data_dir, "stored_orders", "topic_records")
    backfilled = corrections.backfill_amounts(store, orders, records)
    return backfilled.select("id", "order_id", "status", "total_price", "amount_source")


def idempotency_key_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Remove expired and orphaned idempotency keys, add missing ones, and return each key's action.

    A rollback can leave a key that blocks an unpaid order, and a missing key forces a payment table
    lookup on every redelivery. `action` is 'kept', 'added', 'expired' or 'unbacked' (orphaned).
    """
    store = open_store(spark, output, data_dir, PAYMENTS, IDEMPOTENCY_KEYS)
    return corrections.repair_idempotency_keys(store, now)


def approx_processed_filter(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store a Bloom filter of settled orders and check placed orders against it.

    `maybe_settled` is true for every settled order, with a false positive rate of about 0.5%, so
    only flagged orders need the exact check. The filter uses about three bytes per order.
    """
    store = Store(spark, output)
    screening.store_settled_filter(store, read_table(spark, data_dir, "payments"))
    return screening.screen_orders(store, read_table(spark, data_dir, "topic_records"))


def payment_state_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions = StreamOptions(),
    policy: RetryPolicy = RetryPolicy(),
    now: StreamTime = None,
) -> DataFrame:
    """Attempt payments for incoming orders with a retry delay and return their states.

    Only orders with neither a payment nor an unexpired idempotency key are tracked. The first
    attempt occurs at the order's earliest record, and progress is evaluated as of `now`. An order
    awaiting a retry does not block other orders.
    """
    store = Store(spark, output)
    records = read_record_stream(
        spark, data_dir, stream, ORDER_PLACED, default_start="latest"
    )
    load_table = partial(read_table, spark, data_dir)
    retries.track_payments(
        records, load_table, store, stream, policy, resolve_stream_time(now, stream)
    )
    return (
        store.read(retries.PAYMENT_STATES)
        .filter("status is not null")
        .drop("started_at")
    )


def retry_delay_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions = StreamOptions(),
    policy: RetryPolicy = RetryPolicy(),
    now: StreamTime = None,
) -> DataFrame:
    """Queue incoming retries until they are due and return both released and pending retries.

    A retry is due at its record timestamp plus the retry delay, or immediately if its attempts are
    exhausted. Records are released unchanged, so consumers of the released table never have to
    sleep.
    """
    store = Store(spark, output)
    records = read_record_stream(spark, data_dir, stream, PAYMENT_RETRY)
    retries.delay_retries(
        records, store, stream, policy, resolve_stream_time(now, stream)
    )
    return retries.read_delay_queue(store).drop(
        "topic", "record_key", "record_value", "record_ts", "headers"
    )


def first_delivery_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions = StreamOptions(),
    now: StreamTime = None,
    max_lateness_days: int = once.MAX_LATENESS_DAYS,
) -> DataFrame:
    """Deduplicate incoming orders within a 24-hour window and return the retained records.

    The window starts at the retained record's timestamp; dropped duplicates do not extend it. An
    out-of-order record corrects the result. Delivery state is evicted after `max_lateness_days`,
    and a record that arrives later than that stops the stream.
    """
    store = Store(spark, output)
    max_lateness = timedelta(days=max_lateness_days)
    records = read_record_stream(spark, data_dir, stream, ORDER_PLACED)
    once.deduplicate_deliveries(
        records, store, stream, resolve_stream_time(now, stream), max_lateness
    )
    return once.FIRST_DELIVERIES.read(store)
