"""Audits of the payment table, its idempotency cache and its published events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    struct,
    when,
)

from orderloom.functions.messages import decode_valid_events
from orderloom.functions.rows import (
    first_in_log_order,
    is_true,
    explode_matching_labels,
)
from orderloom.functions.time import timestamp_literal
from orderloom.model import (
    FAILED,
    IDEMPOTENCY_TTL,
    ORDER_FAILED,
    ORDER_PLACED,
    OUTCOME_TOPICS,
    PAYMENT_PROCESSED,
    PAYMENT_RETRY,
    SUCCESS,
    TERMINAL_STATUSES,
    RetryPolicy,
)
from orderloom.operators.guards import (
    is_already_processed,
    is_terminal,
    get_unexpired_keys,
    get_payment_statuses,
    with_idempotency_state,
)

STUCK_AFTER = timedelta(minutes=5)
RETRY_TOPIC_RETENTION = timedelta(hours=24)


def find_unprocessed_orders(
    records: DataFrame, payments: DataFrame, cache_entries: DataFrame, now: datetime
) -> DataFrame:
    """Return placed orders with neither an unexpired idempotency key nor a settled payment."""
    orders = (
        decode_valid_events(records, ORDER_PLACED)
        .groupBy("order_id")
        .agg(
            first_in_log_order("customer_id", "total_price").alias("first"),
            count("*").alias("deliveries"),
        )
    )
    unprocessed_orders = with_idempotency_state(
        orders, payments, cache_entries, now
    ).filter(~is_already_processed())
    return unprocessed_orders.selectExpr(
        "order_id",
        "first.customer_id",
        "first.total_price",
        "first.record_ts as first_seen_at",
        "deliveries",
        "payment_status",
    )


def find_redelivered_orders(
    records: DataFrame, payments: DataFrame, cache_entries: DataFrame, now: datetime
) -> DataFrame:
    """Return orders with multiple message deliveries and the `guard` that would apply to the next."""
    orders = (
        decode_valid_events(records, ORDER_PLACED)
        .groupBy("order_id")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("event_id").alias("distinct_events"),
            F.min("record_ts").alias("first_seen_at"),
            F.max("record_ts").alias("last_seen_at"),
        )
        .filter("deliveries > 1")
    )
    guard = (
        when(col("has_key"), "key")
        .when(is_terminal(), "terminal")
        .when(isnotnull("payment_status"), "in_flight")
        .otherwise("none")
    )
    return with_idempotency_state(orders, payments, cache_entries, now).select(
        *orders.columns, guard.alias("guard")
    )


def find_stuck_payments(
    payments: DataFrame, records: DataFrame, policy: RetryPolicy, now: datetime
) -> DataFrame:
    """Return unsettled payments older than `STUCK_AFTER`, each classified by `cause`."""
    unsettled = payments.filter(~col("status").isin(*TERMINAL_STATUSES))
    overdue = unsettled.filter(col("created_at") < timestamp_literal(now - STUCK_AFTER))
    retries = (
        decode_valid_events(records, PAYMENT_RETRY)
        .groupBy("order_id", "attempts")
        .agg(F.max("record_ts").alias("last_retry_at"))
    )
    cause = (
        when(col("attempts") >= policy.max_attempts, "exhausted")
        .when(isnull("last_retry_at"), "no_retry_event")
        .when(
            col("last_retry_at") < timestamp_literal(now - RETRY_TOPIC_RETENTION),
            "retry_expired",
        )
        .otherwise("waiting")
    )
    return overdue.join(retries, ["order_id", "attempts"], "left").select(
        "order_id",
        "status",
        "attempts",
        "total_price",
        "last_retry_at",
        cause.alias("cause"),
    )


def find_key_mismatches(
    cache_entries: DataFrame, payments: DataFrame, now: datetime
) -> DataFrame:
    """Find unexpired keys that block unpaid orders, and recent successful payments missing a key."""
    has_key = isnotnull("has_key")
    is_paid = col("payment_status").eqNullSafe(SUCCESS)
    is_recent = col("created_at") > timestamp_literal(now - IDEMPOTENCY_TTL)
    finding = when(has_key, "key_without_success").otherwise("success_without_key")
    return (
        get_unexpired_keys(cache_entries, now)
        .join(get_payment_statuses(payments, "created_at"), "order_id", "full")
        .filter((has_key & ~is_paid) | (~has_key & is_paid & is_recent))
        .select("order_id", finding.alias("finding"), "payment_status", "expires_at")
    )


def reconcile_payments(
    payments: DataFrame, orders: DataFrame, records: DataFrame
) -> DataFrame:
    """Return one row per mismatch between a payment, its order and its published outcome events."""
    amount = F.round("total_price", 4)
    published_outcomes = (
        decode_valid_events(records, *OUTCOME_TOPICS)
        .groupBy("order_id")
        .agg(
            bool_or(col("topic") == PAYMENT_PROCESSED).alias("said_paid"),
            bool_or(col("topic") == ORDER_FAILED).alias("said_failed"),
            F.min(amount).alias("lowest_amount"),
            F.max(amount).alias("highest_amount"),
        )
    )
    status = col("payment_status")
    total = col("payment_total")
    is_paid = status.eqNullSafe(SUCCESS)
    is_failed = status.eqNullSafe(FAILED)
    has_paid_event = is_true(col("said_paid"))
    has_failed_event = is_true(col("said_failed"))
    findings = {
        "no_order": status.isNotNull() & isnull("order_total"),
        "order_amount": total != col("order_total"),
        "event_missing": (is_paid & ~has_paid_event) | (is_failed & ~has_failed_event),
        "event_unbacked": (has_paid_event & ~is_paid) | (has_failed_event & ~is_failed),
        "event_amount": (total != col("lowest_amount"))
        | (total != col("highest_amount")),
    }
    return (
        get_payment_statuses(payments, "total_price as payment_total")
        .join(
            orders.selectExpr("id as order_id", "total_price as order_total"),
            "order_id",
            "left",
        )
        .join(published_outcomes, "order_id", "full")
        .select(
            "order_id",
            explode_matching_labels(findings).alias("finding"),
            status,
            total,
        )
    )


def find_duplicate_charges(records: DataFrame) -> DataFrame:
    """Return orders charged in multiple transactions, with the refund due for all but the first."""
    charges = (
        decode_valid_events(records, PAYMENT_PROCESSED)
        .groupBy("order_id", "transaction_id")
        .agg(first_in_log_order("customer_id", "total_price").alias("charge"))
    )
    return (
        charges.groupBy("order_id")
        .agg(
            F.min(struct("charge", "transaction_id")).alias("kept"),
            count("*").alias("charges"),
            F.sum("charge.total_price").alias("charged_total"),
            F.max("charge.record_ts").alias("last_charged_at"),
        )
        .filter("charges > 1")
        .selectExpr(
            "order_id",
            "kept.charge.customer_id",
            "kept.transaction_id as kept_transaction_id",
            "charges",
            "charged_total",
            "charged_total - kept.charge.total_price as refund_total",
            "last_charged_at",
        )
    )
