"""Consistency audits across orders, payments and their events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import RetryPolicy
from orderloom.operators import consumer_replay, lifecycle, payment_audits
from orderloom.plans import EXPORTED_AT
from orderloom.sources.tables import read_table, read_tables


def unprocessed_orders(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Find placed orders that have not been settled.

    These have neither an unexpired idempotency key nor a payment in SUCCESS or FAILED. Customer,
    amount and timestamp come from the order's first record.
    """
    tables = read_tables(
        spark, data_dir, "topic_records", "payments", "idempotency_keys"
    )
    return payment_audits.find_unprocessed_orders(*tables, now)


def duplicate_deliveries(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Find redelivered orders and the idempotency guard that would catch the next redelivery.

    The payment service skips a delivery if `guard` is 'key' or 'terminal', but not if it is
    'in_flight' or 'none'.
    """
    tables = read_tables(
        spark, data_dir, "topic_records", "payments", "idempotency_keys"
    )
    return payment_audits.find_redelivered_orders(*tables, now)


def stuck_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: RetryPolicy = RetryPolicy(),
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Find payments that have been open for over five minutes and report the cause.

    A payment is 'exhausted' if it has reached the attempt limit. Otherwise its next retry event was
    never seen ('no_retry_event'), has expired from its topic ('retry_expired') or is 'waiting'.
    """
    payments, records = read_tables(spark, data_dir, "payments", "topic_records")
    return payment_audits.find_stuck_payments(payments, records, policy, now)


def idempotency_key_audit(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Find mismatches between the idempotency cache and the payment table.

    An unexpired key without a successful payment blocks an unpaid order. A successful payment from
    the last 24 hours without a key has no fast-path check against redeliveries.
    `idempotency_key_repair` fixes both.
    """
    idempotency_keys, payments = read_tables(
        spark, data_dir, "idempotency_keys", "payments"
    )
    return payment_audits.find_key_mismatches(idempotency_keys, payments, now)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments against their orders and the published outcomes.

    Returns one row per order and finding: a payment without an order, an amount that differs from
    the order's or an event's, an unpublished outcome, or a published outcome that does not match
    the payment.
    """
    tables = read_tables(spark, data_dir, "payments", "stored_orders", "topic_records")
    return payment_audits.reconcile_payments(*tables)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were charged more than once and compute the refund due.

    Charges are counted by distinct transaction ID, so redeliveries are ignored. The first charge in
    log order is kept and the rest should be refunded.
    """
    return payment_audits.find_duplicate_charges(
        read_table(spark, data_dir, "topic_records")
    )


def event_sequence_violations(
    spark: SparkSession, data_dir: str, *, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Find orders whose event sequence violates the payment rules.

    Violations indicate lost events or a faulty consumer: a missing order-placed event, conflicting
    outcomes, missing or excess attempts, a failure before the last attempt, or a retry after the
    outcome.
    """
    return lifecycle.find_sequence_violations(
        read_table(spark, data_dir, "topic_records"), policy
    )


def payment_consumer_replay(
    spark: SparkSession, data_dir: str, *, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Replay archived records and report the payment consumers' action and reason for each.

    The replay starts from an empty payment table and follows log order. Use it to trace an order's
    history: `replayed_status` is derived from the records and shown alongside `stored_status`.
    """
    table_names = ("topic_records", "payments", "payment_draws", "idempotency_keys")
    return consumer_replay.replay_deliveries(
        *read_tables(spark, data_dir, *table_names), policy
    )
