"""Idempotency checks that prevent duplicate charges: an unexpired key or a terminal payment status."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, substr

from orderloom.functions.rows import is_true
from orderloom.functions.time import timestamp_literal
from orderloom.model import IDEMPOTENCY_PREFIX, IDEMPOTENCY_VALUE, TERMINAL_STATUSES


def is_terminal(status_col: str = "payment_status") -> Column:
    """Check whether the payment status is terminal; false if the status is null."""
    return is_true(col(status_col).isin(*TERMINAL_STATUSES))


def get_settled_orders(payments: DataFrame) -> DataFrame:
    return payments.filter(col("status").isin(*TERMINAL_STATUSES)).select("order_id")


def get_payment_statuses(payments: DataFrame, *columns: str) -> DataFrame:
    """Select `order_id`, `payment_status` and any additional SQL expressions from `payments`."""
    return payments.selectExpr("order_id", "status as payment_status", *columns)


def with_order_id(cache_entries: DataFrame) -> DataFrame:
    """Filter the cache to payment idempotency keys and extract `order_id` from each key."""
    order_id = substr("cache_key", lit(len(IDEMPOTENCY_PREFIX) + 1))
    payment_entries = cache_entries.filter(
        col("cache_key").startswith(IDEMPOTENCY_PREFIX)
    )
    return payment_entries.withColumn("order_id", order_id)


def get_payment_keys(cache_entries: DataFrame) -> DataFrame:
    """Return `order_id`, `expires_at` and `has_key` for all payment keys, including expired ones."""
    return with_order_id(cache_entries).select(
        "order_id", "expires_at", lit(True).alias("has_key")
    )


def cache_key() -> Column:
    """Build the idempotency cache key for a row's `order_id`."""
    return concat(lit(IDEMPOTENCY_PREFIX), "order_id").alias("cache_key")


def build_key_columns(expires_at: Column) -> list[Column]:
    """Build the columns of the cache entry that marks a row's `order_id` as paid."""
    return [
        cache_key(),
        lit(IDEMPOTENCY_VALUE).alias("cache_value"),
        expires_at.alias("expires_at"),
    ]


def is_unexpired(now: datetime) -> Column:
    """Check whether a cache entry is unexpired at `now`; a null `expires_at` means no expiry."""
    return isnull("expires_at") | (col("expires_at") > timestamp_literal(now))


def get_unexpired_keys(cache_entries: DataFrame, now: datetime) -> DataFrame:
    return get_payment_keys(cache_entries).filter(is_unexpired(now))


def with_idempotency_state(
    orders: DataFrame,
    payments: DataFrame,
    cache_entries: DataFrame,
    now: datetime,
    *payment_columns: str
) -> DataFrame:
    """Add `payment_status` and `has_key` to a DataFrame that has one row per `order_id`."""
    return (
        orders.join(
            get_payment_statuses(payments, *payment_columns), "order_id", "left"
        )
        .join(
            get_unexpired_keys(cache_entries, now).drop("expires_at"),
            "order_id",
            "left",
        )
        .withColumn("has_key", isnotnull("has_key"))
    )


def is_already_processed() -> Column:
    """Check whether to skip an order's message. Requires columns from `with_idempotency_state`."""
    return is_true(col("has_key")) | is_terminal()


def get_unattempted_orders(
    orders: DataFrame, payments: DataFrame, cache_entries: DataFrame, now: datetime
) -> DataFrame:
    """Return orders that have neither a payment nor an unexpired idempotency key."""
    attempted_ids = payments.select("order_id").union(
        get_unexpired_keys(cache_entries, now).select("order_id")
    )
    return orders.join(attempted_ids, "order_id", "left_anti")
