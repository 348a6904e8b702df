"""Payment table upserts, amount backfills and idempotency cache repairs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from orderloom.algorithms.skew import build_prefilter, salted_join
from orderloom.functions.messages import decode_valid_events
from orderloom.functions.money import fits_table_money, to_table_money
from orderloom.functions.rows import first_in_log_order, alias_columns
from orderloom.functions.time import timestamp_literal, shift_timestamp
from orderloom.model import IDEMPOTENCY_PREFIX, IDEMPOTENCY_TTL, ORDER_PLACED, SUCCESS
from orderloom.operators.guards import is_unexpired, build_key_columns


def validate_saves(saves: DataFrame, payments: DataFrame) -> DataFrame:
    """Deduplicate saves and add the `accepted` and `had_payment` flags.

    An order has one payment: the stored one if it exists, otherwise the first one saved. A save
    with any other ID would create a second payment and is rejected.
    """
    payment_ids = (
        saves.groupBy("order_id")
        .agg(min_by("id", "save_seq").alias("first_id"))
        .join(payments.selectExpr("order_id", "id as stored_id"), "order_id", "left")
    )
    return salted_join(
        saves.distinct(), payment_ids, ["order_id"], keys_like=saves
    ).selectExpr(
        *saves.columns,
        "id = coalesce(stored_id, first_id) as accepted",
        "stored_id is not null as had_payment",
    )


def get_latest_accepted_saves(validated_saves: DataFrame) -> DataFrame:
    """Return each order's latest accepted save (`winner`), `action` and `refused_saves` count."""
    is_accepted = col("accepted")
    action = (
        when(isnull("winner"), "kept")
        .when(col("winner.had_payment"), "updated")
        .otherwise("inserted")
    )
    per_order = validated_saves.groupBy("order_id").agg(
        max_by(struct("*"), when(is_accepted, col("save_seq"))).alias("winner"),
        count_if(~is_accepted).alias("refused_saves"),
    )
    return per_order.select(
        "order_id", "winner", action.alias("action"), "refused_saves"
    )


def recovered_amounts(
    payments: DataFrame, orders: DataFrame, records: DataFrame
) -> DataFrame:
    """Backfill zero-amount payments from the order, or its first event with an in-range amount."""
    zero_amount_payments = payments.filter("total_price = 0")
    prefilter = build_prefilter(zero_amount_payments.select("order_id"))
    order_totals = prefilter(
        orders.selectExpr("id as order_id", "total_price as order_total")
    )
    event_totals = (
        prefilter(decode_valid_events(records, ORDER_PLACED))
        .filter(fits_table_money("total_price"))
        .groupBy("order_id")
        .agg(
            to_table_money(first_in_log_order("total_price")["total_price"]).alias(
                "event_total"
            )
        )
    )
    amount_source = (
        when(isnotnull("order_total"), "order")
        .when(isnotnull("event_total"), "event")
        .otherwise("none")
    )
    return (
        zero_amount_payments.join(order_totals, "order_id", "left")
        .join(event_totals, "order_id", "left")
        .withColumn(
            "total_price", coalesce("order_total", "event_total", "total_price")
        )
        .select(*payments.columns, amount_source.alias("amount_source"))
    )


def repaired_keys(
    idempotency_keys: DataFrame, payments: DataFrame, now: datetime
) -> DataFrame:
    """Return all existing and missing cache entries, each with its repair `action`.

    A key is 'added' for each recent successful payment without an unexpired key. Other entries are
    'kept' unless they are 'expired' or 'unbacked'. An 'unbacked' key has no matching successful
    payment and would block an unpaid order.
    """
    successful_payments = payments.filter(col("status") == SUCCESS)
    expected_keys = successful_payments.select(
        build_key_columns(shift_timestamp("created_at", IDEMPOTENCY_TTL))
    )
    is_cached = isnotnull("cache_value")
    is_missing = (col("due_expiry") > timestamp_literal(now)) & ~(
        is_cached & is_unexpired(now)
    )
    is_orphaned = col("cache_key").startswith(IDEMPOTENCY_PREFIX) & isnull("due_value")
    action = (
        when(is_missing, "added")
        .when(~is_unexpired(now), "expired")
        .when(is_orphaned, "unbacked")
    )
    columns = alias_columns(
        cache_value=when(is_missing, col("due_value")).otherwise(col("cache_value")),
        expires_at=when(is_missing, col("due_expiry")).otherwise(col("expires_at")),
        action=action.otherwise("kept"),
    )
    entries = idempotency_keys.join(
        expected_keys.toDF("cache_key", "due_value", "due_expiry"), "cache_key", "full"
    )
    return entries.filter(is_cached | is_missing).select("cache_key", *columns)
