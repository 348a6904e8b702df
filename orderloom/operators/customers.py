"""Customer order metrics, payment outcomes and recovery after failed payments."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_micros, when

from orderloom.algorithms.running import preceding_agg, add_running_aggregates
from orderloom.functions.money import TABLE_MONEY_SUM, money_sum
from orderloom.functions.rows import alias_columns
from orderloom.functions.time import to_micros, micros_between
from orderloom.model import FAILED, SUCCESS
from orderloom.operators.orders import with_payment_status
from orderloom.session import checkpoint

RECOVERY_WINDOW = timedelta(hours=24)


def get_order_outcomes(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's customer, creation time and total, with `paid` and `failed` flags."""
    status = col("payment_status")
    return with_payment_status(orders, payments).select(
        "order_id",
        "customer_id",
        "created_at",
        "total_price",
        *alias_columns(
            paid=status.eqNullSafe(SUCCESS), failed=status.eqNullSafe(FAILED)
        ),
    )


def summarize_customer_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate order counts, confirmed spend and the longest payment failure streak per customer.

    Streaks are identified by the running count of preceding paid orders (gaps and islands).
    """
    is_paid = col("paid")
    orders_with_streak_id = add_running_aggregates(
        checkpoint(get_order_outcomes(orders, payments)),
        ["customer_id"],
        ["created_at", "order_id"],
        run=preceding_agg(F.sum, when(is_paid, 1)),
    )
    streaks = orders_with_streak_id.groupBy("customer_id", "run").agg(
        count("*").alias("orders"),
        count_if(is_paid).alias("paid"),
        count_if("failed").alias("failed"),
        F.sum(when(is_paid, col("total_price"))).alias("amount"),
        F.min("created_at").alias("began"),
        F.max("created_at").alias("ended"),
    )
    return streaks.groupBy("customer_id").agg(
        F.sum("orders").alias("order_count"),
        F.sum("paid").alias("paid_orders"),
        F.sum("failed").alias("failed_orders"),
        money_sum("amount", TABLE_MONEY_SUM).alias("confirmed_amount"),
        F.min("began").alias("first_order_at"),
        F.max("ended").alias("last_order_at"),
        F.max("failed").alias("longest_failure_run"),
    )


def find_recovered_orders(
    orders: DataFrame, payments: DataFrame, recovery_window: timedelta = RECOVERY_WINDOW
) -> DataFrame:
    """Match each failed order to the customer's next paid order within `recovery_window`, if any.

    Orders are sorted by descending creation time, with failures first on ties, so the paid orders
    preceding a failure are exactly those created strictly after it.
    """
    paid_order = when(col("paid"), struct("created_at", "order_id", "total_price"))
    orders_with_next_paid = add_running_aggregates(
        checkpoint(get_order_outcomes(orders, payments).filter("paid or failed")),
        ["customer_id"],
        [-unix_micros("created_at"), "paid", "order_id"],
        next_paid=preceding_agg(F.min, paid_order),
    )
    gap_us = micros_between("created_at", "next_paid.created_at")
    is_recovered = gap_us <= to_micros(recovery_window)
    return orders_with_next_paid.filter("failed").select(
        "order_id",
        "customer_id",
        col("total_price").alias("lost_amount"),
        when(is_recovered, col("next_paid.order_id")).alias("recovery_order_id"),
        when(is_recovered, col("next_paid.total_price")).alias("recovery_amount"),
        when(is_recovered, gap_us).alias("gap_us"),
    )
