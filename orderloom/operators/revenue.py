"""Confirmed, lost and open order value over time and by product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    count_if,
    expr,
    inline,
    isnull,
    when,
    zeroifnull,
)

from orderloom.functions.messages import decode_items
from orderloom.functions.money import TABLE_MONEY_SUM, money_sum
from orderloom.functions.rows import alias_columns
from orderloom.functions.time import DAY, HOUR, period_start
from orderloom.model import FAILED, SUCCESS
from orderloom.operators.guards import is_terminal
from orderloom.operators.orders import with_payment_status


def rollup_by_time(payments: DataFrame) -> DataFrame:
    """Aggregate payment counts and amounts per outcome at hourly, daily and overall grain."""
    status = col("status")
    amount = col("total_price")
    is_paid = status == SUCCESS
    is_failed = status == FAILED
    is_unsettled = ~is_terminal("status")
    counts = {"successes": is_paid, "failures": is_failed, "unsettled": is_unsettled}
    amounts = {
        "revenue": is_paid,
        "lost_amount": is_failed,
        "unsettled_amount": is_unsettled,
    }
    hourly = payments.groupBy(period_start("created_at", HOUR).alias("hour")).agg(
        *(count_if(condition).alias(name) for name, condition in counts.items()),
        *(
            F.sum(when(condition, amount)).alias(name)
            for name, condition in amounts.items()
        ),
    )
    grains = expr(
        "stack(3, 'hour', hour, 'day', day, 'all', null) as (grain, period_start)"
    )
    periods = hourly.withColumn("day", period_start("hour", DAY)).select(
        grains, *counts, *amounts
    )
    grand_total_placeholder = payments.sparkSession.sql("SELECT 'all' AS grain")
    return (
        periods.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in counts),
            *(money_sum(name, TABLE_MONEY_SUM).alias(name) for name in amounts),
        )
        .withColumn("failure_rate", expr("try_divide(failures, successes + failures)"))
    )


def aggregate_value_by_product(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum line amounts per product, broken down by the order's payment status."""
    # In addition to its lines, each order emits one null-quantity marker per distinct product.
    # Counting the markers avoids the shuffle that a distinct count of orders would need.
    order_markers = arrays_zip(
        array_distinct("product_id_list").alias("productId"),
        array().alias("quantity"),
        array().alias("pricePerItem"),
    )
    entries = decode_items(with_payment_status(orders, payments)).select(
        "payment_status", inline(concat("items", order_markers))
    )
    status = col("payment_status")
    amount = col("quantity") * col("pricePerItem")
    totals = alias_columns(
        order_count=count_if(isnull("quantity")),
        units=F.sum("quantity"),
        confirmed_amount=money_sum(when(status == SUCCESS, amount)),
        lost_amount=money_sum(when(status == FAILED, amount)),
        open_amount=money_sum(when(~is_terminal(), amount)),
    )
    return entries.groupBy(col("productId").alias("product_id")).agg(*totals)
