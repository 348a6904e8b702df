"""Revenue, product and customer analytics."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import ORDER_PLACED, PAYMENT_PROCESSED
from orderloom.operators import baskets, customers, estimates, revenue
from orderloom.sources.store import Store
from orderloom.sources.tables import read_table, read_tables
from orderloom.streaming import bursts, once, trending
from orderloom.streaming.runner import StreamOptions, read_record_stream


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payment outcomes and amounts by hour, by day and overall.

    Reads the payments table, so no order is double-counted. `failure_rate` excludes unsettled
    payments.
    """
    return revenue.rollup_by_time(read_table(spark, data_dir, "payments"))


def revenue_once_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Aggregate streaming payments by hour, deduplicated by order, and return the totals.

    Each order's first payment record in log order is used, even if it arrives last.
    Redeliveries and duplicate charges are ignored.
    """
    store = Store(spark, output)
    records = read_record_stream(spark, data_dir, stream, PAYMENT_PROCESSED)
    once.aggregate_deduplicated_revenue(records, store, stream)
    return store.read(once.HOURLY_REVENUE).filter("paid_orders > 0")


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confirmed, lost and open order value per product.

    Line items are classified by their order's payment status: SUCCESS, FAILED, or other/missing.
    """
    return revenue.aggregate_value_by_product(
        *read_tables(spark, data_dir, "stored_orders", "payments")
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the best-selling products with a sketch whose size is independent of the catalogue.

    Includes every product with at least 0.5% of all line items and none with less than 0.3%. The
    count error is below 0.1% of all line items.
    """
    return estimates.estimate_heavy_hitters(
        read_table(spark, data_dir, "topic_records")
    )


def trending_products_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Rank products by distinct orders in the stream and return the top five per hour.

    An order counts once per product and hour, regardless of quantities and redeliveries. Ties are
    broken by lowest product id.
    """
    store = Store(spark, output)
    records = read_record_stream(spark, data_dir, stream, ORDER_PLACED)
    trending.rank_trending_products(records, store, stream)
    return store.read(trending.TRENDING)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs and their lift.

    A pair must appear in at least three orders. A lift above 1 means it occurs more often than if
    the two products were chosen independently.
    """
    return baskets.compute_pair_lift(read_table(spark, data_dir, "stored_orders"))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products with a minimum support of 0.1% of orders.

    These are candidates for bundle offers. An itemset must also appear in at least three orders.
    Counts are exact regardless of order size.
    """
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, "stored_orders"))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products are linked if they share at least three orders with a Jaccard similarity of at
    least 0.1. A family is identified by its lowest product id and may contain a single product.
    """
    return baskets.find_product_families(read_table(spark, data_dir, "stored_orders"))


def customer_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's orders, spending and longest streak of failed payments.

    Spending is the sum of the stored totals of paid orders. A paid order ends a failure streak;
    open orders are skipped.
    """
    return customers.summarize_customer_payments(
        *read_tables(spark, data_dir, "stored_orders", "payments")
    )


def failed_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed order to the customer's next paid order within one day, if any.

    Measures how much lost revenue is recovered. The earliest subsequent paid order is used,
    regardless of its items.
    """
    return customers.find_recovered_orders(
        *read_tables(spark, data_dir, "stored_orders", "payments")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers with orders per day and per trailing week.

    Estimates are deterministic, with a standard error below 1%. `order_count` is exact.
    """
    return estimates.estimate_active_customers(
        read_table(spark, data_dir, "stored_orders")
    )


def customer_bursts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Detect and return order bursts in the stream, e.g. from card testing or a looping client.

    Order records are sessionised per customer with a ten-minute inactivity gap. A session with at
    least three distinct orders is a burst. A late record can merge two sessions.
    """
    store = Store(spark, output)
    records = read_record_stream(spark, data_dir, stream, ORDER_PLACED)
    bursts.track_customer_sessions(records, store, stream)
    return bursts.get_burst_sessions(store)
