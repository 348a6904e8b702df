"""Streaming and batch plans for the four order analytics views, and reports on their accuracy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import views as stored
from orderloom.model import ORDER_PLACED, VIEW_TOPICS
from orderloom.operators import lateness, views
from orderloom.plans import EXPORTED_AT
from orderloom.sources.store import Store
from orderloom.sources.tables import read_table
from orderloom.streaming import services, windows
from orderloom.streaming.runner import StreamOptions, read_record_stream


def analytics_views(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally update and return the per-minute, product, outcome and revenue views.

    All views include redeliveries. One-minute windows are counted per record key and close as soon
    as their partition reaches a later minute. The product view counts line items, not quantities.
    The outcome view counts records without decoding them, and revenue sums the readable records.
    """
    store = Store(spark, output)
    records = read_record_stream(spark, data_dir, stream, *VIEW_TOPICS)
    services.maintain_views(records, store, stream)
    return stored.all_views(store)


def orders_per_minute(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count streaming order records per minute, including late records, and return the totals.

    Unlike the per-minute view, this counts all order records with a non-null value across all keys.
    """
    store = Store(spark, output)
    records = read_record_stream(spark, data_dir, stream, ORDER_PLACED)
    windows.count_orders_per_minute(records, store, stream)
    return store.read(windows.MINUTE_TOTALS)


def orders_per_minute_by_key(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild and return the per-minute view keyed by order, dropping late records.

    Records are counted by exact key and event-time minute, without being decoded. A record is late
    if an earlier offset in its partition has a timestamp in a later minute.
    """
    store = Store(spark, output)
    stored.rebuild_minute_view(store, read_table(spark, data_dir, "topic_records"))
    return store.read(stored.ORDERS_PER_MINUTE)


def current_window_orders(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return each order's count in its latest window that started within the last minute.

    Reproduces the dashboard query on the per-minute view from the archive. If an order has two
    current windows, their counts are not summed.
    """
    return lateness.current_counts_from_archive(
        read_table(spark, data_dir, "topic_records"), now
    )


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order records that arrived after their one-minute window closed.

    The per-minute view drops these records. `stream_time` is the maximum timestamp previously seen
    in the partition, and `late_by_us` is how far it is past the window end.
    """
    return lateness.late_order_records(read_table(spark, data_dir, "topic_records"))


def grace_period_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each topic would drop for grace periods from zero to one day.

    Use this to choose a grace period: a longer one drops fewer records but keeps one-minute windows
    open longer.
    """
    return lateness.drops_by_grace(read_table(spark, data_dir, "topic_records"))


def top_products(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild and return the ranking of all products by line item count.

    Line item counts ignore quantity and include redeliveries; `order_count` counts distinct
    orders. The ranking is not truncated, and ties are broken by lowest product id.
    """
    store = Store(spark, output)
    stored.rebuild_product_ranking(store, read_table(spark, data_dir, "topic_records"))
    return store.read(stored.PRODUCT_RANKING)


def payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of payment successes and failures.

    The outcome is derived from the topic alone, so unreadable and redelivered records are included.
    """
    return views.outcome_shares(read_table(spark, data_dir, "topic_records"))


def confirmed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact total of all confirmed payment events.

    Includes redeliveries and duplicate charges, as the streaming view does; `revenue_once_stream`
    deduplicates by order. Always returns one row.
    """
    return views.revenue_total(read_table(spark, data_dir, "topic_records"))


def order_backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of orders, outcomes, backlog and revenue by minute.

    `order_backlog` is the actual lag of the payment service. `line_backlog` is the backlog a load
    test derives from the views, which count line items.
    """
    return views.backlog_timeline(read_table(spark, data_dir, "topic_records"))


def view_redelivery_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events and orders inflate the views.

    Orders, line items, successes, revenue and failures are each computed as delivered, deduplicated
    by event and deduplicated by order. Deduplication keeps the first record.
    """
    return views.redelivery_inflation(read_table(spark, data_dir, "topic_records"))
