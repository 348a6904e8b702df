"""Rank each hour's top products by distinct order count.

Deduplication state is kept in a table because streaming `dropDuplicates` would shuffle all
duplicates of a hot order to one task and, with unbounded lateness, could never evict its state.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from orderloom.functions.time import HOUR, min_time_subquery, period_start
from orderloom.operators.views import ordered_products
from orderloom.session import checkpoint
from orderloom.sources.store import Change, Store, Table, add
from orderloom.streaming.runner import StreamOptions, run_micro_batches

TRENDING_TOP_N = 5

SEEN_PRODUCT_ORDERS = Table(
    "product_sightings", "hour_start timestamp, product_id string, order_id string"
)
HOURLY_PRODUCT_ORDERS = Table(
    "hourly_product_orders",
    "hour_start timestamp, product_id string, order_count bigint",
    key=("hour_start", "product_id"),
    additive=True,
)
TRENDING = Table(
    "trending_products",
    "hour_start timestamp, product_rank int, product_id string, order_count bigint",
    key=("hour_start",),
)


def rank_trending_products(
    records: DataFrame, store: Store, options: StreamOptions
) -> None:
    """Maintain hourly product rankings, recomputing only the hours that have new orders."""
    hour = period_start("record_ts", HOUR).alias("hour_start")
    product_orders = ordered_products(records).select(hour, "product_id", "order_id")
    key = list(HOURLY_PRODUCT_ORDERS.key)

    def process_batch(batch: DataFrame) -> list[Change]:
        incoming = checkpoint(batch.distinct())
        hour_filter = col("hour_start") >= min_time_subquery(incoming, "hour_start")
        seen = store.lookup(
            SEEN_PRODUCT_ORDERS, incoming.select("hour_start", "order_id"), hour_filter
        )
        unseen = checkpoint(incoming.join(seen, batch.columns, "left_anti"))
        deltas = checkpoint(unseen.groupBy(key).agg(count("*").alias("order_count")))
        stored = store.lookup(
            HOURLY_PRODUCT_ORDERS, deltas.select("hour_start"), hour_filter
        )
        totals = (
            stored.union(deltas)
            .groupBy(key)
            .agg(F.sum("order_count").alias("order_count"))
        )
        return [
            add(SEEN_PRODUCT_ORDERS, unseen),
            add(HOURLY_PRODUCT_ORDERS, deltas),
            add(TRENDING, _get_top_products(totals)),
        ]

    run_micro_batches(store, TRENDING.name, product_orders, process_batch, options)


def _get_top_products(totals: DataFrame) -> DataFrame:
    """Return the `TRENDING_TOP_N` most ordered products per hour.

    Spark applies the rank limit before the shuffle, so no task receives all of an hour's rows.
    """
    rank_window = Window.partitionBy("hour_start").orderBy(
        desc("order_count"), "product_id"
    )
    ranked = totals.withColumn("product_rank", row_number().over(rank_window))
    return ranked.filter(col("product_rank") <= TRENDING_TOP_N)
