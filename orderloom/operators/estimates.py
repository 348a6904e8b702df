"""Approximate aggregations that use fixed-size sketches to avoid shuffling raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from orderloom.functions.time import utc_date
from orderloom.operators.views import ordered_products
from orderloom.session import checkpoint

WEEK_DAYS = 7

# A theta sketch keeps the 2^14 lowest hashes: under 1% standard error, regardless of row order.
CUSTOMER_SKETCH_BITS = 14

# Counter error is under 0.04% of all lines, and top-k truncation adds at most 0.025%. The 0.4%
# threshold therefore keeps every product with a share of at least 0.5% and none below 0.3%.
PRODUCT_COUNTERS = 10_000
TOP_ITEMS_PER_BUCKET = 4000
HEAVY_HITTER_MIN_SHARE = 0.004

# Pre-aggregate partition sketches into this many buckets so that no single task merges them all.
MERGE_BUCKETS = 512


def _merge_bucket() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")


def estimate_active_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers per day and, by merging daily sketches, per trailing week."""
    partial_sketches = orders.groupBy(
        utc_date("created_at").alias("day"), _merge_bucket()
    ).agg(
        count("*").alias("orders"),
        theta_sketch_agg(xxhash64("customer_id"), CUSTOMER_SKETCH_BITS).alias("sketch"),
    )
    merged_sketch = theta_union_agg("sketch", CUSTOMER_SKETCH_BITS)
    daily_sketches = partial_sketches.groupBy("day").agg(
        F.sum("orders").alias("orders"), merged_sketch.alias("sketch")
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(WEEK_DAYS)))))
        .groupBy(date_add("day", col("age")).alias("order_day"))
        .agg(
            F.max(when(is_same_day, col("orders"))).alias("order_count"),
            F.max(when(is_same_day, theta_sketch_estimate("sketch"))).alias(
                "day_customers"
            ),
            theta_sketch_estimate(merged_sketch).alias("week_customers"),
        )
        .filter("order_count is not null")
    )


def estimate_heavy_hitters(records: DataFrame) -> DataFrame:
    """Estimate order line counts for products whose share is at least `HEAVY_HITTER_MIN_SHARE`."""
    top_products = expr(
        f"approx_top_k(product_id, {TOP_ITEMS_PER_BUCKET}, {PRODUCT_COUNTERS})"
    )
    lines_by_bucket = ordered_products(records).groupBy(_merge_bucket())
    bucket_counts = checkpoint(
        lines_by_bucket.agg(top_products.alias("leaders"), count("*").alias("lines"))
    )
    return (
        bucket_counts.select(inline("leaders").alias("product_id", "lines"))
        .groupBy("product_id")
        .agg(F.sum("lines").alias("estimated_lines"))
        .withColumn("total_lines", bucket_counts.agg(F.sum("lines")).scalar())
        .filter(col("estimated_lines") >= col("total_lines") * HEAVY_HITTER_MIN_SHARE)
    )
