"""Market basket analysis: find products that are ordered together."""

from fractions import Fraction
from functools import reduce
from math import ceil, log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    shiftleft,
    size,
    sort_array,
    struct,
    try_divide,
)

from orderloom.algorithms import itemsets
from orderloom.algorithms.components import symmetrize_edges, connected_components
from orderloom.algorithms.skew import salted_join
from orderloom.functions.messages import decode_items
from orderloom.session import checkpoint

MIN_BASKETS = 3
MIN_BUNDLE_SUPPORT = Fraction(1, 1000)
MAX_BUNDLE_SIZE = 4

# Minimum Jaccard similarity between two products' sets of baskets for them to be linked.
MIN_LINK_OVERLAP = Fraction(1, 10)

# A product code's low byte is the log of its basket count, quantized to this many levels per doubling.
_LEVELS_PER_DOUBLING = 4


class _EncodedBaskets(NamedTuple):
    """Baskets prepared for itemset counting, with frequent products encoded as integers."""

    basket_count: int
    min_baskets: int
    products: DataFrame
    coded_baskets: DataFrame


def _encode_baskets(
    orders: DataFrame, min_support: Fraction = Fraction(0)
) -> _EncodedBaskets:
    items = sort_array(array_distinct("product_id_list")).alias("items")
    order_baskets = decode_items(orders).select(items, lit(1).alias("weight"))
    baskets = checkpoint(itemsets.merge_duplicate_baskets(order_baskets)).filter(
        array_size("items") > 0
    )
    basket_count = baskets.agg(F.sum("weight")).first()[0] or 0
    min_baskets = max(MIN_BASKETS, ceil(basket_count * min_support))
    frequency_level = floor(F.log2("baskets") * _LEVELS_PER_DOUBLING)
    code = shiftleft(monotonically_increasing_id(), 8) + frequency_level
    products = checkpoint(itemsets.count_items(baskets).withColumn("code", code))
    coded_baskets = itemsets.encode_items(
        baskets, products.filter(col("baskets") >= min_baskets)
    )
    return _EncodedBaskets(
        basket_count, min_baskets, products, checkpoint(coded_baskets)
    )


def _decode_itemsets(coded_itemsets: DataFrame, encoded: _EncodedBaskets) -> DataFrame:
    """Decode each `itemset` into `members`, an array of (`item`, `baskets`) sorted by item."""
    exploded = checkpoint(coded_itemsets).withColumn("code", explode("itemset"))
    product_lookup = encoded.products.select(
        "code", struct("item", "baskets").alias("member")
    )
    grouped = salted_join(exploded, product_lookup, ["code"]).groupBy(
        coded_itemsets.columns
    )
    return grouped.agg(sort_array(collect_list("member")).alias("members")).drop(
        "itemset"
    )


def _count_pairs(encoded: _EncodedBaskets, only: Column | None = None) -> DataFrame:
    pairs = itemsets.frequent_pairs(
        encoded.coded_baskets, encoded.min_baskets, only=only
    )
    coded_itemsets = pairs.selectExpr("array(low, high) as itemset", "together")
    return _decode_itemsets(coded_itemsets, encoded).selectExpr(
        "members[0].item as product_a",
        "members[1].item as product_b",
        "together",
        "members[0].baskets as baskets_a",
        "members[1].baskets as baskets_b",
    )


def compute_pair_lift(orders: DataFrame) -> DataFrame:
    """Compute the lift of product pairs that co-occur in at least `MIN_BASKETS` baskets."""
    encoded = _encode_baskets(orders)
    marginal_product = col("baskets_a").cast("double") * col("baskets_b")
    lift = col("together").cast("double") * encoded.basket_count / marginal_product
    return _count_pairs(encoded).withColumn("lift", lift)


def find_frequent_itemsets(orders: DataFrame) -> DataFrame:
    """Find itemsets of up to `MAX_BUNDLE_SIZE` products that meet the minimum support."""
    encoded = _encode_baskets(orders, MIN_BUNDLE_SUPPORT)
    levels = itemsets.frequent_itemsets(
        encoded.coded_baskets, encoded.min_baskets, MAX_BUNDLE_SIZE
    )
    return _decode_itemsets(reduce(DataFrame.union, levels), encoded).select(
        array_join("members.item", ",").alias("bundle"),
        size("members").alias("bundle_size"),
        "baskets",
        try_divide("baskets", lit(encoded.basket_count)).alias("support"),
    )


def find_product_families(orders: DataFrame) -> DataFrame:
    """Assign each product to a family: its connected component in the graph of linked products."""
    encoded = _encode_baskets(orders)
    intersection = col("together")
    union = expr("baskets_a + baskets_b - together")
    # Prune pairs early: Jaccard similarity is at most the ratio of the basket counts in the codes.
    max_level_gap = ceil(-log2(MIN_LINK_OVERLAP) * _LEVELS_PER_DOUBLING)
    edges = checkpoint(
        _count_pairs(
            encoded, only=F.abs(col("low") % 256 - col("high") % 256) <= max_level_gap
        )
        .filter(
            intersection * MIN_LINK_OVERLAP.denominator
            >= union * MIN_LINK_OVERLAP.numerator
        )
        .selectExpr("product_a as low", "product_b as high")
    )
    members = checkpoint(
        encoded.products.selectExpr("item as node")
        .join(connected_components(edges), "node", "left")
        .join(symmetrize_edges(edges).groupBy("node").count(), "node", "left")
        .selectExpr(
            "node as product_id",
            "coalesce(component, node) as family_id",
            "coalesce(count, 0) as links",
        )
    )
    family_sizes = members.groupBy("family_id").agg(count("*").alias("family_size"))
    members_with_size = salted_join(members, family_sizes, ["family_id"])
    return members_with_size.select("product_id", "family_id", "family_size", "links")
