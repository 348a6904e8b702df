"""Exact frequent itemset mining over baskets.

Infrequent items are pruned and duplicate baskets merged before combinations are generated. Counts
are aggregated map-side before the shuffle, and a larger itemset is a candidate only if its subsets
are frequent (Agrawal and Srikant, 1994). A basket is a row with sorted, distinct `items` and a
`weight`.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_remove,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sha2,
    sort_array,
    to_json,
    unhex,
    when,
)

from orderloom.algorithms.skew import salted_join, broadcast_or_salted_join
from orderloom.session import checkpoint

# Maximum tile size, in items, for pair generation. Longer baskets are split across tasks.
TILE_ITEMS = 512

# How many of each item's longest baskets are held out of pair generation and counted by lookup.
HELD_BACK_BASKETS = 2


def count_items(baskets: DataFrame) -> DataFrame:
    """Count the `baskets` that contain each `item`."""
    basket_items = baskets.select(explode("items").alias("item"), "weight")
    return basket_items.groupBy("item").agg(F.sum("weight").alias("baskets"))


def merge_duplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Deduplicate baskets, summing their weights."""
    return baskets.groupBy("items").agg(F.sum("weight").alias("weight"))


def encode_items(baskets: DataFrame, item_codes: DataFrame) -> DataFrame:
    """Replace each `item` in the baskets with its numeric `code`, dropping items without one.

    Baskets left with a single item cannot contribute to any itemset and are dropped.
    """
    basket_items = baskets.filter(F.size("items") > 1).select(
        unhex(sha2(to_json("items"), 256)).alias("basket"),
        "weight",
        explode("items").alias("item"),
    )
    encoded_items = broadcast_or_salted_join(
        basket_items, item_codes.select("item", "code"), ["item"]
    )
    encoded_baskets = encoded_items.groupBy("basket", "weight").agg(
        sort_array(collect_list("code")).alias("items")
    )
    return merge_duplicate_baskets(encoded_baskets.filter(F.size("items") > 1))


def frequent_pairs(
    baskets: DataFrame,
    min_support: int,
    tile: int = TILE_ITEMS,
    only: Column | None = None,
) -> DataFrame:
    """Return the pairs (`low` < `high`) whose basket count, `together`, is at least `min_support`.

    Pairs that fail the predicate `only` are filtered out before they are counted or shuffled.
    """
    pair_filter = lit(True) if only is None else only
    is_long = F.size("items") > tile
    short_tiles = baskets.filter(~is_long).selectExpr(
        "items as lows", "items as highs", "weight"
    )
    long_baskets = baskets.filter(is_long)
    if long_baskets.isEmpty():
        counts = _count_tile_pairs(short_tiles, pair_filter)
    else:
        counts = _count_with_long_baskets(
            short_tiles, long_baskets, min_support, tile, pair_filter
        )
    return counts.filter(col("together") >= min_support)


def _count_tile_pairs(tiles: DataFrame, pair_filter: Column) -> DataFrame:
    """Count pairs across tiles. A tile's `highs` must equal its `lows` or all sort after them."""
    first_high = when(expr("lows[0] = highs[0]"), col("place") + 2).otherwise(1)
    higher_items = F.slice("highs", first_high, F.size("highs"))
    return (
        tiles.select("*", posexplode("lows").alias("place", "low"))
        .select("low", explode(higher_items).alias("high"), "weight")
        .filter(pair_filter)
        .groupBy("low", "high")
        .agg(F.sum("weight").alias("together"))
    )


def _count_with_long_baskets(
    short_tiles: DataFrame,
    long_baskets: DataFrame,
    min_support: int,
    tile: int,
    pair_filter: Column,
) -> DataFrame:
    """Count pairs while holding each item's longest baskets out of pair generation.

    This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Fewer than `min_support` baskets
    are held out per item, so the shortest basket containing a frequent pair is held out for neither
    item. That basket generates the candidate pair, and lookups supply the rest of its count.
    """
    baskets_with_id = checkpoint(
        long_baskets.withColumn("basket", monotonically_increasing_id())
    )
    basket_items = baskets_with_id.select(
        "basket",
        "weight",
        F.size("items").alias("length"),
        explode("items").alias("item"),
    )
    longest_first = Window.partitionBy("item").orderBy(desc("length"), "basket")
    held_out_df = checkpoint(
        basket_items.filter("weight = 1")
        .withColumn("place", row_number().over(longest_first))
        .filter(col("place") <= min(HELD_BACK_BASKETS, min_support - 1))
        .select("item", "basket")
    )
    pruned_baskets = (
        basket_items.join(held_out_df, ["item", "basket"], "left_anti")
        .groupBy("basket", "weight")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    candidates = checkpoint(
        _count_tile_pairs(
            short_tiles.unionByName(_split_into_tiles(pruned_baskets, tile)),
            pair_filter,
        )
    )

    def find_held_out_matches(held_out_col: str, other_col: str) -> DataFrame:
        pairs = candidates.select("low", "high")
        pair_baskets = salted_join(
            pairs, held_out_df.withColumnRenamed("item", held_out_col), [held_out_col]
        )
        members = basket_items.select(col("item").alias(other_col), "basket")
        return salted_join(pair_baskets, members, [other_col, "basket"], "left_semi")

    uncounted_df = find_held_out_matches("low", "high").unionByName(
        find_held_out_matches("high", "low")
    )
    uncounted_df = uncounted_df.distinct().select(
        "low", "high", lit(1).alias("together")
    )
    pairs = candidates.unionByName(uncounted_df).groupBy("low", "high")
    return pairs.agg(F.sum("together").alias("together"))


def _split_into_tiles(baskets: DataFrame, tile: int) -> DataFrame:
    """Split baskets into chunks of `tile` items and repartition the chunk pairs across tasks."""
    starts = sequence(lit(1), F.size("items"), lit(tile))
    return (
        baskets.withColumn("low_start", explode(starts))
        .withColumn("high_start", explode(starts))
        .filter("low_start <= high_start")
        .withColumn("lows", F.slice("items", col("low_start"), tile))
        .withColumn("highs", F.slice("items", col("high_start"), tile))
        .repartition(
            baskets.sparkSession.sparkContext.defaultParallelism,
            "basket",
            "low_start",
            "high_start",
        )
        .select("lows", "highs", "weight")
    )


def frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield the frequent `itemset`s and their `baskets` counts for each size from 2 to `max_size`.

    Each basket is expanded into search branches: a frequent `itemset` prefix and, in `rest`, the
    basket's subsequent items that could still extend it.
    """
    pairs = frequent_pairs(baskets, min_support)
    frequent_df = checkpoint(
        pairs.selectExpr("array(low, high) as itemset", "together as baskets")
    )
    yield frequent_df
    branches = baskets.selectExpr(
        "slice(items, 1, 0) as itemset", "items as rest", "weight"
    )
    for size in range(3, max_size + 1):
        if frequent_df.isEmpty():
            return
        if size == 3:
            branches = _extend_branches(branches, _group_by_prefix(frequent_df))
        branches = _extend_branches(
            branches, _group_by_prefix(_generate_candidates(frequent_df, size))
        )
        if size < max_size:
            merged_df = branches.groupBy("itemset", "rest").agg(
                F.sum("weight").alias("weight")
            )
            branches = checkpoint(merged_df)
        frequent_df = checkpoint(
            branches.select("itemset", explode("rest").alias("item"), "weight")
            .groupBy(array_append("itemset", col("item")).alias("itemset"))
            .agg(F.sum("weight").alias("baskets"))
            .filter(col("baskets") >= min_support)
        )
        yield frequent_df


def _group_by_prefix(itemsets: DataFrame) -> DataFrame:
    """Group itemsets by prefix (`itemset`), collecting their last items into `next_items`.

    List length is bounded by the number of frequent items, which the support threshold limits.
    """
    prefix = F.slice("itemset", 1, F.size("itemset") - 1).alias("itemset")
    last_items = sort_array(collect_list(element_at("itemset", -1)))
    return itemsets.groupBy(prefix).agg(last_items.alias("next_items"))


def _generate_candidates(frequent_df: DataFrame, size: int) -> DataFrame:
    """Generate the itemsets of `size` items whose immediate subsets are all in `frequent_df`."""
    suffixes = frequent_df.select(
        col("itemset").alias("head"), F.slice("itemset", 2, size - 2).alias("itemset")
    )
    candidates = (
        suffixes.join(_group_by_prefix(frequent_df), "itemset")
        .select("head", explode("next_items").alias("item"))
        .select(array_append("head", col("item")).alias("itemset"))
    )
    subsets = frequent_df.select(col("itemset").alias("subset"))
    for drop_index in range(1, size - 1):
        subset = array_remove("itemset", col("itemset")[drop_index])
        candidates = candidates.withColumn("subset", subset).join(
            subsets, "subset", "left_semi"
        )
    return candidates.select("itemset")


def _extend_branches(branches: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend `itemset` with each item of `rest` in turn, pruning `rest` to the valid extensions."""
    extended_df = (
        branches.filter(F.size("rest") > 1)
        .select("itemset", "rest", "weight", explode("rest").alias("item"))
        .select(array_append("itemset", col("item")).alias("itemset"), "rest", "weight")
    )
    matched_df = broadcast_or_salted_join(
        extended_df, extensions, ["itemset"], row_weight=F.size("next_items")
    )
    pruned_df = matched_df.select(
        "itemset", array_intersect("rest", "next_items").alias("rest"), "weight"
    )
    return pruned_df.filter(F.size("rest") > 0)
