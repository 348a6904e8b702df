"""Range-partition a table into size-balanced shards using sampled splitters.

Records are sampled with probability proportional to size, and quantiles of the sampled keys split
the key space into many small ranges. Exact range sizes are then computed, and oversized ranges are
resampled and split again. A shard consists of consecutive ranges, so sorting and row numbering
never span more than one range. Only built-in functions are used.
"""

import json
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from orderloom.algorithms.running import preceding_agg, bisect, add_running_aggregates
from orderloom.algorithms.skew import broadcast_or_salted_join
from orderloom.functions.rows import with_columns_no_pushdown, alias_columns
from orderloom.llm.documents import keyed_rows
from orderloom.llm.staging import shuffle_partitions, stored
from orderloom.session import checkpoint

_SAMPLES_PER_RANGE = 24
# A range is oversized if it has multiple records and exceeds this multiple of the target size.
_MAX_RANGE_SIZE_FACTOR = 2

_SORT_KEY_FIELDS = ("key", "tie", "copy")
_MIN_INT64 = -(1 << 63)
_SortKey = tuple[int, int, int]


def assign_shards(
    df: DataFrame,
    shards: int,
    *,
    key: Column,
    tie: Column,
    size: Column,
    ranges_per_shard: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return each record as `row` with its size, shard and slot (consecutive from 0 per shard).

    Records are ordered by the hashes of `key` and `tie`. Records with the same key are adjacent and
    share a shard, unless that key alone makes a range oversized; then even exact duplicates are
    split. Shard sizes are within about 2 / `ranges_per_shard` of the mean, or one record if that is
    larger. Null is treated as a regular key, and a size that is null or below 1 counts as 1.
    """
    if shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be positive")
    hash_cols = alias_columns(key=xxhash64(lit(seed), key), tie=xxhash64(tie))
    metadata_cols = alias_columns(
        size=greatest(size.cast("long"), lit(1)), id=monotonically_increasing_id()
    )
    keyed_df = _with_sort_key(stored(keyed_rows(df, *hash_cols, *metadata_cols)))
    total_size = keyed_df.agg(F.sum("size")).first()[0] or 1
    splitters, ranges_df = _compute_balanced_ranges(
        keyed_df, total_size / (shards * ranges_per_shard)
    )

    # The global window is safe: the range count stays near the requested one at any table size.
    midpoint = F.sum("bytes").over(Window.orderBy("range")) - col("bytes") / 2
    slot_offset = F.sum("records").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("records")
    layout_df = ranges_df.withColumn(
        "shard", floor(midpoint / total_size * shards).cast("int")
    )
    layout_df = layout_df.select("range", "shard", slot_offset.alias("first_slot"))
    row_number = F.row_number().over(Window.partitionBy("range").orderBy("place"))
    return (
        _with_range(keyed_df, splitters)
        .join(broadcast(layout_df), "range")
        .select(
            "row", "size", "shard", (col("first_slot") + row_number - 1).alias("slot")
        )
    )


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    num_partitions = shuffle_partitions(assigned_df.sparkSession)
    partitioned_df = assigned_df.repartitionByRange(num_partitions, "shard", "slot")
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _with_sort_key(df: DataFrame) -> DataFrame:
    """Add a unique sort key, `place`. Numbering duplicates yields the same keys on every run."""
    duplicate_keys_df = df.groupBy("key", "tie").count().filter("count > 1")
    duplicates_df = checkpoint(
        df.select("key", "tie", "id").join(
            duplicate_keys_df, ["key", "tie"], "left_semi"
        )
    )
    numbered_df = add_running_aggregates(
        duplicates_df, ["key", "tie"], ["id"], copy=preceding_agg(F.sum, lit(1))
    )
    sort_key = struct("key", "tie", coalesce("copy", lit(0)).alias("copy")).alias(
        "place"
    )
    return broadcast_or_salted_join(
        df, numbered_df.select("id", "copy"), ["id"], "left"
    ).select("row", "size", sort_key)


def _compute_balanced_ranges(
    df: DataFrame, target_size: float
) -> tuple[list[_SortKey], DataFrame]:
    """Return splitters about `target_size` bytes apart and exact per-range byte and row counts."""
    splitters: list[_SortKey] = []
    for attempt in count():
        bucketed_df = _with_range(df.select("place", "size"), splitters)
        aggregates = alias_columns(bytes=F.sum("size"), records=F.count("*"))
        ranges_df = checkpoint(bucketed_df.groupBy("range").agg(*aggregates))
        oversized_df = ranges_df.filter(
            (col("bytes") > _MAX_RANGE_SIZE_FACTOR * target_size) & (col("records") > 1)
        )
        to_split_df = (
            bucketed_df.join(broadcast(oversized_df), "range", "left_semi")
            if attempt
            else bucketed_df
        )
        new_splitters = _sample_splitters(to_split_df, target_size, attempt).difference(
            splitters
        )
        if attempt and not new_splitters:
            return splitters, ranges_df
        splitters = sorted(new_splitters.union(splitters))


def _sample_splitters(
    bucketed_df: DataFrame, target_size: float, attempt: int
) -> set[_SortKey]:
    """Return the keys where a range's size-weighted sample crosses a multiple of `target_size`."""
    bytes_per_sample = target_size / _SAMPLES_PER_RANGE
    uniform = pmod(xxhash64(lit(attempt), "place"), lit(1 << 53)) / (1 << 53)
    weight = greatest("size", lit(bytes_per_sample))
    cum_weight = F.sum(weight).over(Window.partitionBy("range").orderBy("place"))
    crossings = floor(cum_weight / target_size) - floor(
        (cum_weight - weight) / target_size
    )
    is_hot_key = (
        F.sum("passed").over(Window.partitionBy("range", "place.key"))
        >= _MAX_RANGE_SIZE_FACTOR
    )
    splitters_df = (
        bucketed_df.filter(uniform * bytes_per_sample < col("size"))
        .withColumn("passed", crossings)
        .filter("passed > 0")
        .select("place", is_hot_key)
    )
    return {
        tuple(sort_key) if is_hot else (sort_key.key, _MIN_INT64, _MIN_INT64)
        for sort_key, is_hot in splitters_df.collect()
    }


def _with_range(df: DataFrame, splitters: list[_SortKey]) -> DataFrame:
    splitters_json = json.dumps(
        [dict(zip(_SORT_KEY_FIELDS, splitter)) for splitter in splitters]
    )
    boundaries = from_json(
        lit(splitters_json), "array<struct<key:long,tie:long,copy:long>>"
    )
    return with_columns_no_pushdown(
        df, range=bisect(boundaries, max(len(splitters), 1), col("place"))
    )
