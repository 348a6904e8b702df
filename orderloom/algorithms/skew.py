"""Hot key detection and joins that spread skewed keys across tasks.

Hot keys are detected from a small random sample. The sample only affects partitioning: every row is
processed, and results never depend on which rows were sampled.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderloom.session import checkpoint_and_count

SLICE_ROWS_SETTING = "spark.orderloom.sliceRows"
BROADCAST_ROWS_SETTING = "spark.orderloom.broadcastRows"
_DEFAULTS = {SLICE_ROWS_SETTING: 1024, BROADCAST_ROWS_SETTING: 200_000}

# Inputs below MIN_SLICES are not worth splitting. Inputs above MAX_SLICES get larger slices
# instead, which bounds the sample size regardless of input size.
MIN_SLICES = 32
MAX_SLICES = 8192

# A group is hot if it fills a slice, that is, if it has this many rows in the sample.
SAMPLES_PER_SLICE = 8

# Number of 64-bit hashes that take as much broadcast space as one typical row.
HASHES_PER_ROW = 4


def _get_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def group_hash(keys: Sequence[Column | str]) -> Column:
    """Hash a row's group keys. Collisions are harmless: those groups are split the same way."""
    return xxhash64(lit(0), *keys)


def _num_slices(spark: SparkSession, row_count: int) -> int:
    return min(row_count // _get_setting(spark, SLICE_ROWS_SETTING), MAX_SLICES)


def is_known_small(df: DataFrame, at_most: int | None) -> bool:
    """Return whether the row bound `at_most` shows `df` is too small to split, without counting."""
    return at_most is not None and _num_slices(df.sparkSession, at_most) < MIN_SLICES


def sample_rows(df: DataFrame, row_cost: int = 1) -> DataFrame | None:
    """Sample about `SAMPLES_PER_SLICE` rows per slice. Return None if the input is small."""
    row_count = df.count()
    slice_count = _num_slices(df.sparkSession, row_count * row_cost)
    if slice_count < MIN_SLICES:
        return None
    return df.sample(
        fraction=min(1.0, slice_count * SAMPLES_PER_SLICE / row_count), seed=1
    )


def find_hot_groups(df: DataFrame, group: Column, row_cost: int = 1) -> list[Row]:
    """Collect each hot `group` value and its number of `slices`, up to about `MAX_SLICES` rows."""
    sample_df = sample_rows(df.select(group.alias("group")), row_cost)
    if sample_df is None:
        return []
    slice_count = ceil(F.count("*") / SAMPLES_PER_SLICE).alias("slices")
    return sample_df.groupBy("group").agg(slice_count).filter("slices > 1").collect()


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    row_cost: int = 1,
    at_most: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to handle any skew in `fact_df`.

    A hot key's fact rows are spread over as many salts as needed, and only that key's dimension
    rows are replicated. Salts are derived from row content, so task retries are deterministic;
    exact duplicate fact rows share a salt and should be pre-aggregated.

    If `fact_df` is expensive to compute, pass a cheaper DataFrame with the same key distribution
    as `keys_like`. `row_cost` is the cost of a fact row relative to a typical row and scales the
    number of salts. `at_most` is an upper bound on the fact row count, which may avoid a count.
    """
    join_keys = list(join_keys)
    if is_known_small(fact_df, at_most and at_most * row_cost):
        return fact_df.join(dim_df, join_keys, how)
    # Equal keys produce the same hash only if they have the same type on both sides.
    key_hash = group_hash(
        [col(key).try_cast(fact_df.schema[key].dataType) for key in join_keys]
    )
    hot_groups = find_hot_groups(
        fact_df if keys_like is None else keys_like, key_hash, row_cost
    )
    if not hot_groups:
        return fact_df.join(dim_df, join_keys, how)

    # Salt counts are powers of two, so a few set lookups find a key's count without an extra join.
    groups_by_salt_count = defaultdict(list)
    for row in hot_groups:
        groups_by_salt_count[1 << (row.slices - 1).bit_length()].append(row.group)
    salt_cases = (
        when(key_hash.isin(groups), count)
        for count, groups in groups_by_salt_count.items()
    )
    salt_count = coalesce(*salt_cases, lit(1)).cast("long")
    salted_df = fact_df.withColumn(
        "_salt", pmod(xxhash64(*fact_df.columns), salt_count)
    )
    replicated_df = dim_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    row_weight: Column | None = None,
) -> DataFrame:
    """Use a broadcast join if the dimension is small enough, falling back to a salted join.

    `row_weight` weights each dimension row in the size check, for rows that contain arrays.
    """
    dim_df, dim_size = checkpoint_and_count(dim_df, row_weight)
    if dim_size <= _get_setting(fact_df.sparkSession, BROADCAST_ROWS_SETTING):
        return fact_df.join(broadcast(dim_df), list(join_keys), how)
    return salted_join(fact_df, dim_df, join_keys, how)


def build_prefilter(
    keys_df: DataFrame, exact: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the rows matching `keys_df` before a join.

    This avoids shuffling whole tables to join a small input, such as a micro-batch. If there are
    too many keys to broadcast, their hashes are broadcast instead, or nothing if those are also too
    large. Unmatched rows may then remain for the join to drop, unless `exact` is set.
    """
    (keys_df, key_count), join_keys = (
        checkpoint_and_count(keys_df.distinct()),
        keys_df.columns,
    )
    broadcast_limit = _get_setting(keys_df.sparkSession, BROADCAST_ROWS_SETTING)
    key_hash = group_hash(
        [col(field.name).try_cast(field.dataType) for field in keys_df.schema]
    )

    def apply_prefilter(df: DataFrame) -> DataFrame:
        if key_count <= broadcast_limit:
            return df.join(broadcast(keys_df), join_keys, "left_semi")
        if key_count <= broadcast_limit * HASHES_PER_ROW:
            hashes = broadcast(keys_df.select(key_hash.alias("_wanted")))
            df = df.join(hashes, key_hash == col("_wanted"), "left_semi")
        return salted_join(df, keys_df, join_keys, "left_semi") if exact else df

    return lambda df: apply_prefilter(df).select(df.columns)


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join `df` with materialized 64-bit `ids`, broadcasting them if there are few enough."""
    broadcast_limit = (
        _get_setting(df.sparkSession, BROADCAST_ROWS_SETTING) * HASHES_PER_ROW
    )
    return df.join(
        broadcast(ids) if ids.count() <= broadcast_limit else ids,
        ids.columns,
        "left_anti",
    )
