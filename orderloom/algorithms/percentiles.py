"""Exact percentiles for groups of any size.

Spark's `percentile` collects all values of a group in one task. This module builds a histogram
first, then ranks each distinct value within its group using a sliced cumulative sum.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    try_divide,
    when,
)

from orderloom.algorithms.running import (
    preceding_agg,
    group_agg,
    add_running_aggregates,
)
from orderloom.functions.rows import alias_columns
from orderloom.session import checkpoint_and_count


def ranked_values(
    df: DataFrame, keys: Sequence[str], value: str, **counts: Column
) -> DataFrame:
    """Return one row per group and distinct `value`, with its frequency (`weight`) and `counts`.

    `rows_below` counts the group's smaller values and `group_size` counts all of its values.
    Nulls have a weight of 0.
    """
    histogram = df.groupBy(*keys, value).agg(
        count(value).alias("weight"), *alias_columns(**counts)
    )
    histogram, row_count = checkpoint_and_count(histogram)
    return add_running_aggregates(
        histogram,
        keys,
        [coalesce(value, lit(0))],
        at_most=row_count,
        rows_below=preceding_agg(F.sum, "weight"),
        group_size=group_agg(F.sum, "weight"),
    )


def value_at_rank(
    rank: Column, value: Column | str, rows_below_col: str = "rows_below"
) -> Column:
    """Build an aggregate over ranked values that selects the value at a zero-based `rank`."""
    value = col(value) if isinstance(value, str) else value
    return F.max(when(coalesce(rows_below_col, lit(0)) <= rank, value))


def interpolate_percentile(
    fraction: float,
    value: Column | str,
    rows_below_col: str = "rows_below",
    group_size_col: str = "group_size",
) -> Column:
    """Aggregate ranked values to a percentile, interpolated at rank `fraction * (n - 1)`."""
    rank = (col(group_size_col) - 1) * fraction
    lower = value_at_rank(floor(rank), value, rows_below_col)
    upper = value_at_rank(ceil(rank), value, rows_below_col)
    return lower + (upper - lower) * F.max(rank - floor(rank))


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    **counts: Column,
) -> DataFrame:
    """Compute `size`, `mean`, `lowest`, `highest` and named percentiles per group, ignoring nulls.

    `counts` are additional count aggregates, computed over all rows in the same pass.
    """
    total_weight = F.sum("weight")
    return (
        ranked_values(df, keys, value, **counts)
        .groupBy(*keys)
        .agg(
            total_weight.alias("size"),
            try_divide(F.sum(col(value) * col("weight")), total_weight).alias("mean"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            *(
                interpolate_percentile(fraction, value).alias(name)
                for name, fraction in percentiles.items()
            ),
            *(F.sum(name).alias(name) for name in counts),
        )
    )
