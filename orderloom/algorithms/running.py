"""Running aggregates over ordered groups of any size.

A plain window sends a whole group to one task. This module splits large groups into contiguous
slices, scans them in parallel, and merges each slice with a one-row summary of the preceding
slices. Lag, as-of join, rank and cumulative sum are all special cases of this prefix scan.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    collect_set,
    count,
    from_json,
    get,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from orderloom.algorithms.skew import (
    SAMPLES_PER_SLICE,
    group_hash,
    is_known_small,
    sample_rows,
)
from orderloom.functions.rows import bind
from orderloom.session import checkpoint_and_count

_SLICE = "_slice"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_MERGE_FUNCTIONS = {
    F.max: greatest,
    F.min: least,
    F.sum: lambda a, b: coalesce(a + b, a, b),
}


class Measure(NamedTuple):
    """An aggregate for `add_running_aggregates`; see `preceding_agg` and `group_agg`."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    whole_group: bool

    def over(self, value: Column | str, window: WindowSpec) -> Column:
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def merged(self, within_slice: Column, across_slices: Column) -> Column:
        if self.whole_group:
            return coalesce(across_slices, within_slice)
        return _MERGE_FUNCTIONS[self.aggregate](within_slice, across_slices)


class _GroupSlicing(NamedTuple):
    """Expressions for whether a row's group is sliced and which slice the row belongs to."""

    applies: Column
    slice: Column


def preceding_agg(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> Measure:
    """Define an `F.sum`, `F.min` or `F.max` over preceding rows; null if none has a value."""
    return Measure(aggregate, value, whole_group=False)


def group_agg(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> Measure:
    """Define an `F.sum`, `F.min` or `F.max` over all rows of the group."""
    return Measure(aggregate, value, whole_group=True)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slices: Column | None = None,
    at_most: int | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add `measures` to each row, partitioned by `keys` and sorted ascending by `order`.

    Key and order columns must not be null. `slices` must be non-decreasing in sort order and have
    a bounded number of rows per value. If omitted, hot groups are split at sampled boundaries,
    which works for any distribution. `df` is read several times, so checkpoint it if it is
    expensive. `at_most` is an upper bound on its row count that lets small inputs skip slicing.
    """
    keys = list(keys)
    if is_known_small(df, at_most):
        return _aggregate_over_window(df, keys, order, measures)
    slicing = (
        _slice_hot_groups(df, keys, order)
        if slices is None
        else _GroupSlicing(lit(True), slices)
    )
    if slicing is None:
        return _aggregate_over_window(df, keys, order, measures)

    sliced_df = df.withColumn(_SLICE, slicing.slice)
    slice_keys = [*keys, _SLICE]
    slice_totals = (
        sliced_df.filter(slicing.applies)
        .groupBy(slice_keys)
        .agg(*(m.aggregate(m.value).alias(name) for name, m in measures.items()))
    )
    carry_measures = {
        f"_carried_{name}": m._replace(value=name) for name, m in measures.items()
    }
    if slices is None:
        summaries = _aggregate_over_window(slice_totals, keys, [_SLICE], carry_measures)
    else:
        # The number of explicit slices grows with the input, so the summaries may need slicing too.
        blocks, block_count = checkpoint_and_count(
            slice_totals.withColumnRenamed(_SLICE, "_block")
        )
        summaries = add_running_aggregates(
            blocks, keys, ["_block"], at_most=block_count, **carry_measures
        )
        summaries = summaries.withColumnRenamed("_block", _SLICE)
    merged_cols = [
        m.merged(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, m in measures.items()
    ]
    return (
        _aggregate_over_window(sliced_df, slice_keys, order, measures)
        .join(summaries.select(*slice_keys, *carry_measures), slice_keys, "left")
        .select(*df.columns, *merged_cols)
    )


def _aggregate_over_window(
    df: DataFrame,
    keys: list[str],
    order: Sequence[Column | str],
    measures: dict[str, Measure],
) -> DataFrame:
    """Compute the measures with a plain window, for groups known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: m.over(m.value, window) for name, m in measures.items()}
    )


def _slice_hot_groups(
    df: DataFrame, keys: list[str], order: Sequence[Column | str]
) -> _GroupSlicing | None:
    """Split hot groups into slices of roughly equal size. Return None if no group is hot."""
    key_hash = group_hash(keys)
    order_cols = [F.col(col) if isinstance(col, str) else col for col in order]
    sort_key = struct(
        key_hash.alias("group"),
        *(col.alias(f"part_{i}") for i, col in enumerate(order_cols)),
    )
    sample_df = sample_rows(df.select(sort_key.alias("place")))
    if sample_df is None:
        return None
    rank = row_number().over(Window.partitionBy("place.group").orderBy("place"))
    split_info = (
        sample_df.withColumn("rank", rank)
        .filter(F.col("rank") % SAMPLES_PER_SLICE == 0)
        .agg(
            count("*").alias("cut_count"),
            to_json(sort_array(collect_list("place")), _TIMESTAMP_OPTIONS).alias(
                "cuts"
            ),
            collect_set("place.group").alias("groups"),
        )
        .first()
    )
    if not split_info.cut_count:
        return None
    boundaries = from_json(
        lit(split_info.cuts),
        ArrayType(sample_df.schema["place"].dataType),
        _TIMESTAMP_OPTIONS,
    )
    is_hot = key_hash.isin(split_info.groups)
    slice_index = bind(
        sort_key, lambda value: bisect(boundaries, split_info.cut_count, value)
    )
    return _GroupSlicing(is_hot, coalesce(when(is_hot, slice_index), lit(0)))


def bisect(sorted_values: Column, length: int, value: Column) -> Column:
    """Count the elements <= `value` by binary search over a sorted array of size `length`."""

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(get(sorted_values, next_index - 1) <= value, next_index).otherwise(
            index
        )

    strides = [1 << bit for bit in reversed(range(length.bit_length()))]
    return F.aggregate(lit(strides), lit(0), advance)
