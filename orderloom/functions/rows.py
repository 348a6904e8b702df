"""General-purpose DataFrame and Column helpers."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def conform_to_schema(df: DataFrame, schema: str, *extra_exprs: str) -> DataFrame:
    """Select and cast the columns of `schema` in order, followed by `extra_exprs`."""
    fields = StructType.fromDDL(schema).fields
    columns = [
        f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}" for f in fields
    ]
    return df.selectExpr(*columns, *extra_exprs)


def is_true(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return condition.eqNullSafe(True)


def explode_matching_labels(conditions: dict[str, Column]) -> Column:
    """Emit one row for each label whose condition is true."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return explode(array_compact(array(*labels)))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often it is referenced."""
    return transform(array(value), func)[0]


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so filters do not recompute them.

    Spark pushes a filter through a projection by inlining the projected expressions.
    It does not push one through a generator, so the columns come from a single-row generator.
    """
    return df.select("*", inline(array(struct(*alias_columns(**columns)))))


def first_in_log_order(*columns: Column | str, where: Column | None = None) -> Column:
    """Aggregate to a struct with the position and `columns` of a group's first record.

    Log order is ascending by timestamp, topic, partition and offset.
    """
    record = struct("record_ts", "topic", "partition_id", "record_offset", *columns)
    return F.min(record if where is None else when(where, record))


def lookup_by_topic(values: Mapping[str, Column | str]) -> Column:
    """Look up each row's `topic` in `values`, returning null for unmapped topics."""
    topic = col("topic")
    return coalesce(*(when(topic == name, value) for name, value in values.items()))
