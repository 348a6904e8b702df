"""Per-key throttling: emit one row, then suppress further rows for a fixed quiet period.

Each emitted row depends on the previous one, so a key's emitted rows form a chain. To resolve it
without collecting a hot key in one task, the remaining time range is split into spans of one period
and only the first few rows of each span are fetched. These rows almost always determine the whole
chain. When they do not, the next iteration resumes from the last confirmed row.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from orderloom.algorithms.skew import salted_join
from orderloom.functions.rows import is_true, alias_columns
from orderloom.functions.time import to_micros, micros_between, shift_timestamp
from orderloom.session import checkpoint

ROWS_PER_SPAN = 64


def throttle_rows(
    df: DataFrame,
    key: str,
    active_periods: DataFrame,
    period: timedelta,
    rows_per_span: int = ROWS_PER_SPAN,
) -> DataFrame:
    """Return the rows that occur at least `period` after the last emitted row for their key.

    `df` has the key and an ordering struct, `place`, whose first field is the timestamp `at`.
    `active_periods` has the `expires_at` of each key that starts in a quiet period.
    """
    df = checkpoint(df)
    first_at = col("first.at")
    emit_first = ~is_true(first_at < col("expires_at"))
    expiry = when(emit_first, shift_timestamp(first_at, period)).otherwise(
        col("expires_at")
    )
    chains = checkpoint(
        df.groupBy(key)
        .agg(F.min("place").alias("first"), F.max("place.at").alias("last_at"))
        .join(active_periods, key, "left")
        .select(
            key,
            "last_at",
            *alias_columns(expires_at=expiry, passed=when(emit_first, array("first"))),
        )
    )
    segments = [chains]
    while not (
        pending_df := chains.filter("last_at >= expires_at").drop("passed")
    ).isEmpty():
        chains = checkpoint(_advance_chains(df, key, pending_df, period, rows_per_span))
        segments.append(chains)
    return reduce(DataFrame.union, segments).select(
        key, explode("passed").alias("place")
    )


def _advance_chains(
    df: DataFrame, key: str, chains: DataFrame, period: timedelta, rows_per_span: int
) -> DataFrame:
    """Advance each chain by at least one row, returning its new `passed` rows and `expires_at`."""
    span_offset = pmod(micros_between("expires_at", "place.at"), to_micros(period))
    span_end = timestamp_micros(
        unix_micros("place.at") - span_offset + to_micros(period)
    )
    rank = row_number().over(Window.partitionBy(key, "span_end").orderBy("place"))
    unseen_until = when(col("rank") == rows_per_span, col("span_end")).alias(
        "unseen_until"
    )

    def build_state(expires_at: Column, emitted: Column, is_stalled: Column) -> Column:
        return struct(
            *alias_columns(expires_at=expires_at, passed=emitted, lost=is_stalled)
        )

    def update_state(acc: Column, row: Column) -> Column:
        sort_key = row["place"]
        expires_at = acc["expires_at"]
        is_stalled = acc["lost"]
        advanced_state = build_state(
            shift_timestamp(sort_key["at"], period),
            array_append(acc["passed"], sort_key),
            is_stalled,
        )
        needs_refetch = is_stalled | is_true(expires_at < row["unseen_until"])
        return when(
            ~is_stalled & (sort_key["at"] >= expires_at), advanced_state
        ).otherwise(build_state(expires_at, acc["passed"], needs_refetch))

    initial_state = build_state(
        col("expires_at"), F.slice("fetched.place", 1, 0), lit(False)
    )
    return (
        salted_join(df, chains, [key])
        .filter("place.at >= expires_at")
        .withColumn("span_end", span_end)
        .withColumn("rank", rank)
        .filter(col("rank") <= rows_per_span)
        .groupBy(chains.columns)
        .agg(sort_array(collect_list(struct("place", unseen_until))).alias("fetched"))
        .select(
            key,
            "last_at",
            aggregate("fetched", initial_state, update_state).alias("chain"),
        )
        .select(key, "last_at", "chain.expires_at", "chain.passed")
    )
