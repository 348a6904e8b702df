"""Mergeable relative-error quantile sketches (DDSketch; Masson et al., 2019) as DataFrames.

Values are counted in logarithmic buckets. Sketches merge by adding counts, so the result does not
depend on how rows were partitioned, and a stored sketch can be merged with a later one.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, when

RELATIVE_ERROR = 0.005

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Zero has a dedicated bucket, below that of the smallest positive double.
_ZERO_BUCKET = -100_000


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count `n` per `keys` and `bucket`. `value_col` must be non-negative."""
    log_index = ceil(F.log(value_col) / log(_GAMMA))
    bucket = when(col(value_col) > 0, log_index).otherwise(_ZERO_BUCKET).alias("bucket")
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket)
        .agg(count("*").alias("n"))
    )


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same `keys`."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches_df: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's value count `n` and one quantile column per name in `probabilities`."""
    window = Window.partitionBy(*keys)
    cumulative_df = sketches_df.withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("bucket")),
            "total": F.sum("n").over(window),
        }
    )
    bucket_value = 2 * F.pow(lit(_GAMMA), "bucket") / (_GAMMA + 1)
    quantile_cols = [
        F.min(when(col("reached") >= probability * col("total"), bucket_value)).alias(
            name
        )
        for name, probability in probabilities.items()
    ]
    return cumulative_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
