"""Stage intermediate tables in the shared directory so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession

from orderloom.session import checkpoint, generate_output_path
from orderloom.sources.files import Files

Stage = Callable[[DataFrame], DataFrame]

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and the Python worker each hold several Arrow batches off-heap at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}

# Staged data is mostly hashes, which gain nothing from dictionary encoding or heavy compression.
_FAST_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet in a new directory and read it back.

    Upstream shuffle files are no longer needed after the write and are cleaned up immediately. A
    job therefore needs disk space only for its largest step rather than for all steps combined.
    """
    spark = df.sparkSession
    path = path or generate_output_path(spark)
    with configured(spark, _STAGING_CONF):
        df.write.options(**_FAST_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_partitioned(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Partition, sort and checkpoint `df` so that joins on `keys` need not shuffle or sort it."""
    # Disable AQE: checkpointing an adaptive plan loses its output partitioning and ordering.
    with configured(
        df.sparkSession, _STAGING_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        return checkpoint(df.repartition(*keys).sortWithinPartitions(*keys))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    _configure(spark, settings)
    try:
        yield
    finally:
        _configure(spark, previous_settings)


def _configure(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a staging function like `stored` whose tables are deleted when the context exits."""
    table_ids = count()
    with Files.temporary_folder(spark) as temp_dir:
        yield lambda df: stored(df, f"{temp_dir}/{next(table_ids)}")
