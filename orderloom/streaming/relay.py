"""Streaming jobs that relay outbox rows to their topics and archive topic records.

Spark's file sink logs the files of each committed batch, so readers see every record exactly once.
"""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.functions.headers import header
from orderloom.functions.identifiers import topic_folder
from orderloom.functions.time import utc_date
from orderloom.jobs.relay import relay
from orderloom.operators.outbox import route, with_id_header
from orderloom.session import create_empty_df
from orderloom.sources import kafka
from orderloom.sources.catalog import RECORDS
from orderloom.sources.files import Files
from orderloom.sources.store import Store
from orderloom.streaming.runner import StreamOptions, run

_EXPORT_DIR = f"{RECORDS.name}.parquet"


def _write_stream_and_read_back(
    df: DataFrame, path: str, partition_cols: list[str], options: StreamOptions
) -> DataFrame:
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(partition_cols)
    )
    run(writer, f"{path}/_progress", options)
    return df.sparkSession.read.schema(df.schema).parquet(path).drop(*partition_cols)


def relay_outbox(
    outbox: DataFrame, destination: str, options: StreamOptions
) -> DataFrame:
    """Publish a stream of outbox rows to files partitioned by topic; return all published records.

    If `kafka_servers` is set, the records are written to and read back from those brokers instead.
    """
    records = route(outbox)
    if options.kafka_servers:
        publisher = kafka.publisher(with_id_header(records), options.kafka_servers)
        run(publisher, f"{destination}/_progress", options)
        return _filter_outbox_records(
            kafka.read_all(records.sparkSession, options.kafka_servers)
        )
    output_df = records.withColumn("destination", topic_folder("topic"))
    return _write_stream_and_read_back(output_df, destination, ["destination"], options)


def _filter_outbox_records(records: DataFrame) -> DataFrame:
    return records.withColumn("outbox_id", header("id")).filter("outbox_id is not null")


def relay_stored_outboxes(
    roots: Sequence[str], store: Store, options: StreamOptions
) -> DataFrame:
    """Publish the outbox rows committed to the stores at `roots`; return all published records.

    Records are assigned partitions and offsets in `store`, whose directory other streams can then
    use as input. If `kafka_servers` is set, the records are also sent to those brokers.
    """
    files = Files(store.spark, store.root)
    subdirs = files.subfolders(_EXPORT_DIR) if files.exists(_EXPORT_DIR) else []
    exported_version = max(
        (int(name.split("=")[1]) for name in subdirs if "=" in name), default=-1
    )
    while True:
        relay(
            store,
            {root: Store(store.spark, root) for root in map(files.qualified, roots)},
        )
        if store.version > exported_version:
            _export_records(store, files, exported_version, options)
            exported_version = store.version
        if not options.poll_seconds:
            return _filter_outbox_records(store.read(RECORDS))
        time.sleep(options.poll_seconds)


def _export_records(
    store: Store, files: Files, after_version: int, options: StreamOptions
) -> None:
    """Export records committed after `after_version`, exposing them to file streams atomically."""
    records = store.read_since(RECORDS, after_version)
    if records is None:
        records = create_empty_df(store.spark, RECORDS.schema)
    if options.kafka_servers:
        kafka.send(records, options.kafka_servers)
    staging_dir = f"{_EXPORT_DIR}/.{uuid.uuid4().hex}"
    records.write.parquet(f"{store.root}/{staging_dir}")
    files.rename(staging_dir, f"{_EXPORT_DIR}/commit={store.version}")


def archive_topics(
    records: DataFrame, destination: str, options: StreamOptions
) -> DataFrame:
    """Archive a stream of records unchanged, partitioned by topic and day; return the archive.

    The rebalance hint writes a small partition to one file and splits a large one across many.
    """
    partition_cols = {"source": topic_folder("topic"), "day": utc_date("record_ts")}
    output_df = records.withColumns(partition_cols).hint(
        "rebalance", *map(col, partition_cols)
    )
    return _write_stream_and_read_back(
        output_df, destination, list(partition_cols), options
    )
