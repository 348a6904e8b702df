"""Run streaming queries that commit each micro-batch to a store exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderloom.model import DEAD_LETTER_TOPICS, EVENT_TOPICS
from orderloom.session import checkpoint, create_empty_df
from orderloom.sources import kafka
from orderloom.sources.store import Change, Store
from orderloom.sources.tables import stream_table

BatchHandler = Callable[[DataFrame], Sequence[Change]]


@dataclass(frozen=True)
class StreamOptions:
    """Options for running a streaming query.

    `progress` is the checkpoint location, by default inside the output directory. If `poll_seconds`
    is set, the job polls at that interval; otherwise it processes the available data and stops. If
    `kafka_servers` is set, topic records are read from those brokers instead of the table's files.
    `kafka_start` sets a new job's starting offsets: by default latest for jobs that charge orders
    and earliest for the rest. `batch_size` caps the files or Kafka records per micro-batch.
    """

    progress: str | None = None
    batch_size: int | None = None
    poll_seconds: float | None = None
    kafka_servers: str | None = None
    kafka_start: str | None = None


def resolve_now(now: datetime | None) -> datetime:
    """Return `now` if provided, otherwise the current UTC time."""
    return now or datetime.now(UTC)


def read_record_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions,
    *topics: str,
    default_start: str = "earliest",
) -> DataFrame:
    """Return a stream of records from `topics`, or from all topics if none are given."""
    if options.kafka_servers:
        topic_names = topics or (*EVENT_TOPICS, *DEAD_LETTER_TOPICS)
        starting_offsets = options.kafka_start or default_start
        return kafka.subscribe(
            spark,
            options.kafka_servers,
            topic_names,
            starting_offsets,
            options.batch_size,
        )
    records = stream_table(spark, data_dir, "topic_records", options.batch_size)
    return records.filter(records["topic"].isin(*topics)) if topics else records


def run(
    writer: DataStreamWriter,
    default_checkpoint: str,
    options: StreamOptions,
    on_poll: Callable[[], object] = lambda: None,
) -> None:
    """Start a query and block until it has caught up or, when polling, until it is stopped."""
    interval = options.poll_seconds
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(
        checkpointLocation=options.progress or default_checkpoint
    )
    try:
        while interval and not query.awaitTermination(interval):
            on_poll()
        query.awaitTermination()
    finally:
        query.stop()


def run_micro_batches(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: BatchHandler,
    options: StreamOptions,
    aggregated: bool = False,
    due: Callable[[], DataFrame] | None = None,
    on_poll: Callable[[], object] | None = None,
) -> None:
    """Commit the changes that `process_batch` returns for each micro-batch of `stream`.

    The batch ID is committed with the changes, so a batch that Spark replays after a failure is
    skipped. An `aggregated` stream runs in update mode and emits only changed groups. `due` returns
    the stored rows that are due; if there are any, `process_batch` runs even without new input.
    A polling stream that does not use `due` can pass `on_poll` to do other work between polls.
    """
    empty_df = create_empty_df(store.spark, stream.schema)
    commit_lock = Lock()

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_committed = store.progress.get(name, {"query": query_id, "batch": -1})
        if (
            last_committed["query"] != query_id
            or batch_id > last_committed["batch"] + 1
        ):
            raise ValueError(
                f"the checkpoint of {name} does not belong to {store.root}"
            )
        if aggregated:
            # Spark only saves state for a fully read batch, so materialize even skipped batches.
            batch = checkpoint(batch)
        if batch_id > last_committed["batch"]:
            with commit_lock:
                # The union rebinds the batch to the store's SparkSession, where AQE is enabled.
                changes = process_batch(empty_df.union(batch))
                store.commit(
                    *changes, progress={name: {"query": query_id, "batch": batch_id}}
                )

    def process_due_rows() -> None:
        with commit_lock:
            if due and not due().isEmpty():
                store.commit(*process_batch(empty_df))

    initial_version = store.version
    writer = stream.writeStream.outputMode(
        "update" if aggregated else "append"
    ).foreachBatch(commit_batch)
    run(
        writer,
        f"{store.root}/_progress/{name}",
        options,
        on_poll=on_poll or process_due_rows,
    )
    if store.version == initial_version:
        process_due_rows()
