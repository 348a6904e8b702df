"""Outbox publishing, auditing, backfill and cleanup."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.headers import header
from orderloom.jobs import corrections, retention
from orderloom.model import OUTBOX_RETENTION_HOURS
from orderloom.operators import outbox
from orderloom.plans import EXPORTED_AT
from orderloom.session import generate_output_path
from orderloom.sources.catalog import OUTBOX, open_store
from orderloom.sources.store import Store
from orderloom.sources.tables import read_tables, stream_table
from orderloom.streaming import relay
from orderloom.streaming.runner import StreamOptions


def outbox_relay(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions = StreamOptions(),
    also_follow: tuple[str, ...] = (),
) -> DataFrame:
    """Publish outbox rows to their topics as they arrive and return the published records.

    Each row becomes one record in its target topic, keyed by order and with its event type as a
    header. Rows are not parsed or corrected, so a misspelt topic gets its own directory.

    If the input is a job's output directory, such as the intake job's, the relay streams its
    commits and those of the directories in `also_follow`. The output can then be used as a source
    for downstream streams.
    """
    if also_follow or Store(spark, data_dir).folders(OUTBOX):
        source_dirs = [data_dir, *also_follow]
        published = relay.relay_stored_outboxes(
            source_dirs, Store(spark, output), stream
        )
    else:
        outbox_events = stream_table(
            spark, data_dir, "outbox_events", stream.batch_size
        )
        published = relay.relay_outbox(
            outbox_events, output or generate_output_path(spark), stream
        )
    event_type = header("eventType").alias("event_type_header")
    return published.select(
        "outbox_id", "topic", "record_key", "record_value", event_type
    )


def outbox_relay_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXPORTED_AT,
    retention_hours: int = OUTBOX_RETENTION_HOURS,
) -> DataFrame:
    """Report each outbox row's delivery status, delivery count and publish latency.

    Records are matched to rows by string equality on topic, key and value. A row that is 'missing'
    and past retention is `at_risk`: the next cleanup would permanently delete its event.
    """
    outbox_events, records = read_tables(
        spark, data_dir, "outbox_events", "topic_records"
    )
    return outbox.relay_audit(outbox_events, records, now, retention_hours)


def outbox_relay_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly relay status and latency for each topic.

    The status is UP if all rows written in the hour were published, DOWN if none were, and DEGRADED
    otherwise. Latency covers published rows only.
    """
    return outbox.relay_health(
        *read_tables(spark, data_dir, "outbox_events", "topic_records")
    )


def outbox_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Backfill missing outbox events for stored orders and return the new events.

    An order with neither an outbox row nor a valid record would never be charged. The new event
    uses the order's timestamp, lines and stored total. Orders with malformed lines are skipped.
    """
    store = open_store(spark, output, data_dir, OUTBOX)
    orders, records = read_tables(spark, data_dir, "stored_orders", "topic_records")
    return corrections.backfill_outbox(store, orders, records, now).select(
        "aggregateid",
        "aggregatetype",
        "type_name",
        "createdat",
        "line_count",
        "total_price",
        "payload",
    )


def outbox_cleanup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXPORTED_AT,
    retention_hours: int = OUTBOX_RETENTION_HOURS,
) -> DataFrame:
    """Purge expired rows from the stored outbox and return the rest; intended to run hourly.

    Rows are deleted by age alone, and a row exactly at the retention cutoff is kept. Run
    `outbox_relay_audit` first to check whether any unpublished rows would be deleted.
    """
    store = open_store(spark, output, data_dir, OUTBOX)
    retention.purge_outbox(store, now, retention_hours)
    return store.read(OUTBOX)
