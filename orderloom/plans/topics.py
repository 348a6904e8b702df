"""Topic pipelines: archiving, retention, dead letter handling and consumer offsets."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import copies, recovery, retention
from orderloom.jobs import dead_letters as letters
from orderloom.model import RetryPolicy
from orderloom.operators import consumers, topics
from orderloom.operators.dead_letters import daily_causes
from orderloom.plans import EXPORTED_AT
from orderloom.session import generate_output_path
from orderloom.sources.catalog import IDEMPOTENCY_KEYS, PAYMENTS, RECORDS, open_store
from orderloom.sources.store import Store
from orderloom.sources.tables import read_table, read_tables
from orderloom.streaming import relay
from orderloom.streaming.runner import StreamOptions, read_record_stream


def topic_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Archive the record stream, partitioned by topic and date, and return a manifest.

    Records from all topics are written unchanged; late records go under their event date. Counts
    per topic, partition and date come from the written files, for reconciliation with the source.
    """
    records = read_record_stream(spark, data_dir, stream)
    return topics.manifest(
        relay.archive_topics(records, output or generate_output_path(spark), stream)
    )


def topic_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Purge expired records from the stored topics and return retained and purged counts.

    A record expires once it is older than its topic's retention period. A missing or negative
    setting means unlimited retention. Returns one row per partition.
    """
    store = open_store(spark, output, data_dir, RECORDS)
    records = store.read(RECORDS)
    settings = read_table(spark, data_dir, "topic_settings")
    retention.purge_topics(store, settings, now)
    return topics.retention_report(records, settings, now)


def topic_repartition(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    partitions: int = 12,
) -> DataFrame:
    """Write a copy of the topics repartitioned by key and return each record's new position.

    Partition assignment matches Kafka's producers, so live traffic can resume on the copy. Records
    that still share a partition keep their order. Records with a null key are assigned based on
    their source partition. New offsets are contiguous from 0.
    """
    records = read_table(spark, data_dir, "topic_records")
    return copies.repartition_topics(Store(spark, output), records, partitions)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the archive, which should be checked before a replay.

    Returns one row per gap within a partition, with the timestamps of the records on either side.
    """
    return topics.offset_gaps(read_table(spark, data_dir, "topic_records"))


def partition_key_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew per partition: load, hottest key and keys split across partitions.

    A high `busiest_share` indicates a hot key, so adding partitions would not help. Record order
    is undefined for keys that span multiple partitions (`split_keys`).
    """
    return topics.key_balance(read_table(spark, data_dir, "topic_records"))


def topic_resume_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records each consumer group would read if it restarted now.

    A group resumes from its latest commit, even if that was a rewind. Without a committed offset,
    analytics consumers start from the earliest offset and other groups from the latest.
    """
    records, commits = read_tables(spark, data_dir, "topic_records", "consumer_commits")
    return consumers.get_unread_records(records, commits)


def consumer_group_lag(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Compute each consumer group's lag per partition and how much of it is past retention.

    `offset_lag` is an offset difference and `unread_records` is a count, so they differ when there
    are offset gaps. The next retention run purges the `expired_unread` records.
    """
    tables = read_tables(
        spark, data_dir, "consumer_commits", "topic_records", "topic_settings"
    )
    return consumers.compute_current_lag(*tables, now)


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's peak and mean lag per topic and hour.

    Lag is the partition's end offset at commit time minus the committed offset, clamped to a
    minimum of 0.
    """
    return consumers.compute_hourly_lag(
        *read_tables(spark, data_dir, "consumer_commits", "topic_records")
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time and size of consumer offset rewinds, which cause redeliveries.

    Each commit is compared with the group's previous commit for the partition. Timestamp ties are
    resolved by taking the highest offset.
    """
    return consumers.find_offset_rewinds(
        read_table(spark, data_dir, "consumer_commits")
    )


def dead_letters(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Route unprocessable records to dead letter topics and return them.

    The cause is 'null_value', 'unreadable', or 'no_payment' for a retry of an unknown order. Each
    dead letter is written to its topic's `.DLT` directory with its key, value, headers and position.
    """
    store = Store(spark, output)
    tables = read_tables(
        spark, data_dir, "topic_records", "payments", "idempotency_keys"
    )
    letters.route_dead_letters(store, *tables, now)
    return store.read(letters.DEAD_LETTERS).drop("record_ts", "headers")


def _read_records_with_dead_letters(
    spark: SparkSession, data_dir: str, folders: tuple[str, ...]
) -> DataFrame:
    """Union the archived records with the dead letters that jobs wrote to `folders`."""
    dead_letter_dfs = (
        letters.letter_records(Store(spark, folder)) for folder in folders
    )
    return reduce(
        DataFrame.unionByName,
        dead_letter_dfs,
        read_table(spark, data_dir, "topic_records"),
    )


def dead_letter_causes(
    spark: SparkSession, data_dir: str, *, letters_of: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate dead letters by error and day.

    IDs in error messages are masked so the same error groups into one row. Only `readable_letters`
    can be replayed. `letters_of` adds dead letters from other jobs' output directories.
    """
    return daily_causes(_read_records_with_dead_letters(spark, data_dir, letters_of))


def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXPORTED_AT,
    letters_of: tuple[str, ...] = (),
) -> DataFrame:
    """Replay eligible dead letters to their source topics and return them.

    A dead letter is eligible if it is parseable, at most 30 days old, and would not charge a settled
    order. Each event is replayed once, with the key, value and headers of its first dead letter.
    `letters_of` adds dead letters from other jobs' output directories.
    """
    store = Store(spark, output)
    records = _read_records_with_dead_letters(spark, data_dir, letters_of)
    letters.replay_dead_letters(
        store, records, read_table(spark, data_dir, "payments"), now
    )
    return store.read(letters.REPLAYED).drop("partition_id", "record_offset", "headers")


def dead_letter_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    policy: RetryPolicy = RetryPolicy(),
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Reprocess the payment consumers' dead letters and return the outcome of each.

    Covers dead letters from the last 30 days and retries that currently have no matching payment.
    Order dead letters and all order records are processed first, so a retry that arrived before its
    order finds the payment. Payments, events and idempotency keys are committed together. Records
    that still fail are kept with their cause; those missing only a payment are retried on the next run.
    """
    store = open_store(spark, output, data_dir, PAYMENTS, IDEMPOTENCY_KEYS)
    records, draws = read_tables(spark, data_dir, "topic_records", "payment_draws")
    recovery.recover_dead_letters(store, records, draws, policy, now)
    return recovery.get_dead_letter_outcomes(store)
