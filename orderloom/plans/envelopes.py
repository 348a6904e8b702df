"""Decoding, encoding, validating and migrating event envelopes."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.migration import MIGRATED, migrate_archive
from orderloom.operators import envelopes
from orderloom.operators.migration import Migration
from orderloom.sources.store import Store
from orderloom.sources.tables import read_table


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all event records into typed columns, flagging null and malformed records.

    Returns one row per record in the five event topics. Fields are populated only if `decode_state`
    is 'ok' and the record's topic defines them. A missing version defaults to 1.
    """
    return envelopes.decode_envelopes(read_table(spark, data_dir, "topic_records"))


def envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode successful payments as keyed envelopes for republishing.

    The payment ID is used as the event ID, so the output is deterministic. The value is null for a
    successful payment without a transaction ID.
    """
    return envelopes.encode_payment_envelopes(read_table(spark, data_dir, "payments"))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode order events into one typed row per order line.

    A line is identified by its record's position and `line_no`, so a redelivered order emits its
    lines again. `line_amount` is quantity times price.
    """
    return envelopes.explode_order_lines(read_table(spark, data_dir, "topic_records"))


def schema_version_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the envelope versions and unknown fields in use, by topic and day.

    Use this to assess the impact of a schema change. `defaulted` counts valid records that declare
    no version, and `extended` counts those with extra fields in the envelope or payload.
    """
    return envelopes.summarize_schema_versions(
        read_table(spark, data_dir, "topic_records")
    )


def record_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose key, type, header or total is inconsistent with their topic or payload.

    Consumers accept these records, so a faulty producer would otherwise go unnoticed. Returns one
    row per decodable record and finding: 'key', 'event_type', 'header' or 'total'.
    """
    return envelopes.find_inconsistencies(read_table(spark, data_dir, "topic_records"))


def envelope_version_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    migration: Migration = Migration(),
) -> DataFrame:
    """Write the archive in the next envelope version and return each record's migration outcome.

    `migration` specifies the payload fields to drop or convert to strings. Unknown fields are
    preserved. Malformed records and records of other versions are left unchanged.
    """
    store = Store(spark, output)
    migrate_archive(store, read_table(spark, data_dir, "topic_records"), migration)
    return store.read(MIGRATED).drop("headers")
