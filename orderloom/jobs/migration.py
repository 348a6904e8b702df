"""Migrate the archive to the next envelope schema version."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.operators.migration import Migration, migrate
from orderloom.sources.store import Store, Table, replace
from orderloom.sources.tables import SCHEMAS

MIGRATED = Table(
    "migrated_records",
    f"{SCHEMAS['topic_records']}, schema_version int, outcome string",
)


def migrate_archive(store: Store, records: DataFrame, migration: Migration) -> None:
    """Write a copy of all event records, migrated where possible and partitioned by topic."""
    store.commit(
        replace(MIGRATED, migrate(records, migration), destination=col("topic"))
    )
