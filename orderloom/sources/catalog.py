"""Definitions of stored tables shared by multiple jobs."""

from pyspark.sql import SparkSession

from orderloom.sources.store import Store, Table
from orderloom.sources.tables import read_table, stored_table

ORDERS = stored_table("stored_orders")
OUTBOX = stored_table("outbox_events")
RECORDS = stored_table("topic_records")
PAYMENTS = stored_table("payments")
IDEMPOTENCY_KEYS = stored_table("idempotency_keys")


def open_store(
    spark: SparkSession, root: str | None, data_dir: str, *tables: Table
) -> Store:
    """Open a store with `tables` seeded from the input tables of the same names."""
    return Store(
        spark,
        root,
        {table: read_table(spark, data_dir, table.name) for table in tables},
    )
