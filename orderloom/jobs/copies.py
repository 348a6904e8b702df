"""Full table copies: service database snapshots and repartitioned topics.

Either output directory can be used as input to other jobs.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length

from orderloom.functions.identifiers import topic_folder
from orderloom.functions.money import TABLE_MONEY_SUM
from orderloom.functions.rows import alias_columns
from orderloom.functions.time import utc_date
from orderloom.operators.topics import new_positions
from orderloom.session import checkpoint
from orderloom.sources.catalog import ORDERS, OUTBOX, PAYMENTS, RECORDS
from orderloom.sources.store import Store, Table, replace
from orderloom.sources.tables import POSITION


class _SnapshotSpec(NamedTuple):
    """The columns used to partition a table and compute its control totals."""

    time: str
    category: str
    amount: str = "null"
    text: str = "null"


_SERVICE_TABLES = {
    ORDERS: _SnapshotSpec(
        "created_at", "status", amount="total_price", text="items_json"
    ),
    PAYMENTS: _SnapshotSpec("created_at", "status", amount="total_price"),
    OUTBOX: _SnapshotSpec("createdat", "aggregatetype", text="payload"),
}


def take_snapshot(store: Store, read_table: Callable[[str], DataFrame]) -> None:
    """Overwrite the order, payment and outbox tables, partitioned by day, in a single commit."""
    store.commit(
        *(
            replace(table, read_table(table.name), day=utc_date(spec.time))
            for table, spec in _SERVICE_TABLES.items()
        )
    )


def control_totals(store: Store) -> DataFrame:
    """Compute snapshot totals by table, day and category for reconciliation with the source."""

    def compute_totals(table: Table, spec: _SnapshotSpec) -> DataFrame:
        day = utc_date(spec.time)
        category = col(spec.category)
        measures = alias_columns(
            row_count=count("*"),
            amount=F.sum(expr(spec.amount)).cast(TABLE_MONEY_SUM),
            text_bytes=F.sum(octet_length(expr(spec.text))),
            min_id=F.min("id"),
            max_id=F.max("id"),
        )
        group_cols = alias_columns(
            table_name=lit(table.name), created_day=day, category=category
        )
        return store.read(table).groupBy(group_cols).agg(*measures)

    return reduce(
        DataFrame.union, (compute_totals(*entry) for entry in _SERVICE_TABLES.items())
    )


def repartition_topics(
    store: Store, records: DataFrame, num_partitions: int
) -> DataFrame:
    """Write all records with new partitions and offsets, and return the old-to-new mapping."""
    if num_partitions < 1:
        raise ValueError("a topic needs at least one partition")
    assignments = checkpoint(new_positions(records, num_partitions))
    position_cols = {
        "partition_id": col("new_partition"),
        "record_offset": col("new_offset"),
    }
    repartitioned = records.join(assignments, POSITION).withColumns(position_cols)
    store.commit(replace(RECORDS, repartitioned, destination=topic_folder("topic")))
    return assignments
