"""Delete rows that are past their retention period.

Rows are partitioned by expiry date, so later runs can drop whole partitions and rewrite only
those that contain both expired and unexpired rows.
"""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, coalesce, lit

from orderloom.functions.time import shift_timestamp, utc_date
from orderloom.model import OUTBOX_RETENTION_HOURS
from orderloom.operators.topics import has_expired, with_expiry
from orderloom.sources.catalog import OUTBOX, RECORDS
from orderloom.sources.store import Store, Table, replace, row_folder

ExpiryTransform = Callable[[DataFrame], DataFrame]


def purge_outbox(
    store: Store, now: datetime, retention_hours: int = OUTBOX_RETENTION_HOURS
) -> None:
    """Delete outbox rows older than the retention period, whether or not they were relayed."""
    expires_at = shift_timestamp("createdat", timedelta(hours=retention_hours))
    delete_expired_rows(
        store, OUTBOX, lambda df: df.withColumn("kept_until", expires_at), now
    )


def purge_topics(store: Store, settings: DataFrame, now: datetime) -> None:
    """Delete records older than their topic's retention period."""
    delete_expired_rows(store, RECORDS, lambda df: with_expiry(df, settings), now)


def delete_expired_rows(
    store: Store,
    table: Table,
    add_expiry: ExpiryTransform,
    now: datetime,
    progress: Mapping | None = None,
) -> None:
    """Delete rows whose `kept_until`, added by `add_expiry`, has passed, and commit `progress`."""
    is_expired = has_expired(now)
    unchanged_folders = []
    if store.folders(table):
        # Safe to collect: one row per partition folder, or roughly one per day of retention.
        folder_stats = (
            add_expiry(
                store.scan(table, store.folders(table)).withColumn(
                    "folder", row_folder()
                )
            )
            .groupBy("folder")
            .agg(bool_or(is_expired).alias("some"), bool_and(is_expired).alias("every"))
            .collect()
        )
        unchanged_folders = sorted(row.folder for row in folder_stats if not row.some)
        if len(unchanged_folders) == len(folder_stats):
            if progress:
                store.commit(progress=progress)
            return
        df = store.scan(
            table, [row.folder for row in folder_stats if row.some and not row.every]
        )
    else:
        df = store.read(table, with_commit=True)
    expiry_date = coalesce(utc_date("kept_until").cast("string"), lit("never"))
    change = replace(
        table,
        add_expiry(df).filter(~is_expired),
        unchanged_folders,
        expires=expiry_date,
    )
    store.commit(change, progress=progress)
