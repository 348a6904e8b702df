"""Repair and backfill jobs for the payment table, its idempotency cache and the outbox."""

from datetime import datetime

from pyspark.sql import DataFrame

from orderloom.operators.outbox import missing_announcements
from orderloom.operators.payment_updates import (
    validate_saves,
    recovered_amounts,
    repaired_keys,
    get_latest_accepted_saves,
)
from orderloom.session import checkpoint
from orderloom.sources.catalog import IDEMPOTENCY_KEYS, OUTBOX, PAYMENTS
from orderloom.sources.store import Store, Table, add, replace
from orderloom.sources.tables import SCHEMAS

REJECTED_SAVES = Table("refused_saves", SCHEMAS["payment_saves"])


def upsert_payments(store: Store, saves: DataFrame) -> DataFrame:
    """Upsert `saves` into the payment table and return each order's `action` and rejections."""
    validated = checkpoint(validate_saves(saves, store.read(PAYMENTS)))
    latest_saves = checkpoint(get_latest_accepted_saves(validated))
    rejected = store.absent_from(
        REJECTED_SAVES, validated.filter("not accepted"), ["save_seq"]
    )
    store.commit(
        add(PAYMENTS, latest_saves.filter("winner is not null").select("winner.*")),
        add(REJECTED_SAVES, rejected),
    )
    return latest_saves.drop("winner")


def backfill_amounts(store: Store, orders: DataFrame, records: DataFrame) -> DataFrame:
    """Backfill zero-amount payments where possible and return them all with `amount_source`."""
    recovered = checkpoint(recovered_amounts(store.read(PAYMENTS), orders, records))
    store.commit(add(PAYMENTS, recovered.filter("total_price != 0")))
    return recovered


def repair_idempotency_keys(store: Store, now: datetime) -> DataFrame:
    """Reconcile the idempotency cache with the payment table and return each entry's `action`."""
    entries = checkpoint(
        repaired_keys(store.read(IDEMPOTENCY_KEYS), store.read(PAYMENTS), now)
    )
    store.commit(
        replace(IDEMPOTENCY_KEYS, entries.filter("action in ('kept', 'added')"))
    )
    return entries


def backfill_outbox(
    store: Store, orders: DataFrame, records: DataFrame, now: datetime
) -> DataFrame:
    """Insert and return outbox rows for orders whose event was never published."""
    missing_rows = checkpoint(
        missing_announcements(orders, store.read(OUTBOX), records, now)
    )
    store.commit(add(OUTBOX, missing_rows))
    return missing_rows
