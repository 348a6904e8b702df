"""Helpers for checking deterministic plans against their SQL or Python reference implementation."""

import inspect
import uuid

from orderloom.plans import sql
from tests.by_hand import (
    audits,
    envelopes,
    lifecycle,
    loadtests,
    orders,
    outbox,
    payments,
    sales,
    topics,
    views,
)
from tests.support.compare import collect_tuples
from tests.support.rows import PLACED
from tests.support.wire import read_envelope

STATEMENTS = sql.load_sql_statements()
REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (
        audits,
        envelopes,
        lifecycle,
        loadtests,
        orders,
        outbox,
        payments,
        sales,
        topics,
        views,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
EXACT_PLANS = sorted({*STATEMENTS, *REFERENCE_IMPLEMENTATIONS})


def _normalize_envelopes(rows):
    """Parse the envelope in the last column so that comparisons ignore JSON formatting.

    Event IDs are checked for uniqueness and then dropped.
    """
    events = [read_envelope(PLACED, row[-1]) for row in rows]
    assert len({event["event_id"] for event in events}) == len(rows)
    for row, event in zip(rows, events):
        fields = (
            "event_type",
            "occurred_at",
            "schema_version",
            "order_id",
            "customer_id",
        )
        yield *row[:-1], (
            *map(event.get, fields),
            tuple(event["lines"]),
            event["total_price"],
        )


def _normalize_transaction_ids(rows):
    """Replace the transaction IDs of newly successful payments with a placeholder.

    Any ID is accepted as long as it is a unique UUID.
    """
    new_ids = {
        row[0]: uuid.UUID(row[5]) for row in rows if row[2] == "SUCCESS" and row[6]
    }
    assert len(set(new_ids.values())) == len(new_ids)
    return [
        (
            (*row[:5], payments.NEW_TRANSACTION_PLACEHOLDER, True)
            if row[0] in new_ids
            else row
        )
        for row in rows
    ]
