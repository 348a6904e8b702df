"""Tests for the stored output of batch jobs and their safety under interruption and reruns."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from orderloom.jobs import recovery
from orderloom.model import RetryPolicy
from orderloom.plans import audits, outbox, payments, topics
from orderloom.sources.catalog import IDEMPOTENCY_KEYS, OUTBOX, PAYMENTS, RECORDS
from orderloom.sources.store import Store
from orderloom.sources.tables import read_table
from tests.by_hand.views import analytics_views
from tests.support import rows
from tests.support.arithmetic import murmur2
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import (
    FAILED,
    NOW,
    PLACED,
    PROCESSED,
    RETRY,
    ago,
    make_event,
    make_line_item,
    uid,
)
from tests.support.tables import write_tables
from tests.support.wire import read_envelope, read_items


def stored(spark, output, table, *columns):
    return collect_tuples(Store(spark, output).read(table).select(*columns or "*"))


def outbox_events(spark, output):
    outbox_rows = sorted(
        stored(spark, output, OUTBOX, "createdat", "aggregatetype", "payload")
    )
    return [read_envelope(topic, payload) for _, topic, payload in outbox_rows]


@pytest.mark.parametrize(
    ("policy", "payment", "emitted"),
    [
        (RetryPolicy(failure_rate=0.0), ("SUCCESS", 1), [(PROCESSED, None)]),
        (RetryPolicy(), ("SUCCESS", 2), [(RETRY, 1), (RETRY, 2), (PROCESSED, None)]),
        (
            RetryPolicy(max_attempts=2),
            ("FAILED", 2),
            [(RETRY, 1), (RETRY, 2), (FAILED, None)],
        ),
        (
            RetryPolicy(1.0),
            ("FAILED", 3),
            [(RETRY, 1), (RETRY, 2), (RETRY, 3), (FAILED, None)],
        ),
    ],
)
def test_payment_processing_stores_payment_events_and_idempotency_key(
    spark, arrive, output, policy, payment, emitted
):
    input_dir = arrive(
        topic_records=[make_event(PLACED, 0)],
        payment_draws=rows.make_draw_rows("a", 0.1, 0.3, 0.8),
    )
    payments.payment_processing(spark, input_dir, output=output, policy=policy)
    assert stored(spark, output, PAYMENTS, "status", "attempts") == [payment]
    events = outbox_events(spark, output)
    assert [(event["event_type"], event["attempts"]) for event in events] == emitted
    assert stored(spark, output, PAYMENTS, "transaction_id") == [
        (events[-1]["transaction_id"],)
    ]
    expected_key = tuple(rows.cache_key("a", NOW + timedelta(hours=24)).values())
    assert stored(spark, output, IDEMPOTENCY_KEYS) == (
        [expected_key] if "SUCCESS" in payment else []
    )


def test_second_charge_gets_distinct_ids(spark, arrive, output, tmp_path):
    retrying_payment = rows.payment("a", "RETRYING")
    input_dir = arrive(
        topic_records=[make_event(PLACED, 0)],
        payments=[retrying_payment],
        payment_saves=[{"save_seq": 1} | retrying_payment],
        payment_draws=rows.make_draw_rows("a", 0.1, 0.9),
    )
    payments.payment_processing(spark, input_dir, output=output)
    payments.payment_upsert(spark, input_dir, output=output)
    payments.payment_processing(
        spark, input_dir, output=output, now=NOW + timedelta(days=2)
    )
    ids, payloads = zip(*stored(spark, output, OUTBOX, "id", "payload"))
    assert (
        len({*ids})
        == len({event["event_id"] for event in outbox_events(spark, output)})
        == 2
    )
    relayed_records = [
        rows.record(PROCESSED, n, payload) for n, payload in enumerate(payloads)
    ]
    double_charges_df = audits.double_charges(
        spark, write_tables(tmp_path / "relayed", topic_records=relayed_records)
    )
    assert double_charges_df.count() == 1


def test_dead_lettered_retry_is_recovered_once_payment_exists(spark, arrive, output):
    def run_recovery():
        return collect_tuples(
            topics.dead_letter_recovery(spark, input_dir, output=output)[
                "action", "status"
            ]
        )

    retry = make_event(RETRY, 0)
    input_dir = arrive(
        topic_records=[retry], payment_draws=rows.make_draw_rows("a", 0.1, 0.9)
    )
    assert run_recovery() == [("no_payment", None)]
    assert stored(spark, output, recovery.OUTCOMES, "letter.cause") == [("no_payment",)]
    [(topic, headers)] = stored(
        spark, output, recovery.NEW_DEAD_LETTERS, "topic", "headers"
    )
    assert topic == f"{RETRY}.DLT"
    assert [header["header_key"] for header in headers] == [
        "eventType",
        "error",
        "origin",
    ]

    arrive(topic_records=[make_event(PLACED, 0)])
    assert run_recovery() == [("succeed", "SUCCESS")]
    assert sorted(event["event_type"] for event in outbox_events(spark, output)) == [
        PROCESSED,
        RETRY,
    ]
    assert stored(spark, output, PAYMENTS, "status", "attempts") == [("SUCCESS", 1)]
    assert stored(spark, output, IDEMPOTENCY_KEYS, "expires_at") == [
        (NOW + timedelta(hours=24),)
    ]


def test_repartition_routes_records_by_key_hash_and_preserves_content(
    spark, arrive, output
):
    assert murmur2("abc") == 479470107
    record = rows.record(PLACED, 9, "value", "abc")
    topics.topic_repartition(
        spark, arrive(topic_records=[record]), output=output, partitions=1000
    )
    expected = record | {"partition_id": 107, "record_offset": 0}
    assert_same_rows(read_table(spark, output, "topic_records"), [expected.values()])


def test_backfill_updates_only_missing_amounts(spark, arrive, output):
    without_amount = rows.payment("a", "SUCCESS", amount=0)
    with_amount = rows.payment("b", "FAILED", amount=3)
    orders = [
        rows.make_order_row(name, [make_line_item(price="7.25")]) for name in "ab"
    ]
    input_dir = arrive(payments=[without_amount, with_amount], stored_orders=orders)
    payments.payment_amount_backfill(spark, input_dir, output=output)
    backfilled = without_amount | {"total_price": Decimal("7.25")}
    assert_same_rows(
        stored(spark, output, PAYMENTS), [backfilled.values(), with_amount.values()]
    )


def test_hourly_cleanup_rewrites_only_expiring_date_partition(spark, arrive, output):
    ages = range(0, 100, 7)
    input_dir = arrive(
        outbox_events=[rows.make_outbox_row(age, at=ago(hours=age)) for age in ages]
    )
    files_by_run = []
    for hours in (0, 1, 30):
        now = NOW + timedelta(hours=hours)
        retained_df = outbox.outbox_cleanup(
            spark, input_dir, output=output, now=now, retention_hours=70
        )
        assert_same_rows(
            retained_df.select("id"), [(uid(age),) for age in ages if age + hours <= 70]
        )
        files_by_run.append(
            {Path(urlparse(file).path) for file in retained_df.inputFiles()}
        )
    assert {file.parent.name for file in files_by_run[1] - files_by_run[0]} == {
        "expires=2025-03-17"
    }
    assert {file.parent.name for file in files_by_run[2] - files_by_run[1]} == {
        "expires=2025-03-18"
    }
    unused_folders = Store(spark, output).unused_folders()
    removable_files = {
        file for folder in unused_folders for file in Path(folder).rglob("*.parquet")
    }
    assert removable_files == (files_by_run[0] | files_by_run[1]) - files_by_run[2]


def test_retention_preserves_unexpired_records(spark, arrive, output):
    retained_records = [
        make_event(RETRY, 0, at=ago(hours=24)),
        make_event(PLACED, 0, at=ago(days=99)),
    ]
    input_dir = arrive(
        topic_records=[
            *retained_records,
            make_event(RETRY, 1, at=ago(hours=24, microseconds=1)),
        ],
        topic_settings=[{"topic": RETRY, "retention_ms": 86_400_000}],
    )
    topics.topic_retention(spark, input_dir, output=output)
    assert_same_rows(
        stored(spark, output, RECORDS), [record.values() for record in retained_records]
    )
