"""Tests that envelope migration changes only the schema version and the configured fields."""

from decimal import Decimal

import pytest

from orderloom.operators.migration import Migration
from orderloom.plans.envelopes import envelope_version_migration
from tests.support.rows import (
    EVENT_TOPICS,
    FAILED,
    RETRY,
    RawJson,
    make_envelope,
    make_event,
    make_line_item,
    record,
    to_json,
)
from tests.support.wire import read_envelope, read_object


def test_migrates_old_records_losslessly_and_leaves_others_unchanged(spark, awkward):
    originals = {
        original.position: original for original in awkward.records(*EVENT_TOPICS)
    }
    result = envelope_version_migration(spark, awkward.folder).collect()
    assert sorted(row[:3] for row in result) == sorted(originals)
    for row in result:
        original = originals[row[:3]]
        if not original.readable or original.schema_version not in (None, 1):
            expected_outcome = "other_version" if original.readable else "unreadable"
            assert (row.outcome, row.record_value) == (
                expected_outcome,
                original.record_value,
            )
            continue
        assert (row.outcome, row.schema_version) == ("migrated", 2)
        before = read_object(original.record_value)
        after = read_object(row.record_value)
        if "totalPrice" in before["payload"]:
            total_price = after["payload"].pop("totalPrice")
            assert isinstance(total_price, str)
            assert Decimal(total_price) == Decimal(before["payload"].pop("totalPrice"))
        assert after == before | {"schemaVersion": 2}
        assert read_envelope(row.topic, row.record_value)


def test_drops_and_casts_configured_fields(spark, arrive):
    input_dir = arrive(
        topic_records=[make_event(RETRY, 0, channel="web", note=None, shelf=7)]
    )
    migration = Migration(removed_fields=("channel",), text_fields=("shelf",))
    [row] = envelope_version_migration(spark, input_dir, migration=migration).collect()
    payload = read_object(row.record_value)["payload"]
    assert payload.keys() == {*make_envelope(RETRY)["payload"], "note", "shelf"}
    assert (payload["shelf"], payload["totalPrice"], payload["note"]) == ("7", 10, None)


@pytest.mark.parametrize(
    "change", [{"removed_fields": ("customerId",)}, {"text_fields": ("attempts",)}]
)
def test_rejects_schema_changes_that_break_consumers(change):
    with pytest.raises(ValueError, match="consumers need"):
        Migration(**change)


def test_preserves_numeric_precision_and_escape_sequences(spark, arrive):
    amount = "1.23456789012345678901E14"
    unknown_field = RawJson(
        r'[1e999, -0.10, {"1":"2 \" 3"}, "\ud83d", "\\ud83d", "\ud83d\ude00", true]'
    )
    line_items = [make_line_item() | {"pricePerItem": RawJson(amount)}]
    original = make_event(
        RETRY, 0, totalPrice=RawJson(amount), items=line_items, unknown=unknown_field
    )
    [row] = envelope_version_migration(
        spark, arrive(topic_records=[original])
    ).collect()
    assert row.outcome == "migrated"
    before, after = map(read_object, (original["record_value"], row.record_value))
    assert after["payload"] == before["payload"] | {"totalPrice": amount}
    assert read_envelope(RETRY, row.record_value)["total_price"] == Decimal(amount)


def test_record_with_duplicate_json_key_is_unchanged(spark, arrive):
    # The duplicate key is synthetic, injected only for this test.
    raw_json = to_json(make_envelope(FAILED)).replace(
        '"reason":', '"reason":"first","reason":'
    )
    input_dir = arrive(topic_records=[record(FAILED, 0, raw_json)])
    [row] = envelope_version_migration(spark, input_dir).collect()
    assert (row.outcome, row.record_value) == ("ambiguous", raw_json)
