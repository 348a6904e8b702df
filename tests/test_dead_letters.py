"""Test dead-lettering on synthetic logs with duplicate retries, nulls and malformed values."""

import pytest

from orderloom.algorithms.skew import SLICE_ROWS_SETTING
from orderloom.plans import topics
from tests.support.compare import assert_same_rows
from tests.support.event_log import measure_spark_work
from tests.support.rows import (
    PLACED,
    RETRY,
    ago,
    cache_key,
    make_event,
    payment,
    record,
)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("copies", [0, 1, 10])
def test_rejected_records_are_dead_lettered_including_duplicates_and_nulls(
    spark, arrive, copies
):
    orders = ["paid", "live key", "old key", "unknown", "unknown"]
    records = [make_event(RETRY, offset, order) for offset, order in enumerate(orders)]
    records += [
        make_event(RETRY, None, "unknown")
        | {"record_key": None, "record_ts": None, "headers": None},
        make_event(RETRY, 5, "unknown") | {"topic": None},
        make_event(PLACED, 6, "unknown"),
        record(RETRY, 7, None),
        record(RETRY, 8, ""),
    ]
    data_dir = arrive(
        topic_records=records * copies,
        payments=[
            payment("paid", "FAILED"),
            payment("none", "FAILED") | {"order_id": None},
        ]
        * 2,
        idempotency_keys=[cache_key("live key"), cache_key("old key", ago(hours=1))],
    )
    causes = dict.fromkeys([2, 3, 4, None], "no_payment") | {
        7: "null_value",
        8: "unreadable",
    }
    dead_letters_df = topics.dead_letters(spark, data_dir).select(
        "record_offset", "cause"
    )
    assert_same_rows(dead_letters_df, [*causes.items()] * copies)


def test_many_retried_orders_are_shuffled_only_once(
    spark, arrive, configured, tmp_path
):
    retries = [make_event(RETRY, order, order) for order in range(1000)]
    payments = [payment(order, "FAILED") for order in range(1, 1000)]
    data_dir = arrive(topic_records=retries, payments=payments)

    def run():
        assert_same_rows(
            topics.dead_letters(spark, data_dir).select("record_offset"), [(0,)]
        )

    with configured(
        {SLICE_ROWS_SETTING: 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert measure_spark_work(spark, tmp_path, run)["shuffled"] < len(
            payments
        ) + 1.5 * len(retries)
