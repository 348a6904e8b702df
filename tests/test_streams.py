"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pytest
from orderloom.model import RetryPolicy
from orderloom.plans import PRESENT, resolve_stream_time, payments, sales, topics, views
from orderloom.sources.catalog import IDEMPOTENCY_KEYS, OUTBOX
from orderloom.sources.store import Store
from orderloom.streaming.once import RECENT_DELIVERIES
from orderloom.streaming.retries import RELEASED_RETRIES, WAITING_RETRIES
from orderloom.streaming.runner import StreamOptions
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    NOW,
    PLACED,
    PROCESSED,
    RETRY,
    ago,
    make_draw_rows,
    make_event,
    record,
    uid,
)

OFFSET_KEY = itemgetter("record_offset")
LOG_ORDER_KEY = itemgetter("record_ts", "topic", "partition_id", "record_offset")
FILE_SINKS = {"outbox_relay", "topic_archive"}


def test_store_rejects_mismatched_checkpoint(spark, arrive, output, tmp_path):
    input_dir = arrive(topic_records=[make_event(PLACED, 0)])
    views.orders_per_minute(spark, input_dir, output=output)
    mismatched_options = StreamOptions(progress=str(tmp_path / "elsewhere"))
    with pytest.raises(Exception, match="does not belong"):
        views.orders_per_minute(
            spark, input_dir, output=output, stream=mismatched_options
        )


def test_archive_preserves_columns_and_partitions_by_topic_and_day(
    spark, awkward, output
):
    topics.topic_archive(spark, awkward.folder, output=output)
    original = awkward.arrow("topic_records")
    assert_same_rows(spark.read.parquet(output).select(original.column_names), original)
    assert Path(output, "source=order-placed", "day=2025-03-17").is_dir()


def test_redelivery_in_later_batch_is_not_charged(spark, arrive, output):
    input_dir = arrive(
        topic_records=[make_event(PLACED, 0)], payment_draws=make_draw_rows("a", 0.9)
    )
    payments.payment_service_stream(spark, input_dir, output=output)
    arrive(topic_records=[make_event(PLACED, 1), make_event(RETRY, 0)])
    payments.payment_service_stream(
        spark, input_dir, output=output, now=NOW + timedelta(days=2)
    )
    assert_same_rows(
        Store(spark, output).read(OUTBOX).select("aggregatetype"), [(PROCESSED,)]
    )
    assert Store(spark, output).read(IDEMPOTENCY_KEYS).isEmpty()


def test_retrying_payment_advances_over_time_without_new_input(spark, arrive, output):
    input_dir = arrive(
        topic_records=[make_event(PLACED, 0, "slow"), make_event(PLACED, 1, "quick")],
        payment_draws=make_draw_rows("slow", 0.1, 0.3, 0.9)
        + make_draw_rows("quick", 0.9),
    )
    for seconds, expected_state in [
        (1, ("RETRYING", 1)),
        (2, ("RETRYING", 2)),
        (4, ("SUCCESS", 2)),
    ]:
        now = NOW + timedelta(seconds=seconds)
        states_df = payments.payment_state_stream(
            spark, input_dir, output=output, now=now
        )
        expected = [(uid("slow"), *expected_state), (uid("quick"), "SUCCESS", 1)]
        assert_same_rows(states_df.select("order_id", "status", "attempts"), expected)


def test_late_record_revises_deduplicated_output(spark, arrive, output):
    def run_deduplication():
        deduplicated_df = payments.first_delivery_stream(
            spark, input_dir, output=output
        )
        return sorted(row.record_offset for row in deduplicated_df.collect())

    records = [
        make_event(PLACED, n, at=ago(hours=hours))
        for n, hours in enumerate([50, 30, 25, 60])
    ]
    input_dir = arrive(topic_records=records[:3])
    assert run_deduplication() == [0, 2]
    arrive(topic_records=records[3:])
    assert run_deduplication() == [1, 3]


def test_old_deliveries_are_evicted_from_state_and_cannot_be_corrected(
    spark, arrive, output
):
    def process_event(event):
        input_dir = arrive(topic_records=[event])
        payments.first_delivery_stream(
            spark, input_dir, output=output, max_lateness_days=1
        )

    process_event(make_event(PLACED, 0, "old", ago(days=2)))
    process_event(make_event(PLACED, 1, "new"))
    state_df = Store(spark, output).read(RECENT_DELIVERIES)
    assert_same_rows(state_df.select("order_id"), [(uid("new"),)])
    with pytest.raises(Exception, match="are forgotten"):
        process_event(make_event(PLACED, 2, "old", ago(days=3)))


def test_future_timestamp_does_not_evict_state_for_other_orders(spark, arrive, output):
    future_event = make_event(PLACED, 1, "ahead", NOW + timedelta(days=300))
    for event in [
        make_event(PLACED, 0),
        future_event,
        make_event(PLACED, 2, at=NOW + timedelta(seconds=1)),
    ]:
        deduplicated_df = payments.first_delivery_stream(
            spark, arrive(topic_records=[event]), output=output
        )
    assert_same_rows(deduplicated_df.select("record_offset"), [(0,), (1,)])


def test_analytics_views_reject_decreasing_offsets(spark, arrive, output):
    views.analytics_views(
        spark, arrive(topic_records=[make_event(PLACED, 5)]), output=output
    )
    with pytest.raises(Exception, match="offsets go back from 5 to 4"):
        views.analytics_views(
            spark, arrive(topic_records=[make_event(PLACED, 4)]), output=output
        )


def test_only_polling_streams_default_to_wall_clock_time():
    run_once_options = StreamOptions()
    polling_options = StreamOptions(poll_seconds=1)
    assert [resolve_stream_time(now, run_once_options) for now in (None, PRESENT)] == [
        NOW,
        None,
    ]
    assert [resolve_stream_time(now, polling_options) for now in (None, NOW)] == [
        None,
        NOW,
    ]


def test_late_order_merges_two_sessions_into_burst(spark, arrive, output):
    input_dir = arrive(
        topic_records=[
            make_event(PLACED, 0, "a", ago(minutes=18)),
            make_event(PLACED, 1, "b"),
        ]
    )
    assert sales.customer_bursts_stream(spark, input_dir, output=output).isEmpty()
    arrive(topic_records=[make_event(PLACED, 2, "c", ago(minutes=9))])
    bursts_df = sales.customer_bursts_stream(spark, input_dir, output=output)
    assert_same_rows(bursts_df, [(uid("customer"), ago(minutes=18), NOW, 3, 3)])


def test_session_merge_counts_shared_order_once(spark, arrive, output):
    first_session_events = [
        make_event(PLACED, n, order, ago(minutes=18)) for n, order in enumerate("abc")
    ]
    input_dir = arrive(
        topic_records=[
            *first_session_events,
            make_event(PLACED, 3, "a"),
            make_event(PLACED, 4, "d"),
        ]
    )
    sales.customer_bursts_stream(spark, input_dir, output=output)
    arrive(topic_records=[make_event(PLACED, 5, "d", ago(minutes=9))])
    bursts_df = sales.customer_bursts_stream(spark, input_dir, output=output)
    assert_same_rows(bursts_df, [(uid("customer"), ago(minutes=18), NOW, 4, 6)])


def test_polling_job_releases_due_retry_without_new_input(spark, arrive, output):
    policy = RetryPolicy(delay_ms=6000)
    sent_at = datetime.now(UTC)
    retry = make_event(RETRY, 0, at=sent_at)
    input_dir = arrive(topic_records=[retry])
    polling_options = StreamOptions(poll_seconds=0.5)

    def run_stream(**options):
        return payments.retry_delay_stream(
            spark, input_dir, output=output, policy=policy, **options
        )

    run_stream(now=sent_at)
    with ThreadPoolExecutor() as pool:
        job = pool.submit(run_stream, stream=polling_options)
        deadline = time.monotonic() + 90
        while not Store(spark, output).read(WAITING_RETRIES).isEmpty():
            if job.done() or time.monotonic() > deadline:
                break
            time.sleep(0.2)
        released_at = datetime.now(UTC)
        for query in spark.streams.active:
            query.stop()
        job.result()
    assert sent_at + policy.delay <= released_at < sent_at + timedelta(seconds=90)
    released_df = Store(spark, output).read(RELEASED_RETRIES).select(*retry)
    assert_same_rows(released_df, [retry.values()])
