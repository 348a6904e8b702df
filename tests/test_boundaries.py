"""Boundary tests with rows exactly at, and one step beyond, time and value thresholds."""

from datetime import timedelta

from orderloom.plans import audits, loadtests, payments, sales, views
from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    NOW,
    PLACED,
    RETRY,
    ago,
    make_event,
    payment,
    make_order_row,
    uid,
)

MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(hours=24)


def test_minute_window_closes_when_its_partition_reaches_next_window(spark, arrive):
    seconds = [10, 59, 5, 60, 59, 125, 90]
    records = [
        make_event(PLACED, n, n, NOW + timedelta(seconds=s))
        for n, s in enumerate(seconds)
    ]
    data_dir = arrive(
        topic_records=[*records, make_event(PLACED, 99, "elsewhere", partition=1)]
    )
    late_df = views.late_orders(spark, data_dir).select("record_offset", "late_by_us")
    assert_same_rows(late_df, [(4, 0), (6, 5_000_000)])


def test_deduplication_ttl_is_one_day_and_not_extended_by_duplicates(spark, arrive):
    delays = [0 * DAY, DAY - MICROSECOND, DAY, DAY, 2 * DAY - MICROSECOND, 2 * DAY]
    records = [
        make_event(PLACED, offset, at=NOW + delay)
        for offset, delay in enumerate(delays)
    ]
    deduplicated_df = payments.first_delivery_stream(
        spark, arrive(topic_records=records)
    )
    assert_same_rows(deduplicated_df.select("record_offset"), [(0,), (2,), (5,)])


def test_ten_minute_gap_closes_session(spark, arrive):
    gap = timedelta(minutes=10)
    times = [NOW - 2 * (gap - MICROSECOND), NOW - (gap - MICROSECOND), NOW, NOW + gap]
    data_dir = arrive(
        topic_records=[make_event(PLACED, n, n, time) for n, time in enumerate(times)]
    )
    sessions_df = sales.customer_bursts_stream(spark, data_dir)
    assert_same_rows(sessions_df, [(uid("customer"), times[0], NOW, 3, 3)])


def test_recovery_is_strictly_after_failure_and_within_one_day(spark, arrive):
    orders, payment_rows = [], []
    for customer, delay in {
        "same": 0 * DAY,
        "soon": MICROSECOND,
        "last": DAY,
        "late": DAY + MICROSECOND,
    }.items():
        for status, time in [("FAILED", NOW), ("SUCCESS", NOW + delay)]:
            orders.append(make_order_row(customer + status, [], time, customer))
            payment_rows.append(payment(customer + status, status))
    recovery_df = sales.failed_order_recovery(
        spark, arrive(stored_orders=orders, payments=payment_rows)
    )
    gaps = {
        uid("same"): None,
        uid("soon"): 1,
        uid("last"): DAY // MICROSECOND,
        uid("late"): None,
    }
    assert_same_rows(recovery_df.select("customer_id", "gap_us"), gaps.items())


def test_payment_is_stuck_after_five_minutes_and_retry_expires_after_one_day(
    spark, arrive
):
    cutoff = ago(minutes=5)
    creation_times = {
        "fresh": cutoff,
        "waits": cutoff - MICROSECOND,
        "lost": cutoff - MICROSECOND,
    }
    data_dir = arrive(
        payments=[
            payment(order, "RETRYING", at=time)
            for order, time in creation_times.items()
        ],
        topic_records=[
            make_event(RETRY, 0, "lost", NOW - DAY - MICROSECOND),
            make_event(RETRY, 1, "waits", NOW - DAY),
        ],
    )
    stuck_df = audits.stuck_payments(spark, data_dir).select("order_id", "cause")
    assert_same_rows(
        stuck_df, [(uid("waits"), "waiting"), (uid("lost"), "retry_expired")]
    )


def test_idempotency_key_is_neither_live_nor_required_at_expiry(spark, arrive):
    paid_at = {"old": NOW - DAY, "recent": NOW - DAY + MICROSECOND}
    data_dir = arrive(
        payments=[
            payment(order, "SUCCESS", at=time) for order, time in paid_at.items()
        ],
        idempotency_keys=[
            rows.cache_key("over", NOW),
            rows.cache_key("live", NOW + MICROSECOND),
        ],
    )
    findings = {
        uid("recent"): "success_without_key",
        uid("live"): "key_without_success",
    }
    audit_df = audits.idempotency_key_audit(spark, data_dir)
    assert_same_rows(audit_df.select("order_id", "finding"), findings.items())


def test_p95_equal_to_threshold_breaches_slo(spark, arrive):
    # With 11 samples, p95 is interpolated halfway between the two highest latencies.
    tail_latencies = {1: [1000.0, 3000.0], 2: [1000.0, 2999.0]}
    samples = [
        rows.sample(user, latency_ms, run=run)
        for run, tail in tail_latencies.items()
        for user, latency_ms in enumerate([5.0] * 9 + tail)
    ]
    data_dir = arrive(http_samples=samples)
    report_df = loadtests.load_test_report(spark, data_dir).select(
        "run_id", "p95_ms", "passed"
    )
    assert_same_rows(report_df, [(1, 2000.0, False), (2, 1999.5, True)])
    assert_same_rows(
        loadtests.slo_breach_episodes(spark, data_dir).select("run_id"), [(1,)]
    )
