"""Test that micro-batch cost scales with batch size rather than accumulated history."""

from datetime import timedelta

import pytest

from orderloom.plans.registry import PLANS
from orderloom.sources.store import Store
from orderloom.streaming.retries import WAITING_PAYMENTS
from tests.support import rows
from tests.support.event_log import measure_spark_work
from tests.support.rows import PLACED, PROCESSED, ago, make_event, uid

ORDERS_PER_BATCH = 30


def generate_traffic(count, start):
    """Generate placed and paid orders for a few repeat customers.

    The first is a monitoring order that reuses the same ID on every call.
    """
    requests, records = [], []
    for index in range(count):
        order, event_time = (
            f"{start} {index}" if index else "monitor"
        ), start + timedelta(seconds=index)
        payload = {"customerId": uid(index % 5)}
        requests.append(rows.request(event_time, [rows.make_line_item()], event_time))
        records += [
            make_event(t, int(event_time.timestamp()), order, event_time, **payload)
            for t in (PLACED, PROCESSED)
        ]
    return {"order_requests": requests, "topic_records": records}


@pytest.mark.parametrize(
    ("name", "timers"),
    [("payment_state_stream", WAITING_PAYMENTS)],
)
def test_idle_poll_reads_only_pending_rows(spark, arrive, output, name, timers):
    records = [
        *generate_traffic(500, ago(days=1))["topic_records"],
        make_event(PLACED, 2**40, "open"),
    ]
    data_dir = arrive(topic_records=records)
    PLANS[name](spark, data_dir, output=output)
    assert Store(spark, output).read(timers).count() == 1
    metrics = measure_spark_work(
        spark, data_dir, lambda: PLANS[name](spark, data_dir, output=output)
    )
    assert metrics["read"] <= 1
    assert metrics["shuffled"] == 0
