"""Test that estimates stay within their error bounds, even when the sketches cannot be exact."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from orderloom.jobs.screening import screen_orders
from orderloom.plans import loadtests, payments, sales
from orderloom.sources.store import Store
from orderloom.sources.tables import read_table
from tests.support import rows
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import PLACED
from tests.support.tables import Tables, group_rows, write_tables


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Build tables whose customer, product and duration cardinalities exceed sketch capacity."""
    rng = random.Random(5)
    data_dir = tmp_path_factory.mktemp("crowded")

    def sample_product():
        return int(rng.paretovariate(0.3)) if rng.random() < 0.3 else rng.random()

    for batch in range(2):
        row_ids = range(batch * 30_000, (batch + 1) * 30_000)
        baskets = [
            [rows.make_line_item(sample_product()) for _ in range(100)]
            for _ in range(300)
        ]
        write_tables(
            data_dir,
            stored_orders=[
                rows.make_order_row(
                    n, [], rows.ago(days=n % 9 // 7), rng.randrange(200_000)
                )
                for n in row_ids
            ],
            topic_records=[
                rows.make_event(PLACED, n, n, items=b) for n, b in zip(row_ids, baskets)
            ],
            http_samples=[
                rows.sample(n, rng.expovariate(0.01), run=n % 2) for n in row_ids
            ],
        )
    return Tables(data_dir)


@pytest.fixture(params=["ordinary", "awkward", "crowded", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_customer_estimates_are_within_five_percent(spark, tables):
    orders_by_day = group_rows(tables.orders, lambda order: order.created_at.date())
    result = collect_tuples(sales.approx_active_customers(spark, tables.folder))
    assert sorted(row[:2] for row in result) == [
        (day, len(orders_by_day[day])) for day in sorted(orders_by_day)
    ]
    for day, _, *estimates in result:
        for window_days, estimate in zip((1, 7), estimates):
            orders = (
                order
                for lag in range(window_days)
                for order in orders_by_day[day - timedelta(days=lag)]
            )
            exact_count = len({order.customer_id for order in orders})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    assert_same_rows(sales.approx_active_customers(spark, tables.folder), result)


def test_top_products_include_heavy_hitters_and_exclude_infrequent_items(spark, tables):
    exact_counts = Counter(
        item.product_id for event in tables.events(PLACED) for item in event.lines
    )
    line_count = exact_counts.total()
    result = collect_tuples(sales.approx_top_products(spark, tables.folder))
    assert {row[0] for row in result} >= {
        p for p, count in exact_counts.items() if count >= 0.005 * line_count
    }
    for product, estimate, total in result:
        assert total == line_count
        assert exact_counts[product] >= 0.003 * line_count
        assert abs(estimate - exact_counts[product]) <= max(1, 0.001 * line_count)


def test_percentile_rank_error_is_within_half_a_percent(spark, tables):
    groups = defaultdict(list)
    for sample in tables.distinct(
        "http_samples", "run_id", "vu_id", "iteration", "endpoint"
    ):
        if sample.duration_ms is not None and math.isfinite(sample.duration_ms):
            groups[sample.run_id, sample.endpoint].append(sample.duration_ms)
            groups[None, sample.endpoint].append(sample.duration_ms)
    result = collect_tuples(loadtests.approx_latency_percentiles(spark, tables.folder))
    expected = [
        (*group, p, len(groups[group])) for group in groups for p in (50, 90, 95, 99)
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for run, endpoint, percentile, sample_count, estimate in result:
        durations = sorted(groups[run, endpoint])
        quantile = percentile / 100
        min_rank = max(1, math.floor((quantile - 0.005) * sample_count))
        max_rank = min(sample_count, math.ceil((quantile + 0.005) * sample_count) + 1)
        assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def test_bloom_filter_matches_all_settled_orders_with_few_false_positives(
    spark, tables
):
    events_by_order = group_rows(tables.events(PLACED), "order_id")
    result = collect_tuples(payments.approx_processed_filter(spark, tables.folder))
    assert_same_rows(
        [row[:2] for row in result],
        [(o, len(events)) for o, events in events_by_order.items()],
    )
    confusion_matrix = Counter(
        (tables.is_settled(order), predicted) for order, _, predicted in result
    )
    assert confusion_matrix.keys() <= {(True, True), (False, True), (False, False)}
    assert (
        confusion_matrix[False, True]
        <= 0.02 * (confusion_matrix[False, True] + confusion_matrix[False, False]) + 3
    )


def test_persisted_bloom_filter_is_compact_and_reusable(spark, ordinary, output):
    first_run_df = payments.approx_processed_filter(
        spark, ordinary.folder, output=output
    )
    records_df = read_table(spark, ordinary.folder, "topic_records")
    assert_same_rows(screen_orders(Store(spark, output), records_df), first_run_df)
    size_bytes = sum(file.stat().st_size for file in Path(output).rglob("*.parquet"))
    assert (
        size_bytes
        < sum(len(order) for order in ordinary.payments if ordinary.is_settled(order))
        / 8
    )
