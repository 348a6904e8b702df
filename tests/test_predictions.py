"""Tests that compare models with simple baselines on held-out orders and check for data leakage."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from statistics import fmean, median

import pytest

from orderloom.plans.predictions import (
    FORECAST_SPLIT,
    TRAINING_SPLIT,
    order_volume_forecast,
    payment_failure_model,
    product_recommendations,
)
from tests.support import rows
from tests.support.arithmetic import truncate_to_hour
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import Tables, group_rows, write_tables

HOUR = timedelta(hours=1)


def make_synthetic_tables():
    """Generate orders with daily seasonality, product preferences and failure risk rising with price.

    A few orders have unparseable line items, a negative total or no payment.
    """
    rng, orders, payments = random.Random(11), [], []
    for age in range(14 * 24):
        hour = rows.ago(hours=age)
        for _ in range(rng.randint(0, 4) + (18 if 8 <= hour.hour < 20 else 1)):
            order_key = len(orders)
            customer = rng.randrange(700)
            price = 3 ** rng.randint(1, 7)
            product = customer % 90 if rng.random() < 0.6 else int(rng.paretovariate(1))
            order = rows.make_order_row(
                order_key, [rows.make_line_item(product, price=price)], hour, customer
            )
            edge_cases = [
                {"items_json": "{"},
                {"items_json": "[]"},
                {"total_price": Decimal(-5)},
            ]
            orders.append(order | rng.choice([{}] * 60 + edge_cases))
            if rng.random() < 0.95:
                failed = rng.random() < price / (price + 3000)
                payments.append(
                    rows.payment(order_key, "FAILED" if failed else "SUCCESS")
                )
    return {"stored_orders": orders, "payments": payments}


@pytest.fixture(scope="module", params=["sample", "planted"])
def shop(request, spark, data_root, tmp_path_factory):
    """Return sample or synthetic tables with enough orders for model evaluation."""
    if request.param == "sample":
        return Tables(data_root / "sf0.1")
    return Tables(
        write_tables(tmp_path_factory.mktemp("planted"), **make_synthetic_tables())
    )


def area_under_curve(positives, negatives):
    negatives = sorted(negatives)
    doubled_ranks = (
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return fmean(doubled_ranks) / 2 / len(negatives)


def test_failure_scores_match_price_baseline_auc_and_are_calibrated(spark, shop):
    scores = dict(collect_tuples(payment_failure_model(spark, shop.folder)))
    orders = group_rows(
        shop.orders, lambda o: (o.created_at >= TRAINING_SPLIT, shop.status(o.id))
    )

    def compute_holdout_auc(score_fn):
        failed = orders[True, "FAILED"]
        paid = orders[True, "SUCCESS"]
        return area_under_curve(map(score_fn, failed), map(score_fn, paid))

    assert (
        compute_holdout_auc(lambda o: scores[o.id])
        >= compute_holdout_auc(lambda o: o.total_price) - 0.03
    )
    failures = len(orders[False, "FAILED"])
    successes = len(orders[False, "SUCCESS"])
    assert 0.5 <= fmean(scores.values()) / (failures / (failures + successes)) <= 2


def test_failure_scores_ignore_holdout_payments_and_need_no_retraining(
    spark, arrive, output
):
    tables = make_edge_case_tables()
    holdout_ids = {
        o["id"] for o in tables["stored_orders"] if o["created_at"] >= TRAINING_SPLIT
    }
    payments = group_rows(
        tables["payments"], lambda payment: payment["order_id"] in holdout_ids
    )
    input_dir = arrive(stored_orders=tables["stored_orders"], payments=payments[False])
    scores = dict(
        collect_tuples(payment_failure_model(spark, input_dir, output=output))
    )
    assert scores.keys() == holdout_ids
    assert all(0 <= score <= 1 for score in scores.values())

    arrive(payments=payments[True])
    assert dict(collect_tuples(payment_failure_model(spark, input_dir))) == scores
    assert (
        dict(
            collect_tuples(
                payment_failure_model(spark, input_dir, output=output, train=False)
            )
        )
        == scores
    )


@pytest.mark.parametrize(
    ("status", "score"), [("SUCCESS", 0.0), ("FAILED", 1.0), ("PENDING", 0.0)]
)
def test_failure_model_handles_single_class_or_unlabeled_training_data(
    spark, arrive, status, score
):
    orders = [
        rows.make_order_row("old", [], rows.ago(days=9)),
        rows.make_order_row("new", []),
    ]
    input_dir = arrive(stored_orders=orders, payments=[rows.payment("old", status)])
    assert collect_tuples(payment_failure_model(spark, input_dir)) == [
        (rows.uid("new"), score)
    ]


def test_forecast_mae_is_comparable_to_hourly_median_baseline(spark, shop):
    counts = Counter(truncate_to_hour(o.created_at) for o in shop.orders)
    history_by_hour = defaultdict(list)
    for age in range(1, (FORECAST_SPLIT - min(counts)) // HOUR + 1):
        hour = FORECAST_SPLIT - age * HOUR
        history_by_hour[hour.hour].append(counts[hour])
    result = sorted(collect_tuples(order_volume_forecast(spark, shop.folder)))
    forecast_hours = [FORECAST_SPLIT + n * HOUR for n in range(48)]
    assert [row[:2] for row in result] == [
        (hour, counts[hour]) for hour in forecast_hours
    ]
    mae = fmean(abs(actual - forecast) for _, actual, forecast in result)
    assert mae <= 1.2 * fmean(
        abs(counts[hour] - median(history_by_hour[hour.hour]))
        for hour in forecast_hours
    )


def test_forecast_is_zero_without_history(spark, arrive):
    input_dir = arrive(stored_orders=[rows.make_order_row("a", [], FORECAST_SPLIT)])
    expected = [(FORECAST_SPLIT + n * HOUR, int(n == 0), 0.0) for n in range(48)]
    assert_same_rows(order_volume_forecast(spark, input_dir), expected)


def test_recommendations_outperform_popularity_baseline(spark, shop):
    popularity = Counter()
    holdout_purchases = defaultdict(set)
    for order in shop.orders:
        products = {line.product_id for line in order.lines or []}
        if order.created_at < TRAINING_SPLIT:
            popularity.update(products)
        else:
            holdout_purchases[order.customer_id] |= products
    best_sellers = set(sorted(popularity, key=lambda p: (-popularity[p], p))[:5])
    result = collect_tuples(product_recommendations(spark, shop.folder))
    model_hits = {
        customer
        for customer, _, product in result
        if product in holdout_purchases[customer]
    }
    baseline_hits = {
        customer
        for customer, _, _ in result
        if best_sellers & holdout_purchases[customer]
    }
    assert len(model_hits) >= 1.1 * len(baseline_hits)


@pytest.mark.usefixtures("as_if_huge")
def test_recommends_five_distinct_known_products_per_known_customer(spark, awkward):
    training_orders = [
        o for o in awkward.orders if o.lines and o.created_at < TRAINING_SPLIT
    ]
    result = collect_tuples(product_recommendations(spark, awkward.folder))
    expected_ranks = {
        (order.customer_id, rank) for order in training_orders for rank in range(1, 6)
    }
    assert_same_rows([row[:2] for row in result], expected_ranks)
    assert len({(customer, product) for customer, _, product in result}) == len(result)
    assert {row[2] for row in result} <= {
        line.product_id for o in training_orders for line in o.lines
    }


def test_holdout_orders_do_not_leak_into_forecast_or_recommendations(
    spark, awkward, tmp_path
):
    def write_orders_before(split):
        orders = [
            o
            for o in awkward.arrow("stored_orders").to_pylist()
            if o["created_at"] < split
        ]
        return write_tables(tmp_path / str(split.day), stored_orders=orders)

    without_holdout = product_recommendations(
        spark, write_orders_before(TRAINING_SPLIT)
    )
    assert_same_rows(product_recommendations(spark, awkward.folder), without_holdout)
    without_holdout = collect_tuples(
        order_volume_forecast(spark, write_orders_before(FORECAST_SPLIT)).drop(
            "actual_orders"
        )
    )
    assert_same_rows(
        order_volume_forecast(spark, awkward.folder).drop("actual_orders"),
        without_holdout,
    )
    assert all(0 <= forecast < math.inf for _, forecast in without_holdout)


def test_models_run_on_empty_tables(spark, empty):
    assert payment_failure_model(spark, empty.folder).isEmpty()
    assert product_recommendations(spark, empty.folder).isEmpty()
    assert order_volume_forecast(spark, empty.folder).count() == 48
