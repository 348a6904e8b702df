import re
from collections import defaultdict
from statistics import fmean

from tests.support.arithmetic import percentile
from tests.support.tables import group_rows
from tests.support.wire import read_object


def _get_scenario_samples(tables, scenario):
    samples = tables.distinct(
        "http_samples", "run_id", "vu_id", "iteration", "endpoint"
    )
    return [sample for sample in samples if sample.scenario == scenario]


def check_pass_rate(tables):
    for run_id, samples in group_rows(
        _get_scenario_samples(tables, "order_load"), "run_id"
    ).items():
        checks = {
            "status is 201": sum(s.http_status == 201 for s in samples),
            "has orderId": sum(
                "orderId" in (read_object(s.response_body) or {}) for s in samples
            ),
        }
        for name, passes in checks.items():
            yield run_id, name, passes, len(samples) - passes, passes / len(samples)


def _parse_counts(body):
    counts = read_object(body)
    return (
        counts if all(type(count) is int for count in (counts or {}).values()) else None
    )


def load_test_poll_trends(tables):
    ok_samples = [
        s
        for s in _get_scenario_samples(tables, "analytics_poller")
        if s.http_status == 200
    ]
    metrics = defaultdict(list)
    for (run_id, _, _), poll in group_rows(
        ok_samples, "run_id", "vu_id", "iteration"
    ).items():
        bodies = defaultdict(str, {s.endpoint: s.response_body or "" for s in poll})
        products = _parse_counts(bodies["top-products"])
        outcomes = _parse_counts(bodies["payment-outcomes"])
        if products is not None and outcomes is not None:
            settled_count = outcomes.get("SUCCESS", 0) + outcomes.get("FAILED", 0)
            metrics[run_id, "consumer_lag"].append(
                float(sum(products.values()) - settled_count)
            )
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", bodies["confirmed-revenue"]):
            metrics[run_id, "confirmed_revenue"].append(
                float(bodies["confirmed-revenue"])
            )
    for key, values in metrics.items():
        percentiles = [percentile(values, q) for q in (0, 0.5, 0.9, 0.95, 1)]
        yield *key, len(values), fmean(values), *percentiles
