"""Tests for plans with exact results, checked against reference SQL or a reference implementation."""

import pytest

from orderloom.plans.registry import PLANS
from tests.support.expected import EXACT_PLANS

# These plans have no single correct result; dedicated test modules verify their guarantees.
INEXACT_PLANS = {
    "approx_active_customers",
    "approx_latency_percentiles",
    "approx_processed_filter",
    "approx_top_products",
    "envelope_version_migration",
    "order_volume_forecast",
    "payment_failure_model",
    "product_recommendations",
}


def test_all_registered_plans_are_covered():
    assert PLANS.keys() == {*EXACT_PLANS, *INEXACT_PLANS}
