"""Helpers for comparing results regardless of row order."""

import math
from collections import Counter

from pyspark.sql import DataFrame


def collect_tuples(result):
    """Collect a DataFrame, Arrow table or iterable as tuples, preserving time zones."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if hasattr(result, "to_pylist"):
        return [tuple(row.values()) for row in result.to_pylist()]
    return [tuple(row) for row in result]


def _exact_match_key(row):
    values = (value for value in row if not isinstance(value, float))
    return tuple(
        repr(value) if isinstance(value, list | dict) else value for value in values
    )


def _is_close(first, second):
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def assert_same_rows(actual, expected):
    """Assert that both results contain the same rows, in any order.

    Floats are compared with a tolerance, so the non-float columns must identify each row.
    """
    actual, expected = collect_tuples(actual), collect_tuples(expected)
    actual_counts = Counter(map(_exact_match_key, actual))
    expected_counts = Counter(map(_exact_match_key, expected))
    missing = list(expected_counts - actual_counts)
    unexpected = list(actual_counts - expected_counts)
    if missing or unexpected:
        raise AssertionError(
            f"{len(missing)} of {len(expected)} rows are missing, such as {missing[:2]}\n"
            f"{len(unexpected)} of {len(actual)} rows are not expected, such as {unexpected[:2]}"
        )
    expected_by_key = {_exact_match_key(row): row for row in expected}
    for row in actual:
        if not all(map(_is_close, row, expected_by_key[_exact_match_key(row)])):
            raise AssertionError(
                f"{row} should be {expected_by_key[_exact_match_key(row)]}"
            )
