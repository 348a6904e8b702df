"""Metrics collected by polling the views during a load test."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    col,
    count,
    lit,
    map_entries,
    map_keys,
    size,
    when,
)

from orderloom.algorithms.percentiles import describe
from orderloom.functions.rows import bind
from orderloom.functions.strict_json import as_integer, parse_strict
from orderloom.model import TERMINAL_STATUSES
from orderloom.operators.loadtests import deduplicate_samples

POLL_SCENARIO = "analytics_poller"
PRODUCTS_ENDPOINT = "top-products"
OUTCOMES_ENDPOINT = "payment-outcomes"
REVENUE_ENDPOINT = "confirmed-revenue"


def _deduplicate_entries(fields: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last occurrence of each key."""
    entries = map_entries(fields)
    keys = map_keys(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def _lag_contribution() -> Column:
    """Compute a response's contribution to consumer lag.

    Order line counts are added and payment outcome counts are subtracted. The result is null unless
    the body is a JSON object of integers.
    """
    is_products = col("endpoint") == PRODUCTS_ENDPOINT

    def add_signed_count(acc: Column, entry: Column) -> Column:
        sign = (
            when(is_products, 1)
            .when(entry["key"].isin(*TERMINAL_STATUSES), -1)
            .otherwise(0)
        )
        return acc + sign * as_integer(entry["value"], "decimal(20,0)")

    counts = parse_strict(col("response_body"), "map<string,variant>", limits={})
    entries = bind(counts, _deduplicate_entries)
    return aggregate(entries, lit(0).cast("decimal(38,0)"), add_signed_count)


def summarize_poll_trends(samples: DataFrame) -> DataFrame:
    """Compute summary statistics for consumer lag and confirmed revenue across each run's polls."""
    endpoint = col("endpoint")
    body = col("response_body")
    is_amount = (endpoint == REVENUE_ENDPOINT) & body.rlike(r"\A-?\d+(\.\d+)?\z")
    responses = deduplicate_samples(
        samples.filter(
            (col("scenario") == POLL_SCENARIO) & (col("http_status") == 200)
        ),
        share=when(
            endpoint.isin(PRODUCTS_ENDPOINT, OUTCOMES_ENDPOINT), _lag_contribution()
        ),
        amount=when(is_amount, body.try_cast("double")),
    )
    readings = (
        responses.groupBy("run_id", "vu_id", "iteration")
        .agg(
            when(count("share") == 2, F.sum("share"))
            .cast("double")
            .alias("consumer_lag"),
            F.max("amount").alias("confirmed_revenue"),
        )
        .unpivot("run_id", ["consumer_lag", "confirmed_revenue"], "metric", "reading")
        .filter("reading is not null")
    )
    percentiles = {"med_value": 0.5, "p90_value": 0.9, "p95_value": 0.95}
    return describe(readings, ["run_id", "metric"], "reading", percentiles).selectExpr(
        "run_id",
        "metric",
        "size as polls",
        "mean as avg_value",
        "lowest as min_value",
        *percentiles,
        "highest as max_value",
    )
