"""Logistic regression model for the probability that an order's payment fails.

Features are rounded and identical rows are aggregated into weighted examples before fitting. As a
result, orders are scanned once, the optimizer's input is bounded, and training is deterministic.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    zeroifnull,
)

from orderloom.algorithms.skew import salted_join
from orderloom.functions.time import timestamp_literal, utc_hour
from orderloom.operators.customers import get_order_outcomes
from orderloom.session import checkpoint

NIGHT_END_HOUR = 6

# Knots of the piecewise linear price features: the slope can change at each of these totals.
PRICE_KNOTS = (100, 1000)

# Smooth each customer's failure rate with a pseudocount of this many paid orders.
HISTORY_PRIOR_ORDERS = 10


class RiskModel(NamedTuple):
    """`weights` is one row of `intercept` and `slopes`; `history` has one row per customer."""

    weights: DataFrame
    history: DataFrame


def _build_features(settled_count: Column, failure_count: Column) -> Column:
    """Build an order's feature array, given counts of its customer's other settled and failed orders."""
    log_price = F.round(log1p(greatest(col("total_price").cast("double"), lit(0.0))), 1)
    return array(
        log_price,
        *(greatest(log_price - log1p(lit(knot)), lit(0.0)) for knot in PRICE_KNOTS),
        (utc_hour("created_at") < NIGHT_END_HOUR).cast("double"),
        F.round(failure_count / (settled_count + HISTORY_PRIOR_ORDERS), 2),
    )


def train(orders: DataFrame, payments: DataFrame, cutoff: datetime) -> RiskModel:
    """Fit the model to the settled orders created before `cutoff`."""
    spark = orders.sparkSession
    training_orders = orders.filter(col("created_at") < timestamp_literal(cutoff))
    examples = checkpoint(
        get_order_outcomes(training_orders, payments).filter("paid or failed")
    )
    history = examples.groupBy("customer_id").agg(
        count("*").alias("settled"), count_if("failed").alias("failures")
    )
    label = col("failed").cast("int")
    # Exclude each order from its customer's history (leave-one-out) to prevent target leakage.
    features = _build_features(col("settled") - 1, col("failures") - label)
    # There are fewer than 150,000 groups. One sorted partition makes summation order deterministic.
    weighted_examples = checkpoint(
        salted_join(examples, history, ["customer_id"])
        .groupBy(features.alias("features"), label.alias("label"))
        .count()
        .repartition(1)
        .sortWithinPartitions("features", "label")
    )
    labels = weighted_examples.agg(collect_set("label")).first()[0]
    if len(labels) < 2:
        # Fitting needs two classes. Always predict the observed class, or no failure without data.
        intercept = float("inf") if labels == [1] else float("-inf")
        coefficients = []
    else:
        estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
        lr_model = estimator.fit(
            weighted_examples.withColumn("features", array_to_vector("features"))
        )
        intercept = lr_model.intercept
        coefficients = lr_model.coefficients.toArray().tolist()
    weights = spark.range(0, 1, 1, 1).select(
        lit(intercept).alias("intercept"),
        lit(coefficients).cast("array<double>").alias("slopes"),
    )
    return RiskModel(weights, history)


def score(orders: DataFrame, model: RiskModel) -> DataFrame:
    """Predict each order's `failure_probability` using only the order and the model."""
    intercept, coefficients = model.weights.select("intercept", "slopes").first()
    inputs = orders.select("id", "customer_id", "total_price", "created_at")
    features = _build_features(zeroifnull("settled"), zeroifnull("failures"))
    log_odds = sum(
        (features[i] * coef for i, coef in enumerate(coefficients)), lit(intercept)
    )
    return salted_join(inputs, model.history, ["customer_id"], "left").select(
        col("id").alias("order_id"),
        (1 / (1 + exp(-log_odds))).alias("failure_probability"),
    )
