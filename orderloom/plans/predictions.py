"""Models trained on orders before a time split to predict the period after it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.time import timestamp_literal
from orderloom.jobs.failure_risk import load_model, save_model
from orderloom.operators import failure_risk, forecast, recommendations
from orderloom.sources.store import Store
from orderloom.sources.tables import read_table

TRAINING_SPLIT = datetime(2025, 3, 13, tzinfo=UTC)
FORECAST_SPLIT = datetime(2025, 3, 15, tzinfo=UTC)


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    split: datetime = TRAINING_SPLIT,
    train: bool = True,
) -> DataFrame:
    """Train and save a payment failure model, then score orders created at or after `split`.

    The model is trained on paid and failed orders before `split`. Features are the amount, time of
    day and the customer's prior failures. If `train` is False, the model in `output` is reused.
    """
    store = Store(spark, output)
    orders = read_table(spark, data_dir, "stored_orders")
    if train:
        payments = read_table(spark, data_dir, "payments")
        save_model(store, failure_risk.train(orders, payments, split))
    orders_to_score = orders.filter(col("created_at") >= timestamp_literal(split))
    return failure_risk.score(orders_to_score, load_model(store))


def order_volume_forecast(
    spark: SparkSession, data_dir: str, *, split: datetime = FORECAST_SPLIT
) -> DataFrame:
    """Return forecast and actual hourly order counts for the 48 hours after `split`.

    Used for consumer capacity planning. The forecast models daily seasonality and weekend effects
    before `split`. Past spikes are excluded because they are not expected to recur.
    """
    return forecast.forecast_hourly_orders(
        read_table(spark, data_dir, "stored_orders"), split
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, *, split: datetime = TRAINING_SPLIT
) -> DataFrame:
    """Recommend the five products each customer is most likely to order next.

    Trained on orders before `split`. Repeat customers get their preferred products, and best
    sellers fill the remaining slots.
    """
    return recommendations.recommend(
        read_table(spark, data_dir, "stored_orders"), split
    )
