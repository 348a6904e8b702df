"""Hourly order volume forecasts based on daily seasonality and a weekday/weekend adjustment.

Orders are aggregated by hour first, so the model processes only one row per hour of history.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    least,
    lit,
    median,
    sequence,
    timestamp_seconds,
    transform,
    unix_seconds,
    weekday,
    when,
    zeroifnull,
)

from orderloom.functions.time import (
    HOUR,
    timestamp_literal,
    period_start,
    shift_timestamp,
    utc_date,
    utc_hour,
)
from orderloom.session import checkpoint

HORIZON_HOURS = 48

# Counts above this multiple of the hour-of-day median, plus the margin, are excluded as one-off
# spikes. The margin prevents noise in low-volume hours from being treated as a spike.
SPIKE_FACTOR = 2
SPIKE_MARGIN = 8

# Shrink the weekday/weekend factor toward 1 with a prior equivalent to this many orders.
WEEKEND_PRIOR_ORDERS = 100


def _count_hourly_orders(
    orders: DataFrame, cutoff: datetime, horizon_hours: int
) -> DataFrame:
    """Return `actual_orders` and `is_past` for every hour from the first order to the horizon."""
    forecast_start = period_start(timestamp_literal(cutoff), HOUR)
    last_hour = shift_timestamp(forecast_start, HOUR * (horizon_hours - 1))
    counts = checkpoint(
        orders.filter(col("created_at") < shift_timestamp(last_hour, HOUR))
        .groupBy(period_start("created_at", HOUR).alias("hour_start"))
        .count()
    )
    epoch_seconds = sequence(
        unix_seconds("first"), unix_seconds(last_hour), lit(HOUR.seconds)
    )
    return (
        counts.agg(least(F.min("hour_start"), forecast_start).alias("first"))
        .select(
            explode(transform(epoch_seconds, timestamp_seconds)).alias("hour_start")
        )
        .join(counts, "hour_start", "left")
        .select(
            "hour_start",
            zeroifnull("count").alias("actual_orders"),
            (col("hour_start") < forecast_start).alias("is_past"),
        )
    )


def forecast_hourly_orders(
    orders: DataFrame, cutoff: datetime, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Return actual and forecast hourly counts from `cutoff` onward, fitted on earlier orders."""
    hour_window = Window.partitionBy(utc_hour("hour_start"))
    day_type_window = Window.partitionBy(weekday(utc_date("hour_start")) >= 5)
    past_count = when(col("is_past"), col("actual_orders"))
    non_spike_count = col("ordinary")
    spike_threshold = median(past_count).over(hour_window) * SPIKE_FACTOR + SPIKE_MARGIN
    observed = F.sum(non_spike_count).over(day_type_window)
    expected = F.sum(when(non_spike_count.isNotNull(), col("rhythm"))).over(
        day_type_window
    )
    day_type_factor = (observed + WEEKEND_PRIOR_ORDERS) / (
        expected + WEEKEND_PRIOR_ORDERS
    )
    forecast = zeroifnull("rhythm") * coalesce(day_type_factor, lit(1.0))
    return (
        _count_hourly_orders(orders, cutoff, horizon_hours)
        .withColumn("ordinary", when(past_count <= spike_threshold, past_count))
        .withColumn(
            "rhythm", avg(non_spike_count).over(hour_window).cast("decimal(28,6)")
        )
        .withColumn("forecast_orders", forecast.cast("double"))
        .filter("not is_past")
        .select("hour_start", "actual_orders", "forecast_orders")
    )
