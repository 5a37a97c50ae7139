"""Forecast of the surge index: the hourly mean fare divided by the cab type's mean training fare."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import day_of_week, hour_of_day, is_weekend, trip_date
from curbflow.models.scoring import shrunk_mean
from curbflow.plans.gold import filter_metered

# Grouping levels from coarsest to finest, each with its prior weight: the trip count at which
# a group's own mean and its parent's estimate are weighted equally.
LEVELS = (
    ("cab_type", 100),
    ("cab_type, hour_of_day", 300),
    ("cab_type, hour_of_day, weekend", 300),
    ("cab_type, hour_of_day, weekend, day_of_week", 1000),
)


def forecast(trips: DataFrame, first_day: date) -> DataFrame:
    """Train on clean trips before ``first_day`` and predict surge for each subsequent hour with trips.

    Averaging log surge estimates a typical hour, which suits the absolute error metric and is less sensitive
    to fare outliers than an arithmetic mean. Trips are pre-aggregated by cab type and hour, so each window
    partition has at most one row per hour of history.
    """
    cab_window = "OVER (PARTITION BY cab_type)"
    hourly_surge = (
        filter_metered(trips)
        .groupBy("cab_type", trip_date(), hour_of_day(), day_of_week())
        .agg(F.expr("count(*) AS trip_count"), F.expr("sum(fare_amount) AS fare_sum"))
        .withColumns(
            {
                "weekend": is_weekend(),
                "weight": F.expr(f"IF(trip_date < DATE'{first_day}', trip_count, 0)"),
            }
        )
        .selectExpr(
            "*",
            f"try_divide(sum(sign(weight) * fare_sum) {cab_window}, sum(weight) {cab_window}) AS usual_fare",
        )
        .filter("usual_fare IS NOT NULL")
        .selectExpr("*", "fare_sum / trip_count / usual_fare AS actual_surge")
        .selectExpr("*", "CAST(ln(actual_surge) AS DECIMAL(12, 8)) AS log_surge")
    )
    estimate = "0"
    for group_cols, prior_weight in LEVELS:
        window = f"OVER (PARTITION BY {group_cols})"
        estimate = shrunk_mean(
            f"sum(weight * log_surge) {window}",
            f"sum(weight) {window}",
            estimate,
            prior_weight,
        )
    return (
        hourly_surge.selectExpr(
            "*", f"exp({estimate}) AS predicted_surge", "1D AS baseline"
        )
        .filter(F.col("trip_date") >= first_day)
        .select(
            "cab_type",
            "trip_date",
            "hour_of_day",
            "trip_count",
            "actual_surge",
            "predicted_surge",
            "baseline",
        )
    )
