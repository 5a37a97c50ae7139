"""Least-squares estimation of effective metered fare rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import hour_of_day
from curbflow.plans.gold import filter_metered

# Records above these limits are treated as meter errors.
MAX_MILES, MAX_FARE = 100, 300

MIN_TRIPS = 10

# Distance and duration are treated as collinear if 1 - r^2 between them is at most this tolerance.
COLLINEARITY_TOLERANCE = 1e-12


def fit_hourly_rates(trips: DataFrame) -> DataFrame:
    """Fit fare = start_charge + per_mile * miles + per_minute * minutes by cab type and hour of day.

    Computes the means and covariances in one aggregation, then solves the normal equations in closed form.
    Estimates are null if a group has too few trips or no unique solution.
    """
    moments = (
        filter_metered(trips)
        .filter(f"trip_distance <= {MAX_MILES} AND fare_amount <= {MAX_FARE}")
        .groupBy("cab_type", hour_of_day())
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("avg(trip_distance) AS miles"),
            F.expr("avg(trip_duration_min) AS minutes"),
            F.expr("avg(fare_amount) AS fare"),
            F.expr("var_pop(trip_distance) AS miles_miles"),
            F.expr("var_pop(trip_duration_min) AS minutes_minutes"),
            F.expr("var_pop(fare_amount) AS fare_fare"),
            F.expr("covar_pop(trip_distance, trip_duration_min) AS miles_minutes"),
            F.expr("covar_pop(trip_distance, fare_amount) AS miles_fare"),
            F.expr("covar_pop(trip_duration_min, fare_amount) AS minutes_fare"),
        )
        .selectExpr(
            "*",
            "miles_miles * minutes_minutes - miles_minutes * miles_minutes AS determinant",
        )
    )
    solvable = f"trip_count >= {MIN_TRIPS} AND determinant > {COLLINEARITY_TOLERANCE} * miles_miles * minutes_minutes"
    rates = moments.withColumn(
        "determinant", F.expr(f"IF({solvable}, determinant, NULL)")
    ).selectExpr(
        "*",
        "(miles_fare * minutes_minutes - minutes_fare * miles_minutes) / determinant AS per_mile",
        "(minutes_fare * miles_miles - miles_fare * miles_minutes) / determinant AS per_minute",
    )
    return rates.selectExpr(
        "cab_type",
        "hour_of_day",
        "trip_count",
        "fare - per_mile * miles - per_minute * minutes AS start_charge",
        "per_mile",
        "per_minute",
        "sqrt(abs(fare_fare - per_mile * miles_fare - per_minute * minutes_fare)) AS rmse",
    )
