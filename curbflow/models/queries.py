"""Entry points that train and evaluate models on a source table directory or a warehouse, logging error metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbflow.layouts import METERED, SILVER_KEY
from curbflow.models import demand, duration, fare_rates, surge, zone_rhythms
from curbflow.models.scoring import report_errors
from curbflow.periods import COVERED_DAYS, Period
from curbflow.plans.inputs import read_clean_trips, read_hourly_demand
from curbflow.scratch import checkpoint, checkpoint_to_parquet

DEMAND_TRAINING = Period(COVERED_DAYS.first, date(2024, 1, 17))
FIRST_HELD_OUT_DAY = date(2023, 12, 1)


def demand_baseline_backtest(
    spark: SparkSession, data_dir: str, period: Period = COVERED_DAYS
) -> DataFrame:
    """Backtest the trailing four-week mean as a forecast of each zone's hourly demand.

    Returns one row per zone, with error metrics over all hours after the period's first four weeks. This is the
    baseline a demand model should outperform.
    """
    return demand.seasonal_backtest(read_hourly_demand(spark, data_dir, period), period)


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, training: Period = DEMAND_TRAINING
) -> DataFrame:
    """Forecast hourly metered trips per zone for the two weeks after the training period.

    Each row has the predicted and actual trip counts. The logged baseline is the zone's mean demand.
    """
    predictions = checkpoint(
        demand.forecast(checkpoint(read_hourly_demand(spark, data_dir)), training)
    )
    report_errors("Demand forecast", predictions, "actual_trips", "predicted_trips")
    return predictions.drop("baseline")


def surge_window_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Forecast hourly surge per metered cab type from ``first_day`` onward, training on earlier trips.

    Returns predicted and actual surge for each cab type and hour with trips. The logged baseline predicts no surge.
    """
    trips = read_clean_trips(spark, data_dir, METERED, needs=["fare_amount"])
    predictions = checkpoint(surge.forecast(trips, first_day))
    report_errors(
        "Surge forecast",
        predictions,
        "actual_surge",
        "predicted_surge",
        weight="trip_count",
    )
    return predictions.drop("baseline")


def trip_duration_model(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Predict trip durations from ``first_day`` onward, using only zones and pickup time.

    Returns one row per held-out trip, including its actual duration. The model is trained on all earlier trips,
    and the logged baseline is their median duration.
    """
    trips = checkpoint_to_parquet(
        read_clean_trips(spark, data_dir, needs=["dropoff_zone_id"])
    )
    held_out = f"pickup_at >= TIMESTAMP_NTZ'{first_day}'"
    predictions = checkpoint_to_parquet(
        duration.fit(trips.filter(f"NOT {held_out}")).predict(trips.filter(held_out))
    )
    report_errors("Duration model", predictions, "trip_duration_min", "predicted_min")
    return predictions.select(
        *SILVER_KEY, "dropoff_zone_id", "trip_duration_min", "predicted_min"
    )


def fare_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the start charge, per-mile rate and per-minute rate from fares by least squares.

    Returns one row per cab type and hour of day. Rates are null for groups with too few trips or collinear features.
    """
    return fare_rates.fit_hourly_rates(
        read_clean_trips(
            spark, data_dir, METERED, needs=["trip_distance", "fare_amount"]
        )
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by hourly pickup distribution, independent of trip volume.

    Returns one row per pickup zone, with its peak hour, cluster and distance to the cluster centroid.
    """
    return zone_rhythms.cluster_zones(read_clean_trips(spark, data_dir, needs=()))
