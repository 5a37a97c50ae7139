"""Per-route statistics for clean trips. Clean trips have 263 zones, so there are at most 69,169 routes."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.amounts import to_cents, cents_to_decimal
from curbflow.layouts import ROUTE_KEY, SILVER_KEY
from curbflow.operators.quantiles import MEDIAN, exact_quantiles, histogram
from curbflow.operators.ranking import group_total, rank_descending
from curbflow.plans.gold import filter_metered


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute each route's exact median and p90 duration in minutes, and its trip count rank within its pickup zone."""
    quantiles = {"median_min": MEDIAN, "p90_min": Fraction(9, 10)}
    return (
        exact_quantiles(
            histogram(trips, ROUTE_KEY, "trip_duration_min"),
            ROUTE_KEY,
            "trip_duration_min",
            quantiles,
        )
        .withColumnRenamed("frequency", "trip_count")
        .withColumn("destination_rank", rank_descending("trip_count", "pickup_zone_id"))
    )


def get_busiest_routes(
    trips: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of their cab type's trips.

    One counter per route takes no more space than a heavy-hitter sketch would, so the counts are exact.
    """
    return (
        trips.groupBy("cab_type", *ROUTE_KEY)
        .agg(F.count("*").alias("estimated_trips"))
        .withColumn("cab_trips", group_total("estimated_trips", "cab_type"))
        .filter(
            f"estimated_trips * {min_share.denominator} >= cab_trips * {min_share.numerator}"
        )
    )


def find_fare_outliers(
    trips: DataFrame, min_trips: int = 8, iqr_multiplier: int = 3
) -> DataFrame:
    """Return metered trips whose fare is more than ``iqr_multiplier`` IQRs outside their route's quartiles."""
    fares = filter_metered(trips).select(
        *SILVER_KEY, "dropoff_zone_id", to_cents("fare_amount").alias("fare")
    )
    quantiles = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    route_quartiles = exact_quantiles(
        histogram(fares, ROUTE_KEY, "fare"), ROUTE_KEY, "fare", quantiles
    )
    threshold = f"try_multiply(upper_quartile - lower_quartile, {iqr_multiplier:d})"
    return (
        fares.join(
            F.broadcast(route_quartiles.filter(F.col("frequency") >= min_trips)),
            list(ROUTE_KEY),
        )
        .filter(f"greatest(fare - upper_quartile, lower_quartile - fare) > {threshold}")
        .select(
            *SILVER_KEY,
            "dropoff_zone_id",
            *(
                cents_to_decimal(F.col(name)).alias(name)
                for name in ("fare", *quantiles)
            ),
        )
    )
