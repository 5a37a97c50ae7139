"""Borough-level analytics on clean trips."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.amounts import to_cents, cents_to_decimal
from curbflow.functions.clock import (
    day_of_week,
    hour_of_day,
    is_weekend,
    month_label,
    month_start,
)
from curbflow.layouts import SILVER_KEY
from curbflow.operators.quantiles import MEDIAN, exact_quantiles, histogram
from curbflow.operators.ranking import group_total
from curbflow.plans.gold import filter_metered
from curbflow.sources.zones import with_zone_names


def join_zone_names(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Enrich each trip with the borough and name of its pickup and dropoff zones."""
    return with_zone_names(trips, zone_lookup, "pickup", "dropoff").select(
        *SILVER_KEY,
        "dropoff_zone_id",
        "pickup_borough",
        "pickup_zone_name",
        "dropoff_borough",
        "dropoff_zone_name",
    )


def compute_flow_matrix(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Compute trip count, share of origin trips, mean duration and mean fare per cab type and borough pair."""
    group_cols = ("cab_type", "pickup_borough", "dropoff_borough")
    flows = (
        with_zone_names(trips, zone_lookup, "pickup", "dropoff")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("trip_duration_min").alias("avg_duration_min"),
            F.avg("fare_amount").alias("avg_fare"),
        )
    )
    origin_share = F.col("trip_count") / group_total(
        "trip_count", "cab_type", "pickup_borough"
    )
    return flows.select(
        *group_cols,
        "trip_count",
        origin_share.alias("origin_share"),
        "avg_duration_min",
        "avg_fare",
    )


def build_dashboard_cube(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Build a cube over cab type, borough, month and hour, labelling rolled-up dimensions 'ALL'.

    Subtotals are computed from per-zone aggregates, not individual trips. Borough is rolled up last, when each
    zone has exactly one row per combination, so the row count equals the distinct zone count.
    """
    dimensions = ("cab_type", "month_start", "hour_of_day")
    sum_exprs = [
        F.try_sum(name).alias(name)
        for name in ("trip_count", "revenue_cents", "minutes")
    ]
    pre_aggregated = trips.groupBy(
        "pickup_zone_id", "cab_type", month_start(), hour_of_day()
    ).agg(
        F.count("*").alias("trip_count"),
        F.try_sum(to_cents("total_amount")).alias("revenue_cents"),
        F.sum("trip_duration_min").alias("minutes"),
    )
    grouping_sets = [
        ("pickup_zone_id", *subset)
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    zone_cube = pre_aggregated.groupingSets(
        grouping_sets, "pickup_zone_id", *dimensions
    ).agg(*sum_exprs)
    return (
        with_zone_names(zone_cube, zone_lookup, "pickup")
        .groupingSets(
            [(*dimensions, "pickup_borough"), dimensions], *dimensions, "pickup_borough"
        )
        .agg(*sum_exprs, F.count("*").cast("int").alias("zone_count"))
        .select(
            "cab_type",
            F.col("pickup_borough").alias("borough"),
            month_label("month_start").alias("pickup_month"),
            F.expr("lpad(CAST(hour_of_day AS STRING), 2, '0') AS pickup_hour"),
            "trip_count",
            cents_to_decimal(F.col("revenue_cents")).alias("revenue"),
            F.expr("minutes / trip_count AS avg_duration_min"),
            "zone_count",
        )
        .fillna("ALL")
    )


def compute_traffic_speeds(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Compute the median speed of intra-borough metered trips per borough and hour, for weekdays and weekends.

    Speeds are rounded to 0.1 mph to keep the histogram small, and the median is robust to occasional invalid
    distances. ``speed_index`` is the ratio to the trip-weighted mean of the borough's hourly medians.
    """
    group_cols = ("borough", "weekend", "hour_of_day")
    speeds = (
        with_zone_names(filter_metered(trips), zone_lookup, "pickup", "dropoff")
        .filter("pickup_borough = dropoff_borough")
        .select(
            F.col("pickup_borough").alias("borough"),
            day_of_week(),
            hour_of_day(),
            F.expr(
                "floor(CAST(trip_distance AS DOUBLE) * 600 / trip_duration_min + 0.5D) / 10 AS mph"
            ),
        )
        .withColumn("weekend", is_weekend())
    )
    medians = exact_quantiles(
        histogram(speeds, group_cols, "mph"), group_cols, "mph", {"median_mph": MEDIAN}
    )
    baseline_mph = group_total("weighted", "borough") / group_total(
        "frequency", "borough"
    )
    return medians.withColumn("weighted", F.expr("median_mph * frequency")).select(
        *group_cols,
        F.col("frequency").alias("trip_count"),
        "median_mph",
        F.try_divide("median_mph", baseline_mph).alias("speed_index"),
    )
