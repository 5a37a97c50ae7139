"""Surge analytics: when and where metered fares exceed their baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.amounts import ratio_of_means, round_to_decimal
from curbflow.functions.clock import HOURS_PER_WEEK, day_of_week, hour_of_day, trip_date
from curbflow.layouts import CAB_SLOT_KEY, METERED, ROUTE_KEY, SLOT_KEY
from curbflow.operators.iteration import fetch_vector, vector_sql
from curbflow.operators.ranking import group_total, rank_descending
from curbflow.plans.gold import filter_metered
from curbflow.scratch import checkpoint
from curbflow.sources.zones import with_zone_names

FRIDAY = 5
NUM_CAB_SLOTS = len(METERED) * HOURS_PER_WEEK

# The ``ratecodeid`` for standard metered fares, as opposed to flat or negotiated fares.
STANDARD_RATE_CODE = 1


def rank_hours_by_surge(
    fare_profile: DataFrame, cab_type: str = "yellow", weekday: int = FRIDAY
) -> DataFrame:
    """Return the hourly fare profile for one cab type and weekday, sorted by descending surge index."""
    return (
        fare_profile.filter(
            (F.col("cab_type") == cab_type) & (F.col("day_of_week") == weekday)
        )
        .select("hour_of_day", "avg_fare", "surge_index")
        .orderBy(F.desc("surge_index"), "hour_of_day")
    )


def find_peak_slots(fare_profile: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each cab type's top slots by surge index, along with the other cab type's index for the same slot."""
    slot_window = Window.partitionBy(*SLOT_KEY).orderBy("cab_type")
    other_surge = F.coalesce(
        F.lag("surge_index").over(slot_window), F.lead("surge_index").over(slot_window)
    )
    return (
        fare_profile.select(
            *CAB_SLOT_KEY,
            "trip_count",
            "surge_index",
            rank_descending("surge_index", "cab_type").alias("surge_rank"),
            other_surge.alias("other_surge_index"),
        )
        .filter(F.col("surge_rank") <= top_n)
        .withColumn(
            "surge_gap", round_to_decimal(F.expr("surge_index - other_surge_index"), 3)
        )
    )


def build_zone_heatmap(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Compute the mean fare per cab type, zone, weekday and hour, and its ratio to the zone and citywide means."""
    fare_totals = _aggregate_fares(
        trips, "cab_type", "pickup_zone_id", day_of_week(), hour_of_day()
    )
    return with_zone_names(fare_totals, zone_lookup, "pickup").select(
        "cab_type",
        "pickup_zone_id",
        *SLOT_KEY,
        F.col("pickup_borough").alias("borough"),
        "trip_count",
        F.expr("fare_sum / trip_count AS avg_fare"),
        _compute_surge_index("cab_type", "pickup_zone_id").alias("zone_surge"),
        _compute_surge_index("cab_type").alias("city_surge"),
    )


def compute_predictability(
    trips: DataFrame, min_days: int = 5, surge_threshold: float = 1.1
) -> DataFrame:
    """Compute day-to-day surge variability per zone and hour, using the zone's mean fare as the baseline."""
    hourly_fares = _aggregate_fares(trips, "pickup_zone_id", trip_date(), hour_of_day())
    return (
        hourly_fares.withColumn("surge", _compute_surge_index("pickup_zone_id"))
        .groupBy("pickup_zone_id", "hour_of_day")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.avg("surge").alias("mean_surge"),
            F.stddev_samp("surge").alias("surge_stddev"),
            F.avg((F.col("surge") > surge_threshold).cast("int")).alias(
                "surge_day_share"
            ),
        )
        .filter(F.col("day_count") >= min_days)
    )


def compute_standard_rate_surge(trips: DataFrame) -> DataFrame:
    """Compute surge per cab type, weekday and hour, for all trips and for standard-rate trips only.

    Flat airport fares never surge, but are high enough to inflate the index in hours with many airport trips.
    """
    slot_totals = (
        filter_metered(trips)
        .groupBy("cab_type", day_of_week(), hour_of_day())
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("sum(fare_amount) AS fare_sum"),
            F.expr(f"count_if(ratecodeid = {STANDARD_RATE_CODE}) AS metered_trips"),
            F.expr(
                f"sum(fare_amount) FILTER (WHERE ratecodeid = {STANDARD_RATE_CODE}) AS metered_sum"
            ),
        )
    )
    baseline = group_total("metered_sum", "cab_type"), group_total(
        "metered_trips", "cab_type"
    )
    return slot_totals.select(
        *CAB_SLOT_KEY,
        "trip_count",
        "metered_trips",
        _compute_surge_index("cab_type").alias("raw_surge"),
        ratio_of_means("metered_sum", "metered_trips", *baseline).alias(
            "metered_surge"
        ),
    )


def route_adjusted(trips: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute surge per cab type, weekday and hour, adjusted for route mix.

    Fares are modelled as a route price times a slot factor and fitted by iterative proportional
    fitting. Trips are aggregated once to one row per cab type and route, with at most 168 slot counts. Each
    iteration scans those rows in place; only the 336 factors are passed between iterations.
    """
    cab_index = f"(array_position(array{METERED}, cab_type) - 1)"
    slot_index = (
        f"CAST({cab_index} * {HOURS_PER_WEEK} + day_of_week * 24 + hour_of_day AS INT)"
    )
    routes = checkpoint(
        _aggregate_fares(trips, "cab_type", *ROUTE_KEY, day_of_week(), hour_of_day())
        .groupBy(*ROUTE_KEY, "cab_type")
        .agg(
            F.sum("fare_sum").alias("route_fares"),
            F.expr(
                f"collect_list(struct({slot_index} AS slot, trip_count, fare_sum)) AS cells"
            ),
        )
    )
    factors = vector_sql([1] * NUM_CAB_SLOTS)
    for _ in range(iterations):
        weighted_trips = f"aggregate(cells, 0D, (total, cell) -> total + cell.trip_count * {factors}[cell.slot])"
        fitted_factors = (
            routes.selectExpr("cells", f"route_fares / {weighted_trips} AS price")
            .selectExpr("price", "inline(cells)")
            .groupBy("slot")
            .agg(F.expr("sum(fare_sum) / sum(trip_count * price)"))
        )
        factors = vector_sql(fetch_vector(fitted_factors, NUM_CAB_SLOTS))
    return (
        routes.selectExpr("cab_type", "inline(cells)")
        .groupBy("cab_type", "slot")
        .agg(
            F.sum("trip_count").alias("trip_count"), F.sum("fare_sum").alias("fare_sum")
        )
        .select(
            "cab_type",
            F.expr(f"CAST(slot % {HOURS_PER_WEEK} DIV 24 AS INT) AS day_of_week"),
            F.expr("slot % 24 AS hour_of_day"),
            "trip_count",
            _compute_surge_index("cab_type").alias("raw_surge"),
            F.expr(f"{factors}[slot] AS adjusted_surge"),
        )
    )


def _aggregate_fares(trips: DataFrame, *group_cols: str | Column) -> DataFrame:
    return (
        filter_metered(trips)
        .groupBy(*group_cols)
        .agg(F.expr("count(*) AS trip_count"), F.expr("sum(fare_amount) AS fare_sum"))
    )


def _compute_surge_index(*group_cols: str) -> Column:
    return ratio_of_means(
        "fare_sum",
        "trip_count",
        group_total("fare_sum", *group_cols),
        group_total("trip_count", *group_cols),
    )
