"""Report entry points that run on a directory of source tables or on a warehouse; see ``plans.inputs``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.analytics import (
    bases,
    boroughs,
    demand,
    fleet,
    network,
    revenue,
    routes,
    sampling,
    surge,
)
from curbflow.layouts import FOR_HIRE, METERED
from curbflow.periods import COVERED_DAYS, Period
from curbflow.plans.gold import base_rank, fare_profile
from curbflow.plans.inputs import (
    read_clean_trips,
    read_coded_trips,
    read_gold,
    read_hourly_demand,
    read_typed_trips,
    read_stored_table,
)
from curbflow.scratch import checkpoint
from curbflow.sources.warehouse import Warehouse
from curbflow.sources.zones import read_zone_lookup


def monday_rush_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zones by metered cab demand on Mondays from 7:00 to 9:59.

    ``avg_trips`` is the mean over hours in which the zone had at least one trip.
    """
    return demand.get_busiest_zones(read_hourly_demand(spark, data_dir))


def zone_demand_consistency(
    spark: SparkSession, data_dir: str, period: Period = COVERED_DAYS
) -> DataFrame:
    """Compute the mean and variability of demand per zone and hour of day.

    Days without trips count as 0. ``variation`` is the coefficient of variation (stddev / mean), and ``demand_rank``
    ranks zones within each hour.
    """
    return demand.compute_demand_consistency(
        read_hourly_demand(spark, data_dir, period), period
    )


def zone_hourly_series(
    spark: SparkSession, data_dir: str, period: Period = COVERED_DAYS
) -> DataFrame:
    """Build a gap-filled series of zone demand for time-series models and heatmaps.

    Returns one row per active zone and day of the period, with an array of 24 hourly counts.
    """
    return demand.build_hourly_series(
        read_hourly_demand(spark, data_dir, period), period
    )


def demand_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag and rolling features for forecasting hourly zone demand.

    Features are the zone's trips lagged by an hour, a day and a week, its trailing one-week mean, and citywide trips
    in the previous hour. To avoid leakage, none uses the current hour or later.
    """
    return demand.build_forecast_features(
        checkpoint(read_hourly_demand(spark, data_dir))
    )


def demand_anomalies(
    spark: SparkSession, data_dir: str, period: Period = COVERED_DAYS
) -> DataFrame:
    """Detect anomalies in daily zone demand, such as those caused by storms, events and outages.

    The baseline is the four-week mean for the same weekday. Returns the zones and dates that deviate from it by
    at least three Poisson standard deviations.
    """
    return demand.detect_anomalies(read_hourly_demand(spark, data_dir, period), period)


def zone_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month trip growth and for-hire share per zone.

    Returns one row per zone and month with trips. A missing source file appears as a drop; see ``source_file_coverage``.
    """
    return demand.compute_monthly_growth(read_clean_trips(spark, data_dir, needs=()))


def trips_with_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean trips with pickup and dropoff borough and zone names.

    The join never drops or duplicates trips. Zones missing from the lookup get the borough 'Unknown'.
    """
    return boroughs.join_zone_names(
        _read_routed_trips(spark, data_dir), read_zone_lookup(spark, data_dir)
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the borough origin-destination matrix per cab type.

    Returns one row per cab type and directed borough pair, including intra-borough trips, with its share of the
    origin's trips, mean duration in minutes and mean fare.
    """
    trips = read_clean_trips(spark, data_dir, needs=["dropoff_zone_id", "fare_amount"])
    return boroughs.compute_flow_matrix(trips, read_zone_lookup(spark, data_dir))


def borough_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate trips into a dashboard cube over cab type, borough, month and hour.

    Rolled-up dimensions are labelled 'ALL'. Each row has the trip count, revenue, mean duration in minutes and
    number of distinct pickup zones.
    """
    trips = read_clean_trips(spark, data_dir, needs=["total_amount"])
    return boroughs.build_dashboard_cube(trips, read_zone_lookup(spark, data_dir))


def borough_traffic_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic speeds per borough, since congestion raises metered fares and can be mistaken for surge.

    Returns one row per borough, weekend flag and hour. A ``speed_index`` below 1 is slower than the borough baseline.
    """
    trips = read_clean_trips(
        spark, data_dir, METERED, needs=["dropoff_zone_id", "trip_distance"]
    )
    return boroughs.compute_traffic_speeds(trips, read_zone_lookup(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip duration percentiles per route.

    Returns one row per route, with the exact median and 90th percentile in minutes and its rank by trip count among
    routes from the same pickup zone.
    """
    return routes.compute_duration_percentiles(_read_routed_trips(spark, data_dir))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.1% of their cab type's trips.

    Callers may treat ``estimated_trips`` as an estimate, but route cardinality is low enough to count exactly.
    """
    return routes.get_busiest_routes(_read_routed_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid metered trips whose fares are outliers for their route and skew the gold-layer means.

    An outlier lies more than three interquartile ranges beyond the route's quartiles. Routes with fewer than eight
    trips are skipped.
    """
    return routes.find_fare_outliers(_read_fares(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's net inflow (dropoffs minus pickups) to guide fleet rebalancing.

    Returns one row per zone, weekday and hour, with the hourly net inflow and its running total from midnight.
    """
    return fleet.compute_net_flow(_read_routed_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per cab type and day, for fleet sizing.

    ``peak_at`` is the pickup time at which the peak was first reached. Includes trips carried over from the previous day.
    """
    return fleet.compute_peak_concurrency(read_clean_trips(spark, data_dir, needs=()))


def zone_pickup_waits(
    spark: SparkSession, data_dir: str, horizon_minutes: int = 60
) -> DataFrame:
    """Estimate how long vehicles wait between a dropoff and their next pickup.

    Returns one row per cab type, zone and hour of day, with the dropoff count, the number matched to a pickup within
    the horizon, their mean wait, and the mean idle time across all dropoffs.
    """
    return fleet.compute_pickup_waits(
        _read_routed_trips(spark, data_dir), horizon_minutes
    )


def zone_pooling_potential(
    spark: SparkSession, data_dir: str, wait_minutes: int = 5
) -> DataFrame:
    """Estimate ride-pooling potential from trips that start on the same route within minutes of each other.

    Returns one row per pickup zone and hour of day, with total and poolable trip counts across all cab types.
    """
    return fleet.compute_pooling_potential(
        _read_routed_trips(spark, data_dir), wait_minutes
    )


def friday_yellow_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank Friday hours by yellow cab surge index, highest first.

    The index is relative to the mean yellow cab fare over the whole week.
    """
    return surge.rank_hours_by_surge(read_gold(spark, data_dir, fare_profile))


def surge_peak_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hours of the week by surge for each metered cab type, including ties.

    Each row includes the other cab type's index, to show whether the peak is citywide.
    """
    return surge.find_peak_slots(read_gold(spark, data_dir, fare_profile))


def zone_surge_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute surge per cab type, pickup zone, weekday and hour.

    ``zone_surge`` is relative to the zone's mean fare and highlights expensive hours. ``city_surge`` is relative to
    the cab type's citywide mean fare, so it also highlights expensive zones.
    """
    return surge.build_zone_heatmap(
        _read_fares(spark, data_dir), read_zone_lookup(spark, data_dir)
    )


def surge_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-to-day surge variability per zone and hour, to distinguish recurring surge from noise.

    Returns one row per zone and hour with trips on at least five dates, with the mean and dispersion of daily surge
    and the share of dates above 1.1.
    """
    return surge.compute_predictability(_read_fares(spark, data_dir))


def route_adjusted_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute surge adjusted for route mix, since the raw index also rises with trip distance.

    Returns one row per cab type, weekday and hour, with both ``raw_surge`` and ``adjusted_surge``.
    """
    return surge.route_adjusted(_read_fares(spark, data_dir))


def metered_rate_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolate standard-rate surge from the effect of flat and negotiated fares, which never surge.

    Returns one row per cab type, weekday and hour. Reads bronze or the source tables because silver has no rate codes.
    """
    return surge.compute_standard_rate_surge(
        read_coded_trips(spark, data_dir, "ratecodeid")
    )


def card_tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much cash trips, whose tips are not recorded, bias each zone's tip rate downward.

    Returns one row per cab type and pickup zone. Reads bronze or the source tables because silver has no payment types.
    """
    return revenue.compute_tip_rates(read_coded_trips(spark, data_dir, "payment_type"))


def peak_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (zone, hour of day) pairs by metered revenue and flag those that make up the top 80% of revenue.

    Returns every zone and hour with trips, along with its rank and cumulative revenue share.
    """
    return revenue.find_peak_windows(
        read_clean_trips(spark, data_dir, METERED, needs=["total_amount"])
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles, which are robust to meter errors, per cab type and pickup zone.

    The median, 90th and 99th percentiles have a rank error of at most 0.1% of the zone's trips.
    """
    return revenue.estimate_fare_quantiles(_read_fares(spark, data_dir))


def reversed_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips that were refunded and therefore overstate gold-layer revenue.

    A refund duplicates the trip record with a negative total and is dropped during cleaning. It can arrive in any
    file; ``months_to_reversal`` is the delay until the first refund.
    """
    trips = read_clean_trips(
        spark, data_dir, METERED, needs=["dropoff_zone_id", "total_amount"]
    )
    return revenue.find_reversed_charges(
        trips, read_typed_trips(spark, data_dir, METERED)
    )


def top_bases_on_date(
    spark: SparkSession, data_dir: str, day: date = date(2023, 7, 4)
) -> DataFrame:
    """Return the top five bases for a date, breaking ties by base code.

    When reading source tables, only that date's trips are cleaned, regardless of which files contain them.
    """
    daily_ranks = read_stored_table(spark, data_dir, base_rank.table, Period(day, day))
    if daily_ranks is None:
        trips = read_clean_trips(spark, data_dir, FOR_HIRE, base_rank.needs)
        daily_ranks = base_rank(trips.filter(F.to_date("pickup_at") == day))
    return bases.get_top_bases_on_date(daily_ranks, day)


def base_underperformers(
    spark: SparkSession, data_dir: str, period: Period = COVERED_DAYS
) -> DataFrame:
    """Find bases whose trip volume has dropped sharply or stopped.

    Returns one row per base and week with less than half the base's mean trip count over the previous four weeks,
    provided that mean is at least 4. Weeks without trips are included.
    """
    return bases.find_underperformers(
        read_gold(spark, data_dir, base_rank, period=period), period
    )


def base_top_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a base ranked in the daily top five.

    Returns one row per streak, with its trip count and best rank.
    """
    return bases.find_top_rank_streaks(read_gold(spark, data_dir, base_rank))


def base_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each base's monthly share of the for-hire market.

    Unlike in the daily ranking, base codes are trimmed and upper-cased before grouping. ``concentration``
    is the month's Herfindahl index (sum of squared shares).
    """
    return bases.market_share(
        read_clean_trips(spark, data_dir, FOR_HIRE, needs=[bases.BASE])
    )


def base_estimated_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bases by daily revenue estimated from comparable metered trips.

    Each trip is priced at its route's median metered total, falling back to the pickup zone and then citywide median.
    ``route_priced_trips`` counts the trips priced at route level.
    """
    return bases.estimated_revenue(
        read_clean_trips(spark, data_dir, needs=["total_amount", bases.BASE])
    )


def approx_base_coverage(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Estimate each base's distinct route count per month and across 'ALL' months.

    First writes one sketch per base and month. Sketches can be merged over any range of months without rescanning trips.
    """
    sketch_table = Warehouse(spark, destination)[bases.ROUTE_SKETCHES]
    sketch_table.overwrite(
        bases.build_route_sketches(
            read_clean_trips(spark, data_dir, FOR_HIRE, needs=[bases.BASE])
        )
    )
    return bases.estimate_route_coverage(sketch_table.read())


def zone_flow_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by weighted PageRank over passenger trip flows.

    Returns one row per zone, with its departures and arrivals. ``importance`` sums to 1 across all zones.
    """
    return network.flow_importance(_read_routed_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times between zones as shortest paths over routes with enough observations.

    Edges are routes with at least three trips, weighted by median duration. Returns one row per connected zone pair,
    with the shortest path's duration in seconds and number of legs.
    """
    return network.travel_times(_read_routed_trips(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into catchment areas by linking each zone to its most frequent destination.

    Returns one row per zone, with that destination and the catchment id, which is the catchment's lowest zone id.
    """
    return network.catchments(_read_routed_trips(spark, data_dir))


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Draw a stratified sample of 20 clean trips per cab type and pickup zone, for local exploration.

    Weighted by ``sample_weight``, the sample is representative of all clean trips. It is deterministic for a given seed.
    """
    return sampling.stratified_sample(read_clean_trips(spark, data_dir), seed=seed)


def _read_routed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean_trips(spark, data_dir, needs=["dropoff_zone_id"])


def _read_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean_trips(
        spark, data_dir, METERED, needs=["dropoff_zone_id", "fare_amount"]
    )
