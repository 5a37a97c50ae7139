"""Vehicle distribution and fleet sizing metrics derived from clean trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_of_week,
    file_month_index,
    hour_of_day,
    period_index,
    trip_date,
)
from curbflow.layouts import ROUTE_KEY, TRIP_KEY
from curbflow.operators.frames import repartition_by_key

# Unpivots a trip into a pickup event and a dropoff event, each with its zone and timestamp.
TRIP_EVENTS_EXPR = "stack(2, pickup_zone_id, pickup_at, true, dropoff_zone_id, dropoff_at, false) AS (zone_id, time, leaves)"


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and net inflow per zone, weekday and hour, with a running total from midnight."""
    events = trips.selectExpr(TRIP_EVENTS_EXPR)
    running_window = Window.partitionBy("zone_id", "day_of_week").orderBy("hour_of_day")
    return (
        events.groupBy("zone_id", day_of_week("time"), hour_of_day("time"))
        .agg(
            F.expr("count_if(leaves) AS pickups"),
            F.expr("count_if(NOT leaves) AS dropoffs"),
        )
        .selectExpr("*", "dropoffs - pickups AS net_inflow")
        .withColumn("running_net", F.sum("net_inflow").over(running_window))
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips at any pickup time per cab type and date, and when the peak was first reached.

    Uses a sweep line: a running sum of start and end events within each clock hour. Trips carried over from an
    earlier hour get a null start time, which sorts first, so hours are independent. Rows are repartitioned by hour
    and cab type before being unpivoted into events, so a task holds only the distinct timestamps of its own hours.
    """
    hours = F.sequence(
        period_index("pickup_at", SECONDS_PER_HOUR),
        period_index("dropoff_at", SECONDS_PER_HOUR),
    )
    trip_hours = trips.select(
        "cab_type", "pickup_at", "dropoff_at", F.explode(hours).alias("hour")
    )
    events = (
        repartition_by_key(trip_hours, "hour", "cab_type")
        .withColumns(
            {
                "begins": F.col("hour") == period_index("pickup_at", SECONDS_PER_HOUR),
                "ends": F.col("hour") == period_index("dropoff_at", SECONDS_PER_HOUR),
            }
        )
        .selectExpr(
            "cab_type",
            "hour",
            "stack(2, IF(begins, pickup_at, NULL), 1, begins, dropoff_at, IF(ends, -1, 0), false) AS (time, step, pickup)",
        )
    )
    return (
        events.filter("step <> 0")
        .groupBy("hour", "cab_type", "time")
        .agg(F.sum("step").alias("step"), F.count_if("pickup").alias("pickups"))
        .withColumn(
            "under_way",
            F.sum("step").over(Window.partitionBy("hour", "cab_type").orderBy("time")),
        )
        .filter("pickups > 0")
        .groupBy(trip_date("time"), "cab_type")
        .agg(
            F.sum("pickups").alias("trip_count"),
            F.expr("min(struct(-under_way AS negated, time)) AS peak"),
        )
        .selectExpr(
            "cab_type",
            "trip_date",
            "trip_count",
            "-peak.negated AS peak_trips",
            "peak.time AS peak_at",
        )
    )


def compute_pickup_waits(trips: DataFrame, horizon_minutes: int = 60) -> DataFrame:
    """Estimate a vehicle's wait from dropoff to its next pickup in the same zone, per cab type, zone and hour of day.

    Each pickup is matched to one waiting vehicle of its cab type in LIFO order. ``followed_dropoffs`` counts dropoffs
    matched within the horizon, and ``avg_wait_min`` is their mean wait. ``avg_idle_min`` also counts the full horizon
    for each unmatched dropoff, so high values indicate oversupply. Trips are deduplicated across source files,
    keeping the record from the earliest file.

    Waiting vehicles are modelled as a stack: a vehicle is popped when the depth next falls below its level. This avoids
    a self-join, and a window partition has at most one row per second of one day, plus an overlap into the next.
    """
    horizon_sec = 60 * horizon_minutes
    partition_cols = ("day", "zone_id", "cab_type")
    first_dropoff_zone = F.min_by("dropoff_zone_id", file_month_index()).alias(
        "dropoff_zone_id"
    )
    events = (
        trips.groupBy(*TRIP_KEY)
        .agg(first_dropoff_zone)
        .selectExpr("cab_type", TRIP_EVENTS_EXPR)
    )
    days_sql = f"sequence((second - {horizon_sec:d}) DIV {SECONDS_PER_DAY}, second DIV {SECONDS_PER_DAY})"
    stack_depths = (
        events.withColumn("second", period_index("time", 1))
        .selectExpr("*", f"explode({days_sql}) AS day")
        .groupBy(*partition_cols, "second")
        .agg(
            F.expr("count_if(NOT leaves) AS arrivals"),
            F.expr("count_if(leaves) AS pickups"),
        )
        .withColumn(
            "left",
            F.sum(F.expr("arrivals - pickups")).over(
                Window.partitionBy(*partition_cols).orderBy("second")
            ),
        )
        .withColumn("top", F.expr("left + pickups"))
    )
    lookahead_window = Window.partitionBy(*partition_cols, "level").orderBy(
        F.desc("second")
    )
    return (
        stack_depths.selectExpr(
            "*",
            "explode(sequence(top - greatest(arrivals, pickups) + 1, top)) AS level",
        )
        .withColumn(
            "wait",
            F.min(F.expr("IF(level > left, second, NULL)")).over(lookahead_window)
            - F.col("second"),
        )
        .filter(f"level > top - arrivals AND day = second DIV {SECONDS_PER_DAY}")
        .groupBy(
            "cab_type",
            "zone_id",
            F.expr(f"CAST(second DIV {SECONDS_PER_HOUR} % 24 AS INT) AS hour_of_day"),
        )
        .agg(
            F.expr("count(*) AS dropoffs"),
            F.expr(f"count_if(wait <= {horizon_sec:d}) AS followed_dropoffs"),
            F.expr(
                f"avg(wait) FILTER (WHERE wait <= {horizon_sec:d}) / 60 AS avg_wait_min"
            ),
            F.expr(f"avg(least(wait, {horizon_sec:d})) / 60 AS avg_idle_min"),
        )
    )


def compute_pooling_potential(trips: DataFrame, wait_minutes: int = 5) -> DataFrame:
    """Count trips starting within ``wait_minutes`` of another on the same route, per pickup zone and hour of day.

    Avoids a self-join by bucketing pickups into ``wait_minutes`` intervals. Trips that share a bucket are all
    poolable, and a single-trip bucket only needs comparing with adjacent buckets. A route's window partition has
    one row per bucket, regardless of trip volume. Trips are deduplicated across source files.
    """
    buckets = (
        trips.select(*TRIP_KEY, "dropoff_zone_id")
        .distinct()
        .groupBy(
            *ROUTE_KEY, period_index("pickup_at", 60 * wait_minutes), hour_of_day()
        )
        .agg(
            F.count("*").alias("trips"),
            F.min("pickup_at").alias("earliest"),
            F.max("pickup_at").alias("latest"),
        )
    )
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("earliest")
    gap_to_prev = F.col("earliest") - F.lag("latest").over(route_window)
    gap_to_next = F.lead("earliest").over(route_window) - F.col("latest")
    is_within_wait = F.least(gap_to_prev, gap_to_next) <= F.expr(
        f"INTERVAL {wait_minutes:d} MINUTES"
    )
    return (
        buckets.withColumn(
            "poolable",
            F.when((F.col("trips") > 1) | is_within_wait, F.col("trips")).otherwise(0),
        )
        .groupBy("pickup_zone_id", "hour_of_day")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("poolable").alias("poolable_trips"),
        )
        .selectExpr("*", "poolable_trips / trip_count AS poolable_share")
    )
