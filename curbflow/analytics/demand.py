"""Demand time series. Unless noted, functions take zone demand: ``trip_count`` per zone, date and hour.

The table is sparse: hours without trips have no rows. Where they matter, they are handled arithmetically
rather than gap-filled. A zone's window partition has at most one row per hour, regardless of trip volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.amounts import round_to_decimal
from curbflow.functions.clock import (
    EPOCH_HOUR_EXPR,
    HOURS_PER_WEEK,
    day_of_week,
    month_index,
    month_start,
)
from curbflow.layouts import CAB_TYPES, ZONE_HOUR_KEY
from curbflow.operators.ranking import rank_descending
from curbflow.operators.seasonal import with_seasonal_baseline
from curbflow.periods import HISTORY_WEEKS, Period

MONDAY = 1


def get_busiest_zones(
    demand: DataFrame,
    weekday: int = MONDAY,
    hour_range: tuple[int, int] = (7, 9),
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` zones by mean trips per active hour on ``weekday``, within ``hour_range`` (inclusive)."""
    return (
        demand.filter(
            (day_of_week("trip_date") == weekday)
            & F.col("hour_of_day").between(*hour_range)
        )
        .groupBy("pickup_zone_id")
        .agg(round_to_decimal(F.avg("trip_count"), 2).alias("avg_trips"))
        .orderBy(F.desc("avg_trips"), "pickup_zone_id")
        .limit(top_n)
    )


def compute_demand_consistency(demand: DataFrame, period: Period) -> DataFrame:
    """Compute mean demand and its day-to-day variability per zone and hour of day. Days without trips count as 0."""
    active_day_stats = (
        demand.filter(period.contains())
        .groupBy("pickup_zone_id", "hour_of_day")
        .agg(
            F.expr("CAST(count(*) AS INT) AS active_days"),
            F.expr("sum(trip_count) AS total"),
            F.expr("var_pop(trip_count) AS active_variance"),
        )
    )
    active_share_sql = f"(active_days / {period.days})"
    variance_sql = f"{active_share_sql} * (active_variance + (1 - {active_share_sql}) * pow(total / active_days, 2))"
    return (
        active_day_stats.selectExpr(
            "*",
            f"total / {period.days} AS mean_trips",
            f"sqrt({variance_sql}) AS stddev_trips",
        )
        .selectExpr("*", "stddev_trips / mean_trips AS variation")
        .withColumn("demand_rank", rank_descending("total", "hour_of_day"))
        .drop("total", "active_variance")
    )


def build_hourly_series(demand: DataFrame, period: Period) -> DataFrame:
    """Build a zero-filled array of 24 hourly trip counts per day, for every zone with a trip in ``period``."""
    hourly_sums_sql = ", ".join(
        f"sum(IF(hour_of_day = {hour}, trip_count, 0))" for hour in range(24)
    )
    active_days = (
        demand.filter(period.contains())
        .groupBy("pickup_zone_id", F.col("trip_date").alias("active_date"))
        .agg(
            F.expr(f"array({hourly_sums_sql}) AS hourly_trips"),
            F.sum("trip_count").alias("day_trips"),
        )
    )
    # Fill date gaps: each active day generates the missing days after it; a zone's first also fills the leading gap.
    zone_window = Window.partitionBy("pickup_zone_id").orderBy("active_date")
    fill_start = F.when(
        F.lag("active_date").over(zone_window).isNull(), period.first
    ).otherwise(F.col("active_date"))
    fill_end = F.coalesce(
        F.date_sub(F.lead("active_date").over(zone_window), 1), F.lit(period.last)
    )
    return (
        active_days.withColumns(
            {"from_day": F.unix_date(fill_start), "to_day": F.unix_date(fill_end)}
        )
        .selectExpr("*", "explode(sequence(from_day, to_day)) AS day")
        .selectExpr(
            "pickup_zone_id",
            "date_from_unix_date(day) AS trip_date",
            "IF(day = unix_date(active_date), hourly_trips, array_repeat(0L, 24)) AS hourly_trips",
            "IF(day = unix_date(active_date), day_trips, 0) AS day_trips",
        )
    )


def build_forecast_features(demand: DataFrame) -> DataFrame:
    """Build lag and rolling demand features for each row, using only earlier hours to avoid leakage."""
    zone_hourly = demand.selectExpr(
        *ZONE_HOUR_KEY, "trip_count", f"{EPOCH_HOUR_EXPR} AS hour_number"
    )
    city_lag = zone_hourly.groupBy(F.expr("hour_number + 1 AS hour_number")).agg(
        F.sum("trip_count").alias("city_trips")
    )
    zone_window = Window.partitionBy("pickup_zone_id").orderBy("hour_number")

    def sum_trips_between(start_offset: int, end_offset: int) -> Column:
        return F.coalesce(
            F.sum("trip_count").over(
                zone_window.rangeBetween(start_offset, end_offset)
            ),
            F.lit(0),
        )

    # Spark recomputes a sliding frame for each row; subtracting two running totals gives the same result in one pass.
    unbounded = Window.unboundedPreceding
    prev_week_trips = sum_trips_between(unbounded, -1) - sum_trips_between(
        unbounded, -HOURS_PER_WEEK - 1
    )
    return zone_hourly.join(city_lag, "hour_number", "left").select(
        *ZONE_HOUR_KEY,
        "trip_count",
        day_of_week("trip_date"),
        *(
            sum_trips_between(-lag, -lag).alias(f"lag_{lag}h")
            for lag in (1, 24, HOURS_PER_WEEK)
        ),
        (prev_week_trips / HOURS_PER_WEEK).alias("mean_prev_168h"),
        F.expr("coalesce(city_trips, 0) AS city_prev_hour"),
    )


def detect_anomalies(
    demand: DataFrame, period: Period, threshold: float = 3.0
) -> DataFrame:
    """Detect days on which a zone's demand deviates from its mean for the same weekday in recent weeks.

    ``score`` is a z-score that assumes a Poisson distribution with that mean.
    """
    daily_demand = with_seasonal_baseline(
        demand, ["pickup_zone_id"], "trip_date", "trip_count", HISTORY_WEEKS
    )
    return (
        daily_demand.filter(period.after_history().contains())
        .withColumnRenamed("usual", "expected_trips")
        .selectExpr(
            "*",
            "(trip_count - expected_trips) / sqrt(greatest(expected_trips, 1)) AS score",
        )
        .filter(F.abs("score") >= threshold)
        .selectExpr("*", "IF(score > 0, 'spike', 'drop') AS direction")
    )


def compute_monthly_growth(trips: DataFrame) -> DataFrame:
    """Aggregate clean trips per zone and month into counts by cab type, for-hire share and month-over-month growth."""
    monthly_counts = trips.groupBy("pickup_zone_id", month_start()).agg(
        *(
            F.expr(f"count_if(cab_type = '{cab_type}') AS {cab_type}_trips")
            for cab_type in CAB_TYPES
        ),
        F.count("*").alias("trip_count"),
    )
    prev_month_window = (
        Window.partitionBy("pickup_zone_id")
        .orderBy(month_index("month_start"))
        .rangeBetween(-1, -1)
    )
    return (
        monthly_counts.selectExpr("*", "fhv_trips / trip_count AS fhv_share")
        .withColumn(
            "previous_trips",
            F.coalesce(F.sum("trip_count").over(prev_month_window), F.lit(0)),
        )
        .selectExpr(
            "*", "try_divide(trip_count - previous_trips, previous_trips) AS growth"
        )
    )
