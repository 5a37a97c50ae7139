"""Forecasts of hourly demand per zone, from ``trip_count`` per zone, date and hour."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import HOURS_PER_WEEK, day_of_week, is_weekend
from curbflow.layouts import SLOT_KEY, ZONE_HOUR_KEY
from curbflow.models.scoring import shrunk_mean
from curbflow.operators.frames import create_local_df
from curbflow.operators.seasonal import with_seasonal_baseline
from curbflow.periods import HISTORY_WEEKS, Period

LEVEL_HALF_LIFE_DAYS = 28

# Shrinkage prior strengths: the trip count at which a zone's own estimate and the prior have equal weight.
DAILY_SHAPE_PRIOR = 100
WEEKLY_SHAPE_PRIOR = 2000
TREND_PRIOR = 200


def seasonal_backtest(demand: DataFrame, period: Period) -> DataFrame:
    """Compute per-zone error metrics for forecasting each hour as its mean over the previous four weeks.

    Hours where demand and forecast are both 0 have no row, but are included in the denominators.
    """
    test_period = period.after_history()
    num_hours = test_period.days * 24
    return (
        with_seasonal_baseline(
            demand,
            ["pickup_zone_id", "hour_of_day"],
            "trip_date",
            "trip_count",
            HISTORY_WEEKS,
        )
        .filter(test_period.contains())
        .groupBy("pickup_zone_id")
        .agg(
            F.expr("sum(trip_count) AS actual_trips"),
            F.expr(f"sum(abs(usual - trip_count)) / {num_hours} AS mae"),
            F.expr(f"sqrt(sum(pow(usual - trip_count, 2)) / {num_hours}) AS rmse"),
            F.expr(f"sum(usual - trip_count) / {num_hours} AS bias"),
        )
        .filter("actual_trips > 0")
    )


def fit_weekly_demand(demand: DataFrame, train_period: Period) -> DataFrame:
    """Fit ``predicted_trips`` for all 168 hours of the week in each zone with a trip in the training period.

    Demand is modelled as a zone's mean level (its ``baseline``), times its recent trend, times the hour's share of
    the week. Trend and shares are shrunk toward the citywide values for low-volume zones; high-volume zones learn
    their own daily profile and, with enough trips, their own weekly profile.
    """
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_DAYS)
    mean_recency_weight = (
        sum(decay**age for age in range(train_period.days)) / train_period.days
    )
    recency_weight = f"pow({decay}D, datediff(DATE'{train_period.last}', trip_date))"
    with_city_totals = _sum_by_hour_of_week(
        demand.filter(train_period.contains()), recency_weight
    ).selectExpr(
        "*",
        "sum(trips) OVER (PARTITION BY weekend, hour_of_day) AS city_hour_trips",
        "sum(trips) OVER (PARTITION BY weekend, hour_of_day, day_of_week) AS city_slot_trips",
        "sum(recent) OVER (PARTITION BY weekend, hour_of_day, day_of_week) AS city_slot_recent",
    )
    totals = with_city_totals.selectExpr(
        "*",
        "sum(trips) OVER (PARTITION BY pickup_zone_id) AS zone_trips",
        "sum(recent) OVER (PARTITION BY pickup_zone_id) AS zone_recent",
        "sum(city_slot_trips) OVER (PARTITION BY pickup_zone_id) AS city_trips",
        "sum(city_slot_recent) OVER (PARTITION BY pickup_zone_id) AS city_recent",
        "sum(trips) OVER (PARTITION BY pickup_zone_id, weekend, hour_of_day) AS zone_hour_trips",
    )
    hour_share = shrunk_mean(
        "zone_hour_trips",
        "zone_trips",
        "city_hour_trips / city_trips",
        DAILY_SHAPE_PRIOR,
    )
    weekday_share = "coalesce(try_divide(city_slot_trips, city_hour_trips), 0)"
    slot_share = shrunk_mean(
        "trips", "zone_trips", f"{hour_share} * {weekday_share}", WEEKLY_SHAPE_PRIOR
    )
    city_trend = f"city_recent / (city_trips * {mean_recency_weight}D)"
    trend = shrunk_mean(
        "zone_recent", f"zone_trips * {mean_recency_weight}D", city_trend, TREND_PRIOR
    )
    level = f"zone_trips / {train_period.days * 24}"
    return totals.selectExpr(
        "pickup_zone_id",
        *SLOT_KEY,
        f"{level} * {trend} * {slot_share} * {HOURS_PER_WEEK} AS predicted_trips",
        f"{level} AS baseline",
    )


def forecast(
    demand: DataFrame, train_period: Period, horizon_days: int = 14
) -> DataFrame:
    """Forecast hourly demand for ``horizon_days`` days after the training period, joined with the actuals."""
    dates = [
        train_period.last + timedelta(days=offset)
        for offset in range(1, horizon_days + 1)
    ]
    calendar = create_local_df(
        demand.sparkSession,
        [(day, day.isoweekday() % 7) for day in dates],
        "trip_date date, day_of_week int",
    )
    return (
        fit_weekly_demand(demand, train_period)
        .join(calendar, "day_of_week")
        .join(
            demand.filter(Period(dates[0], dates[-1]).contains()),
            list(ZONE_HOUR_KEY),
            "left",
        )
        .selectExpr(
            *ZONE_HOUR_KEY,
            "coalesce(trip_count, 0) AS actual_trips",
            "predicted_trips",
            "baseline",
        )
    )


def _sum_by_hour_of_week(demand: DataFrame, recency_weight: str) -> DataFrame:
    """Sum each zone's trips, unweighted and weighted by ``recency_weight``, for all 168 hours of the week.

    The weighted sum uses decimals so that the result doesn't depend on row order.
    """
    totals_expr = f"struct(sum(trip_count) AS trips, sum(CAST(trip_count * {recency_weight} AS DECIMAL(24, 8))) AS recent)"
    return (
        demand.groupBy(
            "pickup_zone_id",
            (day_of_week("trip_date") * 24 + F.col("hour_of_day")).alias("slot"),
        )
        .agg(F.expr(f"{totals_expr} AS seen"))
        .groupBy("pickup_zone_id")
        .agg(F.expr("map_from_entries(collect_list(struct(slot, seen))) AS week"))
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot")
        .selectExpr(
            "pickup_zone_id",
            "CAST(slot DIV 24 AS INT) AS day_of_week",
            "slot % 24 AS hour_of_day",
            "coalesce(week[slot].trips, 0) AS trips",
            "coalesce(week[slot].recent, 0) AS recent",
        )
        .withColumn("weekend", is_weekend())
    )
