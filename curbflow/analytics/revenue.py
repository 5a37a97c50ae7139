"""Fare and revenue analytics for clean metered trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.amounts import to_cents, cents_to_decimal
from curbflow.functions.clock import file_month_index, hour_of_day
from curbflow.layouts import SILVER_KEY, TRIP_KEY
from curbflow.plans.gold import filter_metered

# ``payment_type`` codes.
CARD, CASH = 1, 2


def find_peak_windows(trips: DataFrame, peak_percent: int = 80) -> DataFrame:
    """Rank (zone, hour) pairs by revenue and flag those that make up the top ``peak_percent`` of total revenue.

    The unpartitioned window sorts at most 263 * 24 aggregated rows.
    """
    zone_hour_revenue = (
        filter_metered(trips)
        .groupBy("pickup_zone_id", hour_of_day())
        .agg(
            F.count("*").alias("trip_count"),
            cents_to_decimal(F.try_sum(to_cents("total_amount"))).alias("revenue"),
        )
    )
    revenue_window = Window.orderBy(F.desc("revenue"), "pickup_zone_id", "hour_of_day")
    running_total = F.sum("revenue").over(revenue_window)
    total = F.sum("revenue").over(
        revenue_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return zone_hour_revenue.withColumns(
        {
            "revenue_position": F.row_number().over(revenue_window),
            "cumulative_share": F.try_divide(
                running_total.cast("double"), total.cast("double")
            ),
            "is_peak": (running_total - F.col("revenue")) * 100 < total * peak_percent,
        }
    )


def estimate_fare_quantiles(
    trips: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Approximate the p50, p90 and p99 fares per cab type and pickup zone using bounded-size, mergeable sketches."""
    quantiles = F.percentile_approx(
        "fare_amount", [0.5, 0.9, 0.99], round(1 / relative_error)
    )
    return (
        filter_metered(trips)
        .groupBy("pickup_zone_id", "cab_type")
        .agg(F.count("*").alias("trip_count"), quantiles.alias("fares"))
        .selectExpr(
            "cab_type",
            "pickup_zone_id",
            "trip_count",
            "fares[0] AS fare_p50",
            "fares[1] AS fare_p90",
            "fares[2] AS fare_p99",
        )
    )


def find_reversed_charges(trips: DataFrame, typed_trips: DataFrame) -> DataFrame:
    """Return clean trips that have a matching typed row with the total negated, in any file month.

    Reversals are aggregated before the join, so each side has at most one row per trip and file month.
    """
    join_keys = [*TRIP_KEY, "dropoff_zone_id", "total_amount"]
    reversals = (
        filter_metered(typed_trips)
        .filter("total_amount < 0")
        .withColumn("total_amount", -F.col("total_amount"))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("reversal_count"),
            F.min(file_month_index()).alias("reversal_month"),
        )
    )
    delay_months = F.col("reversal_month") - file_month_index()
    return (
        filter_metered(trips)
        .join(reversals, join_keys)
        .select(
            *SILVER_KEY,
            "total_amount",
            "reversal_count",
            delay_months.alias("months_to_reversal"),
        )
    )


def compute_tip_rates(trips: DataFrame) -> DataFrame:
    """Compute tips as a share of fares per cab type and pickup zone, overall and for card payments only.

    Meters don't record cash tips, so the recorded rate mostly shows where riders pay cash. ``unrecorded_tips`` applies
    the card rate to cash fares with no tip. Requires a ``payment_type`` column; trips with a null tip are excluded.
    """
    card_filter = f"FILTER (WHERE payment_type = {CARD})"
    card_rate = f"sum(tip_amount) {card_filter} / sum(fare_amount) {card_filter}"
    return (
        filter_metered(trips)
        .filter("tip_amount IS NOT NULL")
        .groupBy("cab_type", "pickup_zone_id")
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr(f"count_if(payment_type = {CASH}) / count(*) AS cash_share"),
            F.expr("sum(tip_amount) / sum(fare_amount) AS recorded_tip_rate"),
            F.expr(f"{card_rate} AS card_tip_rate"),
            F.expr(
                f"{card_rate} * sum(IF(payment_type = {CASH} AND tip_amount = 0, fare_amount, 0)) unrecorded_tips"
            ),
        )
    )
