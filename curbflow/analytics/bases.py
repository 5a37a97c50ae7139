"""Performance metrics for for-hire dispatching bases. Windows run over per-base aggregates, never individual trips."""

import string
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.amounts import to_cents, cents_to_decimal
from curbflow.functions.clock import month_label, month_start, trip_date
from curbflow.layouts import LAST_ZONE, ROUTE_KEY
from curbflow.operators.quantiles import MEDIAN, exact_quantiles
from curbflow.operators.ranking import group_total, rank_descending
from curbflow.operators.seasonal import with_seasonal_baseline
from curbflow.periods import HISTORY_WEEKS, Period
from curbflow.plans.gold import filter_dispatched, filter_metered
from curbflow.scratch import checkpoint
from curbflow.sources.warehouse import TableSpec

BASE = "dispatching_base_num"

# Base codes are sometimes padded with spaces or non-breaking spaces.
PADDING_CHARS = " \u00a0"

# 2 ** 14 registers give a standard error of 0.8%; low-cardinality sketches use a sparse representation instead.
HLL_LG_CONFIG_K = 14

ROUTE_SKETCHES = TableSpec(
    "gold",
    "base_route_sketches",
    {BASE: "string", "month_start": "date", "trip_count": "bigint", "routes": "binary"},
    partition_by=("trip_year",),
    key=(BASE, "month_start"),
    derived={"trip_year": "year(month_start)"},
)


def get_top_bases_on_date(
    daily_ranks: DataFrame, day: date, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` bases in the daily ranking for ``day``, breaking ties by base code."""
    return (
        daily_ranks.filter(F.col("trip_date") == day)
        .select(BASE, "trip_count", "revenue_rank")
        .orderBy("revenue_rank", BASE)
        .limit(top_n)
    )


def find_underperformers(
    daily_ranks: DataFrame,
    period: Period,
    min_baseline: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Find full weeks in which a base's trip count fell below ``threshold`` times its recent baseline, or to zero."""
    trips_by_week = daily_ranks.select(
        BASE, F.trunc("trip_date", "week").alias("week_start"), "trip_count"
    )
    full_weeks = Period(period.first, period.last - timedelta(days=6)).after_history()
    return (
        with_seasonal_baseline(
            trips_by_week, [BASE], "week_start", "trip_count", HISTORY_WEEKS
        )
        .withColumnRenamed("usual", "usual_trips")
        .filter(
            full_weeks.contains("week_start") & (F.col("usual_trips") >= min_baseline)
        )
        .withColumn("volume_ratio", F.try_divide("trip_count", "usual_trips"))
        .filter(F.col("volume_ratio") < threshold)
    )


def find_top_rank_streaks(daily_ranks: DataFrame, top_n: int = 5) -> DataFrame:
    """Find every streak of consecutive dates on which a base ranked in the daily ``top_n``."""
    # Gaps and islands: date minus row number is constant within a streak.
    streak_id = F.unix_date("trip_date") - F.row_number().over(
        Window.partitionBy(BASE).orderBy("trip_date")
    )
    return (
        daily_ranks.filter(F.col("revenue_rank") <= top_n)
        .withColumn("run", streak_id)
        .groupBy(BASE, "run")
        .agg(
            F.min("trip_date").alias("first_date"),
            F.max("trip_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("trip_count").alias("trip_count"),
            F.min("revenue_rank").alias("best_rank"),
        )
        .drop("run")
    )


def market_share(trips: DataFrame) -> DataFrame:
    """Compute each base's monthly share of clean trips, after trimming and upper-casing base codes.

    ``concentration`` is the month's Herfindahl index.
    """
    normalized_code = F.translate(
        F.btrim(BASE, F.lit(PADDING_CHARS)),
        string.ascii_lowercase,
        string.ascii_uppercase,
    )
    raw_code_counts = (
        filter_dispatched(trips)
        .groupBy(BASE, month_start())
        .agg(F.count("*").alias("trip_count"))
    )
    return (
        raw_code_counts.groupBy(normalized_code.alias("base_code"), "month_start")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.count("*").cast("int").alias("spelling_count"),
        )
        .filter("base_code <> ''")
        .withColumn(
            "market_share",
            F.col("trip_count") / group_total("trip_count", "month_start"),
        )
        .withColumn("share_rank", rank_descending("trip_count", "month_start"))
        .withColumn(
            "concentration",
            F.expr("sum(market_share * market_share) OVER (PARTITION BY month_start)"),
        )
    )


def estimated_revenue(trips: DataFrame) -> DataFrame:
    """Rank bases by estimated daily revenue, pricing each trip at the median total of comparable metered trips.

    Uses the route median, falling back to the pickup zone median and then the citywide median. The price
    lookups have at most one row per route or zone, so they are broadcast.
    """
    totals = filter_metered(trips).select(
        *ROUTE_KEY, to_cents("total_amount").alias("total")
    )
    grouping_sets = [(*ROUTE_KEY, "total"), ("pickup_zone_id", "total"), ("total",)]
    counts = totals.groupingSets(grouping_sets, *ROUTE_KEY, "total").agg(
        F.count("*").alias("frequency")
    )
    prices = checkpoint(exact_quantiles(counts, ROUTE_KEY, "total", {"price": MEDIAN}))
    route_prices = prices.filter("dropoff_zone_id IS NOT NULL").selectExpr(
        *ROUTE_KEY, "price AS route_price"
    )
    zone_prices = prices.filter("dropoff_zone_id IS NULL").selectExpr(
        "pickup_zone_id", "price AS zone_price"
    )
    citywide_row = prices.filter("pickup_zone_id IS NULL").first()

    price = F.coalesce(
        "route_price", "zone_price", F.lit(citywide_row.price if citywide_row else 0)
    )
    return (
        filter_dispatched(trips)
        .join(F.broadcast(route_prices), list(ROUTE_KEY), "left")
        .join(F.broadcast(zone_prices), "pickup_zone_id", "left")
        .groupBy(BASE, trip_date())
        .agg(
            F.count("*").alias("trip_count"),
            F.count("route_price").alias("route_priced_trips"),
            cents_to_decimal(F.try_sum(price)).alias("estimated_revenue"),
        )
        .withColumn("revenue_rank", rank_descending("estimated_revenue", "trip_date"))
    )


def build_route_sketches(trips: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the routes served per base and month."""
    route_id = F.expr(f"pickup_zone_id * {LAST_ZONE + 1} + dropoff_zone_id")
    return (
        filter_dispatched(trips)
        .groupBy(BASE, month_start())
        .agg(
            F.count("*").alias("trip_count"),
            F.hll_sketch_agg(route_id, HLL_LG_CONFIG_K).alias("routes"),
        )
    )


def estimate_route_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per base and month, plus an 'ALL' months rollup, from :func:`build_route_sketches`."""
    month_labels = F.explode(F.array(month_label("month_start"), F.lit("ALL")))
    return (
        sketches.withColumn("pickup_month", month_labels)
        .groupBy(BASE, "pickup_month")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("route_count"),
        )
    )
