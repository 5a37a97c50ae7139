"""Data drift detection between consecutive files of valid trips, such as changed units, a clock shift or new zones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.layouts import FILE_MONTH_KEY, SOURCE_FILE_KEY

# Histogram bucket expression per feature. Amounts use log2 buckets, so no feature has more than 300.
BUCKETS = {
    "pickup_hour": "hour(pickup_at)",
    "pickup_zone_id": "pickup_zone_id",
    **{
        name: f"rint(log2({name}))"
        for name in ("trip_duration_min", "trip_distance", "fare_amount")
    },
}

# Minimum chi-square reduction to report a clock shift. Sampling noise almost never reaches it.
MIN_CLOCK_SHIFT_EVIDENCE = 25


def distribution_shifts(trips: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Compare the feature distributions of each file's clean trips with the previous file of the same cab type.

    ``shift`` is the total variation distance: the fraction of trips that would have to change buckets for the two
    distributions to match. ``noise`` is the shift expected from sampling noise at these file sizes. ``alert`` is true
    when the shift exceeds twice the noise by more than ``tolerance``.

    A one-hour clock shift stays below that threshold, since adjacent hours have similar counts. So circular shifts of
    the hourly histogram are also tested: ``clock_shift_hours`` is the best-fitting offset if it at least halves the
    chi-square distance and lowers it by ``MIN_CLOCK_SHIFT_EVIDENCE``, and null otherwise. A non-null value also
    sets ``alert``.
    """
    features = ", ".join(
        f"'{name}', CAST({bucket} AS INT)" for name, bucket in BUCKETS.items()
    )
    histograms = (
        trips.selectExpr(
            *SOURCE_FILE_KEY, f"stack({len(BUCKETS)}, {features}) AS (feature, bucket)"
        )
        .filter("bucket IS NOT NULL")
        .groupBy(*SOURCE_FILE_KEY, "feature", "bucket")
        .count()
        .groupBy(*SOURCE_FILE_KEY, "feature")
        .agg(
            F.expr("sum(count) AS trip_count"),
            F.expr("map_from_entries(collect_list(struct(bucket, count))) AS counts"),
        )
    )
    month_window = Window.partitionBy("cab_type", "feature").orderBy(*FILE_MONTH_KEY)
    zip_counts_expr = (
        "(bucket, new, old) -> struct(coalesce(new, 0) AS new, coalesce(old, 0) AS old)"
    )
    return (
        histograms.withColumns(
            {
                f"earlier_{name}": F.lag(name).over(month_window)
                for name in ("trip_count", "counts")
            }
        )
        .withColumn(
            "clock_shift_hours",
            F.when(F.col("feature") == "pickup_hour", _clock_shift()),
        )
        .selectExpr(
            "*",
            f"inline(map_values(map_zip_with(counts, earlier_counts, {zip_counts_expr})))",
        )
        .selectExpr("*", "(new + old) / (trip_count + earlier_trip_count) AS share")
        .groupBy(
            *SOURCE_FILE_KEY,
            "feature",
            "trip_count",
            "earlier_trip_count",
            "clock_shift_hours",
        )
        .agg(
            F.expr(
                "sum(abs(new / trip_count - old / earlier_trip_count)) / 2 AS shift"
            ),
            F.expr(
                "sum(sqrt(share * (1 - share) * (1 / trip_count + 1 / earlier_trip_count) / (2 * pi()))) AS noise"
            ),
        )
        .withColumn(
            "alert",
            (F.expr("shift - 2 * noise") > tolerance)
            | F.isnotnull("clock_shift_hours"),
        )
    )


def _clock_shift() -> Column:
    def chi_square(offset_hours: Column) -> Column:
        def add_hour_term(acc: Column, hour: Column) -> Column:
            new_count = F.zeroifnull(
                F.try_element_at("counts", F.pmod(hour + offset_hours, F.lit(24)))
            ).cast("double")
            old_count = F.zeroifnull(F.try_element_at("earlier_counts", hour)).cast(
                "double"
            )
            scale = F.sqrt(F.col("earlier_trip_count") / F.col("trip_count"))
            return acc + F.zeroifnull(
                F.try_divide(
                    (new_count * scale - old_count / scale) ** 2, new_count + old_count
                )
            )

        return F.aggregate(F.lit(list(range(24))), F.lit(0.0), add_hour_term)

    fits = F.transform(
        F.lit(list(range(-11, 13))),
        lambda offset: F.struct(chi_square(offset).alias("misfit"), offset.alias("by")),
    )
    best_fit = F.array_min(fits)
    baseline = chi_square(F.lit(0))
    return F.when(
        best_fit.misfit <= F.least(baseline / 2, baseline - MIN_CLOCK_SHIFT_EVIDENCE),
        best_fit.by,
    )
