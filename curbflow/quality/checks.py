"""Summary statistics and data quality checks for a trip table. Nulls don't count as violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    minutes_to_seconds,
)
from curbflow.layouts import FIRST_ZONE, LAST_ZONE, TRIP_KEY
from curbflow.operators.frames import union_all
from curbflow.plans.cleaning import MAX_MINUTES
from curbflow.scratch import checkpoint_to_parquet

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

IMPOSSIBLE_VALUE = (
    "trip_distance <= 0 OR fare_amount <= 0 OR total_amount <= 0"
    f" OR trip_duration_min <= 0 OR trip_duration_min > {MAX_MINUTES}"
)
OUTSIDE_CITY = (
    f"pickup_zone_id NOT BETWEEN {FIRST_ZONE} AND {LAST_ZONE}"
    f" OR dropoff_zone_id NOT BETWEEN {FIRST_ZONE} AND {LAST_ZONE}"
)

NULL_COUNT_COLUMNS = {
    "null_pickup": "pickup_at",
    "null_dropoff": "dropoff_at",
    "null_pu_zone": "pickup_zone_id",
    "null_do_zone": "dropoff_zone_id",
    "null_distance": "trip_distance",
    "null_fare": "fare_amount",
}


def row_distribution(trips: DataFrame) -> DataFrame:
    """Return the row count and pickup time range per cab type, by descending row count."""
    return (
        trips.groupBy("cab_type")
        .agg(
            F.count("*").alias("total_rows"),
            F.min("pickup_at").alias("min_pickup"),
            F.max("pickup_at").alias("max_pickup"),
        )
        .orderBy(F.desc("total_rows"), "cab_type")
    )


def null_counts(trips: DataFrame) -> DataFrame:
    """Return one row with the total row count and the null count of each main column."""
    null_count_exprs = (
        f"count_if({column} IS NULL) AS {name}"
        for name, column in NULL_COUNT_COLUMNS.items()
    )
    return trips.selectExpr("count(*) AS total_rows", *null_count_exprs)


def rounded_averages(trips: DataFrame) -> DataFrame:
    """Return the mean distance, fare and duration in minutes per cab type, rounded half-even to whole numbers."""
    total_seconds = F.sum(minutes_to_seconds("trip_duration_min"))
    return trips.groupBy("cab_type").agg(
        F.rint(F.avg("trip_distance")).alias("avg_distance"),
        F.rint(F.avg("fare_amount")).alias("avg_fare"),
        F.rint(F.try_divide(total_seconds, F.count("trip_duration_min") * 60)).alias(
            "avg_duration"
        ),
    )


def duration_mismatches(trips: DataFrame) -> DataFrame:
    """Return trips whose stored duration and timestamps disagree by over a minute, adding ``actual_duration``."""
    actual_minutes = micros_between("pickup_at", "dropoff_at") / MICROS_PER_MINUTE
    return trips.filter(_has_duration_mismatch()).withColumn(
        "actual_duration", actual_minutes
    )


def duplicate_keys(trips: DataFrame) -> DataFrame:
    """Return duplicate trip keys and their counts, across all file months."""
    return trips.groupBy(*TRIP_KEY).agg(F.count("*").alias("cnt")).filter("cnt > 1")


def audit(trips: DataFrame) -> DataFrame:
    """Run all four checks in one pass and report the result of each, without raising on failure."""
    row_checks = _row_checks()
    counts_per_key = trips.groupBy(*TRIP_KEY).agg(
        F.count("*").alias("copies"),
        *(
            F.count_if(is_violation).alias(name)
            for name, is_violation in row_checks.items()
        ),
    )
    totals = counts_per_key.selectExpr(
        "coalesce(sum(copies), 0) AS checked_rows",
        "count_if(copies > 1) AS duplicate_keys",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in row_checks),
    )
    results = totals.unpivot(
        "checked_rows", [*row_checks, "duplicate_keys"], "check_name", "violations"
    )
    return results.selectExpr(
        "check_name", "checked_rows", "violations", "violations = 0 AS passed"
    )


def violating_rows(trips: DataFrame) -> DataFrame:
    """Return the full rows that fail :func:`audit`, once per failed check, tagged with ``check_name``.

    All rows with a duplicate key are included. The duplicate keys are materialized first, so that Spark can broadcast
    them if there are few and split skewed partitions if there is a hot key.
    """
    failed_checks = F.array_compact(
        F.array(
            *(
                F.when(is_violation, name)
                for name, is_violation in _row_checks().items()
            )
        )
    )
    join_key = F.struct(*TRIP_KEY).alias("_key")
    duplicates = trips.select(join_key, "*").join(
        checkpoint_to_parquet(duplicate_keys(trips).select(join_key)),
        "_key",
        "left_semi",
    )
    row_violations = trips.select(F.explode(failed_checks).alias("check_name"), "*")
    return row_violations.union(
        duplicates.select(F.lit("duplicate_keys"), *trips.columns)
    )


def sample_violations(
    violations: Mapping[str, DataFrame], per_check: int = 50
) -> DataFrame:
    """Return the earliest ``per_check`` violations of each check, numbered for manual review."""
    sort_order = [
        F.asc_nulls_last(column)
        for column in ("pickup_at", "dropoff_at", "cab_type", "pickup_zone_id")
    ]
    samples = union_all(
        df.select(*TRIP_KEY)
        .orderBy(*sort_order)
        .limit(per_check)
        .withColumn("check_name", F.lit(name))
        for name, df in violations.items()
    )
    sample_number = F.row_number().over(
        Window.partitionBy("check_name").orderBy(*sort_order)
    )
    return samples.select("check_name", sample_number.alias("sample_no"), *TRIP_KEY)


def primary_key_check(
    table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row reporting whether the primary key is unique and non-null; Parquet enforces neither."""
    has_null = " OR ".join(f"{column} IS NULL" for column in key_columns)
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("copies"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.expr("coalesce(sum(copies), 0) AS row_count"),
            F.expr("count(*) AS distinct_keys"),
            F.expr("count_if(copies > 1) AS repeated_keys"),
            F.expr(
                f"coalesce(sum(copies) FILTER (WHERE {has_null}), 0) AS null_key_rows"
            ),
        )
        .selectExpr("*", "repeated_keys = 0 AND null_key_rows = 0 AS passed")
    )


def _row_checks() -> dict[str, Column]:
    return {
        "value_rules": F.expr(IMPOSSIBLE_VALUE),
        "duration": _has_duration_mismatch(),
        "zone_range": F.expr(OUTSIDE_CITY),
    }


def _has_duration_mismatch() -> Column:
    stored_micros = F.expr(f"rint(trip_duration_min * {MICROS_PER_MINUTE})")
    return (
        F.abs(stored_micros - micros_between("pickup_at", "dropoff_at"))
        > MICROS_PER_MINUTE
    )
