"""Data quality queries that run against a directory of source tables or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.layouts import METERED, TRIP_COLUMNS
from curbflow.operators.filters import filter_without_pushdown
from curbflow.operators.frames import union_all
from curbflow.plans.cleaning import FIRST_YEAR, LAST_YEAR
from curbflow.plans.gold import ROLLUPS
from curbflow.plans.inputs import (
    read_clean_trips,
    read_gold,
    read_published,
    read_typed_trips,
    read_stored_table,
)
from curbflow.quality import (
    charges,
    checks,
    drift,
    losses,
    near_duplicates,
    source_files,
)
from curbflow.scratch import checkpoint_to_parquet
from curbflow.sources.trip_tables import read_file_listing, read_reissues, read_source
from curbflow.sources.warehouse import Warehouse
from curbflow.tables import CLEAN_TRIPS


def silver_row_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trip count and pickup time range per cab type, ordered by count descending.

    A missing cab type or a short time range is the quickest sign of an incomplete load.
    """
    return checks.row_distribution(read_clean_trips(spark, data_dir, needs=()))


def silver_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of null counts for the time, zone, distance and fare columns of clean trips.

    In a valid table only distance and fare contain nulls, one for each for-hire trip.
    """
    return checks.null_counts(read_clean_trips(spark, data_dir, needs=["fare_amount"]))


def silver_rounded_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean distance, fare and duration per cab type, rounded to whole numbers, as a sanity check.

    Outliers are included, so a meter fault or a change of units stands out.
    """
    return checks.rounded_averages(
        read_clean_trips(spark, data_dir, needs=["trip_distance", "fare_amount"])
    )


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed trips with a non-positive distance, fare, total or duration, or a duration over five hours.

    Runs on rows before cleaning and deduplication. Nulls are not violations.
    """
    return filter_without_pushdown(
        read_typed_trips(spark, data_dir), checks.IMPOSSIBLE_VALUE
    )


def check_zone_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed trips whose pickup or dropoff zone is outside the range 1 to 263.

    Runs on rows before cleaning and deduplication. Nulls are not violations.
    """
    return read_typed_trips(spark, data_dir).filter(checks.OUTSIDE_CITY)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip keys that are duplicated across monthly files and therefore overcounted in gold.

    One row per trip key, with its clean row count as ``cnt``.
    """
    return checks.duplicate_keys(read_clean_trips(spark, data_dir, needs=()))


def violation_samples(
    spark: SparkSession, data_dir: str, per_check: int = 50
) -> DataFrame:
    """Return the earliest violations of the value, zone and duplicate checks for manual review.

    Each check contributes up to ``per_check`` trip keys, ranked by pickup time.
    """
    predicate = f"{checks.IMPOSSIBLE_VALUE} OR {checks.OUTSIDE_CITY}"
    invalid_df = checkpoint_to_parquet(
        filter_without_pushdown(read_typed_trips(spark, data_dir), predicate)
    )
    violations = {
        "value_rules": invalid_df.filter(checks.IMPOSSIBLE_VALUE),
        "zone_range": invalid_df.filter(checks.OUTSIDE_CITY),
        "duplicate_keys": check_duplicate_keys(spark, data_dir),
    }
    return checks.sample_violations(violations, per_check)


def bronze_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, unparseable and parsed values of each timestamp and numeric column per file.

    A spike in unparseable values indicates an upstream format change.
    """
    return union_all(map(losses.parse_profile, read_published(spark, data_dir)))


def charge_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files and meter vendors whose totals don't match the sum of their charges.

    Revenue reports rely on the total, so ``net_gap`` is their potential error.
    """
    return union_all(
        map(charges.total_mismatches, read_published(spark, data_dir, METERED))
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each file's row count through the cleaning rules to show which rule drops the most rows.

    One row per file, with the count remaining after each successive rule and after the final deduplication.
    """
    return losses.funnel(read_typed_trips(spark, data_dir))


def dedup_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip keys with conflicting duplicates, where deduplication had to choose between differing rows.

    The base count, dropoff zone count and fare range help distinguish separate trips from corrections.
    """
    return losses.find_key_collisions(read_typed_trips(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts between bronze and gold to verify that no trip was lost or duplicated.

    One row each for metered and for-hire trips. A row is ``balanced`` if every bronze row was rejected, dropped as
    a duplicate, excluded from the ranking for a missing base, or counted in gold.
    """
    trips_df = read_stored_table(spark, data_dir, CLEAN_TRIPS)
    if trips_df is None:
        trips_df = checkpoint_to_parquet(read_clean_trips(spark, data_dir))
    gold_dfs = [read_gold(spark, data_dir, rollup, trips_df) for rollup in ROLLUPS]
    return losses.reconcile_layers(
        read_typed_trips(spark, data_dir), trips_df, *gold_dfs
    )


def source_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the source data that could be mistaken for drops in demand.

    One row per cab type and month of the valid years, with the file status (missing, unreadable or ok), the row
    count, and the number of days in the month without a pickup.
    """
    years = range(FIRST_YEAR, LAST_YEAR + 1)
    return source_files.file_coverage(
        read_typed_trips(spark, data_dir), read_file_listing(spark, data_dir), years
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's schema with that of the previous readable file of the same cab type.

    One row per column that was added, dropped, or changed in type or spelling, with its old and new name and type.
    """
    return source_files.detect_schema_drift(read_file_listing(spark, data_dir))


def file_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files whose hour, zone, duration, distance or fare distribution drifts from the previous file's.

    One row per file and feature. This catches issues that row-level validation misses; see ``quality.drift``.
    """
    trips_df = read_clean_trips(spark, data_dir, needs=["trip_distance", "fare_amount"])
    return drift.distribution_shifts(trips_df)


def reissue_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, removed and added rows in each reissued yellow file, to help decide whether to reload it.

    Raw rows are compared on all columns, so a correction counts as one removed row and one added row.
    """
    return source_files.diff_reissues(
        read_source(spark, data_dir, "yellow"), read_reissues(spark, data_dir)
    )


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving trips per file, to help decide when a month can be considered complete.

    One row per file and delay in months, negative for early trips. ``resent_count`` counts the trips already
    present in an earlier file.
    """
    return source_files.count_late_arrivals(read_clean_trips(spark, data_dir, needs=()))


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate trips that deduplication misses because their timestamps differ slightly.

    Trips with the same cab type and route are linked if their pickup times and their dropoff times are both within
    15 seconds. One row per connected component.
    """
    return near_duplicates.find_near_duplicate_groups(
        read_clean_trips(spark, data_dir, needs=["dropoff_zone_id"])
    )
