"""File-level checks on the monthly source files: coverage gaps, schema drift, reissues and late-arriving trips."""

import calendar
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import file_month_index, month_index
from curbflow.layouts import CAB_TYPES, FILE_MONTH_KEY, SOURCE_FILE_KEY, TRIP_KEY
from curbflow.months import in_months, file_months, rows_per_month
from curbflow.operators.frames import create_local_df
from curbflow.operators.ranking import group_total
from curbflow.plans.cleaning import pickup_first_sort_key
from curbflow.sources.landing import FILE_NAME_PATTERN, file_name


def file_coverage(
    typed_df: DataFrame, listing_df: DataFrame, years: Iterable[int]
) -> DataFrame:
    """Return the status, row count and number of days without a pickup for each file expected in ``years``."""
    expected_df = create_local_df(
        typed_df.sparkSession,
        [
            (
                cab_type,
                *month,
                file_name(cab_type, month),
                calendar.monthrange(*month)[1],
            )
            for cab_type in CAB_TYPES
            for month in file_months(years)
        ],
        "cab_type string, file_year int, file_month int, file_name string, month_days int",
    )
    day_bit = F.when(
        month_index("day") == file_month_index(),
        F.expr("shiftleft(1L, dayofmonth(day))"),
    )
    file_stats_df = (
        typed_df.select(*SOURCE_FILE_KEY, F.to_date("pickup_at").alias("day"))
        .groupBy(*SOURCE_FILE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.bit_count(F.bit_or(day_bit)).alias("days_seen"),
        )
    )
    status_df = listing_df.selectExpr(
        "file_name", "IF(footer IS NULL, 'unreadable', 'ok') AS status"
    )
    return (
        expected_df.join(status_df, "file_name", "left")
        .join(file_stats_df, list(SOURCE_FILE_KEY), "left")
        .selectExpr(
            *SOURCE_FILE_KEY,
            "file_name",
            "coalesce(status, 'missing') AS status",
            "coalesce(row_count, 0) AS row_count",
            "month_days - coalesce(days_seen, 0) AS empty_days",
        )
    )


def detect_schema_drift(listing_df: DataFrame) -> DataFrame:
    """Return columns added, dropped, or changed in type or spelling since the cab type's previous readable file."""
    cab_type, year, month = (
        F.regexp_extract("file_name", FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    files_df = listing_df.filter(
        F.col("footer").isNotNull() & F.col("file_name").rlike(FILE_NAME_PATTERN)
    ).select(
        cab_type.alias("cab_type"),
        year.try_cast("int").alias("file_year"),
        month.try_cast("int").alias("file_month"),
        "footer",
    )
    previous_footer = F.lag("footer").over(
        Window.partitionBy("cab_type").orderBy(*FILE_MONTH_KEY)
    )
    column_key = "replace(lower(entry.col_name), ' ', '_')"
    change_type_sql = """
        CASE WHEN old IS NULL THEN 'added'
             WHEN new IS NULL THEN 'dropped'
             WHEN old.col_type IS DISTINCT FROM new.col_type THEN 'retyped'
             WHEN old.col_name <> new.col_name THEN 'respelled'
        END"""
    return (
        files_df.withColumn("earlier", previous_footer)
        .selectExpr(
            "*",
            f"explode(array_distinct(transform(earlier || footer, entry -> {column_key}))) column_name",
        )
        .filter("column_name IS NOT NULL")
        .selectExpr(
            "*",
            f"get(filter(earlier, entry -> {column_key} = column_name), 0) AS old",
            f"get(filter(footer, entry -> {column_key} = column_name), 0) AS new",
        )
        .selectExpr(
            *SOURCE_FILE_KEY,
            "column_name",
            f"{change_type_sql} AS change_type",
            "old.col_name AS old_name",
            "old.col_type AS old_type",
            "new.col_name AS new_name",
            "new.col_type AS new_type",
        )
        .filter("change_type IS NOT NULL")
    )


def diff_reissues(original_df: DataFrame, reissues_df: DataFrame) -> DataFrame:
    """Count unchanged, removed and added raw rows per reissued file month, including duplicates."""
    old_df = original_df.filter(in_months(rows_per_month(reissues_df))).withColumn(
        "is_new", F.lit(False)
    )
    row_counts_df = (
        old_df.unionByName(reissues_df.withColumn("is_new", F.lit(True)))
        .groupBy(*reissues_df.columns)
        .agg(F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new"))
    )
    return (
        row_counts_df.groupBy(*FILE_MONTH_KEY)
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            F.sum(F.least("old", "new")).alias("unchanged_rows"),
        )
        .selectExpr(
            "*",
            "old_rows - unchanged_rows AS removed_rows",
            "new_rows - unchanged_rows AS added_rows",
        )
    )


def count_late_arrivals(trips_df: DataFrame) -> DataFrame:
    """Count clean trips, and those already present in an earlier file, per file and delay in months."""
    row_number = F.row_number().over(
        Window.partitionBy(*pickup_first_sort_key(TRIP_KEY)).orderBy(*FILE_MONTH_KEY)
    )
    return (
        trips_df.withColumns(
            {
                "months_late": file_month_index() - month_index("pickup_at"),
                "copy": row_number,
            }
        )
        .groupBy(*SOURCE_FILE_KEY, "months_late")
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("count_if(copy > 1) AS resent_count"),
        )
        .withColumn(
            "file_share",
            F.col("trip_count") / group_total("trip_count", *SOURCE_FILE_KEY),
        )
    )
