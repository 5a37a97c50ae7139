"""Readers for each layer, given a directory that holds either the source tables or a warehouse.

Tables stored in a warehouse are read directly. Prefer this for reports on large data, since cleaning then runs
only once, during the refresh. A layer that isn't stored is computed from its upstream layer, for just the
requested cab types and columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.parsing import as_whole_number
from curbflow.layouts import CAB_TYPES, METERED, TRIP_COLUMNS, ZONE_HOUR_KEY
from curbflow.operators.frames import union_all
from curbflow.periods import Period
from curbflow.plans.bronze import bronze_rows
from curbflow.plans.cleaning import TIE_BREAK_COLUMNS, clean_trips, type_trips
from curbflow.plans.gold import Rollup, zone_hour_counts
from curbflow.sources.trip_tables import has_source_tables, read_sources
from curbflow.sources.warehouse import TableSpec, Warehouse
from curbflow.tables import CLEAN_TRIPS, RAW_TRIPS, ZONE_DEMAND


def read_stored_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, period: Period | None = None
) -> DataFrame | None:
    """Read a stored table. Return None if it is missing or the directory has source tables, which may be newer.

    For a table partitioned by year, ``period`` prunes the read to the years it overlaps.
    """
    if has_source_tables(spark, data_dir):
        return None
    table = Warehouse(spark, data_dir)[spec]
    year_partitions = period and [
        (year,) for year in range(period.first.year, period.last.year + 1)
    ]
    return table.read(year_partitions) if table.exists() else None


def read_published(
    spark: SparkSession, data_dir: str, cab_types: Sequence[str] = CAB_TYPES
) -> list[DataFrame]:
    """Read all source rows with their original column names, as one DataFrame per schema."""
    raw_trips = read_stored_table(spark, data_dir, RAW_TRIPS)
    return (
        read_sources(spark, data_dir, cab_types)
        if raw_trips is None
        else [_filter_cab_types(raw_trips, cab_types)]
    )


def read_raw_trips(
    spark: SparkSession, data_dir: str, cab_types: Sequence[str] = CAB_TYPES
) -> DataFrame:
    """Read the source tables into the bronze schema. Never reads bronze itself, since these rows overwrite it."""
    return bronze_rows(read_sources(spark, data_dir, cab_types))


def read_typed_trips(
    spark: SparkSession, data_dir: str, cab_types: Sequence[str] = CAB_TYPES
) -> DataFrame:
    """Read all source rows with standardized column names and types."""
    return union_all(map(type_trips, read_published(spark, data_dir, cab_types)))


def read_clean_trips(
    spark: SparkSession,
    data_dir: str,
    cab_types: Sequence[str] = CAB_TYPES,
    needs: Sequence[str] = TIE_BREAK_COLUMNS,
) -> DataFrame:
    """Read clean trips with their key, duration and at least the columns in ``needs``."""
    trips = read_stored_table(spark, data_dir, CLEAN_TRIPS)
    if trips is None:
        return clean_trips(read_typed_trips(spark, data_dir, cab_types), needs)
    return _filter_cab_types(trips, cab_types).select(*TRIP_COLUMNS)


def read_coded_trips(spark: SparkSession, data_dir: str, code_column: str) -> DataFrame:
    """Read clean metered trips plus a source column that silver omits, parsed as an integer."""

    def parse_trips(df: DataFrame) -> DataFrame:
        return type_trips(
            df.withColumn(
                code_column,
                F.expr(as_whole_number(code_column, dict(df.dtypes)[code_column])),
            ),
            carry=[code_column],
        )

    return clean_trips(
        union_all(map(parse_trips, read_published(spark, data_dir, METERED)))
    )


def read_gold(
    spark: SparkSession,
    data_dir: str,
    rollup: Rollup,
    trips: DataFrame | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Read a gold table if it is stored. Otherwise compute it, using only ``trips`` if given."""
    stored_df = read_stored_table(spark, data_dir, rollup.table, period)
    if stored_df is not None:
        return stored_df
    return rollup(
        read_clean_trips(spark, data_dir, rollup.cab_types, rollup.needs)
        if trips is None
        else trips
    )


def read_hourly_demand(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read clean metered trip counts per pickup zone, date and hour, covering at least ``period``."""
    demand = read_stored_table(spark, data_dir, ZONE_DEMAND, period)
    if demand is None:
        return zone_hour_counts(read_clean_trips(spark, data_dir, METERED, needs=()))
    return demand.select(*ZONE_HOUR_KEY, "trip_count")


def _filter_cab_types(df: DataFrame, cab_types: Sequence[str]) -> DataFrame:
    return df.filter(F.col("cab_type").isin(*cab_types))
