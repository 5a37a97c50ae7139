"""Readers for the source tables: one Parquet table per cab type, containing all of its monthly files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.layouts import CAB_TYPES, FILE_MONTH_COLUMNS, SOURCE_COLUMNS, to_ddl
from curbflow.sources.files import StoragePath


def table_schema(cab_type: str) -> str:
    """Return the declared schema of a cab type's table as a DDL string."""
    return to_ddl(SOURCE_COLUMNS[cab_type] | FILE_MONTH_COLUMNS)


def has_source_tables(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` contains a trip table for any cab type."""
    return any(
        StoragePath(spark, f"{data_dir}/{cab_type}_trips.parquet").exists()
        for cab_type in CAB_TYPES
    )


def read_source(
    spark: SparkSession, data_dir: str, cab_type: str, table: str = "trips"
) -> DataFrame:
    """Read the raw ``<cab_type>_<table>.parquet`` table and add a ``cab_type`` column."""
    df = spark.read.schema(table_schema(cab_type)).parquet(
        f"{data_dir}/{cab_type}_{table}.parquet"
    )
    return df.withColumn("cab_type", F.lit(cab_type))


def read_sources(
    spark: SparkSession, data_dir: str, cab_types: Sequence[str] = CAB_TYPES
) -> list[DataFrame]:
    """Read the trip tables of the given cab types."""
    return [read_source(spark, data_dir, cab_type) for cab_type in cab_types]


def read_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reissued yellow files; each replaces its entire file month."""
    return read_source(spark, data_dir, "yellow", "reissues")


def read_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source directory listing: file names and their Parquet footer schemas."""
    return spark.read.parquet(f"{data_dir}/trip_files.parquet")
