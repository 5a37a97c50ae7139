"""Readers for a landing directory of monthly files whose column names and types vary from file to file."""

import logging
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.concurrency import run_concurrently
from curbflow.layouts import CAB_TYPES
from curbflow.months import FileMonth
from curbflow.operators.frames import create_local_df
from curbflow.sources.files import StoragePath

log = logging.getLogger(__name__)

# Capture groups: cab type, year, month. FILE_NAME_PATTERN is anchored for use in Spark's regex functions.
FILE_NAME = re.compile(
    rf"({'|'.join(CAB_TYPES)})_tripdata_([0-9]{{4}})-(0[1-9]|1[0-2])\.parquet"
)
FILE_NAME_PATTERN = rf"\A{FILE_NAME.pattern}\z"

# Spark error conditions that indicate invalid file content rather than a cluster failure.
UNREADABLE_CONDITIONS = (
    "CANNOT_READ_FILE_FOOTER",
    "CANNOT_MERGE_SCHEMAS",
    "COLUMN_ALREADY_EXISTS",
    "PARQUET_TYPE_",
    "UNABLE_TO_INFER_SCHEMA",
)
FAILED_READ = "FAILED_READ_FILE"


class MonthlyFile(NamedTuple):
    """An expected file, or directory of Parquet part files. ``schema`` is set only if it is readable."""

    cab_type: str
    month: FileMonth
    path: str
    present: bool
    schema: StructType | None = None

    @property
    def status(self) -> str:
        if not self.present:
            return "missing"
        return "unreadable" if self.schema is None else "loaded"


def file_name(cab_type: str, month: FileMonth | str) -> str:
    """Return the published file name for a cab type and month."""
    return f"{cab_type}_tripdata_{month}.parquet"


def find_files(
    spark: SparkSession,
    landing_dir: str,
    months: Iterable[FileMonth],
    cab_types: Sequence[str] = CAB_TYPES,
) -> list[MonthlyFile]:
    """List the expected files and read the footers of those that exist. Other files are ignored."""
    return inspect_files(
        spark,
        landing_dir,
        [(cab_type, month) for month in months for cab_type in cab_types],
    )


def list_landed_files(
    spark: SparkSession, landing_dir: str
) -> list[tuple[str, FileMonth]]:
    """Return the cab type and month of every monthly file in the landing directory."""
    matches = filter(
        None, map(FILE_NAME.fullmatch, StoragePath(spark, landing_dir).names())
    )
    return [(match[1], FileMonth(int(match[2]), int(match[3]))) for match in matches]


def inspect_files(
    spark: SparkSession, landing_dir: str, keys: Iterable[tuple[str, FileMonth]]
) -> list[MonthlyFile]:
    """Read the file footer for each (cab type, month) key, logging a warning for missing or unreadable files."""
    landing_path = StoragePath(spark, landing_dir)
    landed_keys = set(list_landed_files(spark, landing_dir))

    def inspect_file(key: tuple[str, FileMonth]) -> MonthlyFile:
        path = str(landing_path / file_name(*key))
        present = key in landed_keys
        monthly_file = MonthlyFile(
            *key, path, present, _read_footer_schema(spark, path) if present else None
        )
        if monthly_file.schema is None:
            log.warning("Skipping %s: %s", path, monthly_file.status)
        return monthly_file

    return run_concurrently(spark, inspect_file, keys)


def file_listing(spark: SparkSession, files: Iterable[MonthlyFile]) -> DataFrame:
    """Return one row per existing file, with its column names and types in ``footer`` (null if unreadable)."""

    def describe_columns(schema: StructType | None) -> list[tuple[str, str]] | None:
        return (
            None
            if schema is None
            else [(field.name, field.dataType.simpleString()) for field in schema]
        )

    rows = [
        (file_name(file.cab_type, file.month), describe_columns(file.schema))
        for file in files
        if file.present
    ]
    return create_local_df(
        spark,
        rows,
        "file_name string, footer array<struct<col_name: string, col_type: string>>",
    )


def read_files(spark: SparkSession, files: Iterable[MonthlyFile]) -> list[DataFrame]:
    """Read each readable file with its own schema, adding cab type and file month columns.

    Files with the same cab type and schema share a scan, so the plan grows with the number of schemas, not files.
    """
    by_schema: dict[tuple[str, StructType], list[str]] = {}
    for file in files:
        if file.schema is not None:
            by_schema.setdefault((file.cab_type, file.schema), []).append(file.path)
    return [
        with_file_metadata(_scan(spark, schema, paths), cab_type)
        for (cab_type, schema), paths in by_schema.items()
    ]


def mark_corrupt_files(
    spark: SparkSession, files: Iterable[MonthlyFile]
) -> list[MonthlyFile]:
    """Fully scan each file and mark those with a valid footer but corrupt pages as unreadable."""

    def validate_file(file: MonthlyFile) -> MonthlyFile:
        try:
            if file.schema is not None:
                _force_full_scan(_scan(spark, file.schema, [file.path]))
            return file
        except (PySparkException, Py4JJavaError) as error:
            if FAILED_READ not in str(error):
                raise
        # Rule out a storage failure: this raises if even the raw bytes can't be read.
        _force_full_scan(spark.read.text(file.path))
        log.warning("Skipping %s: unreadable", file.path)
        return file._replace(schema=None)

    return run_concurrently(spark, validate_file, files)


def with_file_metadata(df: DataFrame, cab_type: str) -> DataFrame:
    """Add the cab type, and the file year and month parsed from each row's source file path."""
    path_suffix_sql = "substring_index(_metadata.file_path, '_tripdata_', -1)"
    return df.withColumns(
        {
            "cab_type": F.lit(cab_type),
            "file_year": F.expr(f"CAST(substring({path_suffix_sql}, 1, 4) AS INT)"),
            "file_month": F.expr(f"CAST(substring({path_suffix_sql}, 6, 2) AS INT)"),
        }
    )


def _scan(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("parquet.page.verify-checksum.enabled", True)
        .parquet(*paths)
    )


def _force_full_scan(df: DataFrame) -> None:
    df.write.format("noop").mode("overwrite").save()


def _read_footer_schema(spark: SparkSession, path: str) -> StructType | None:
    try:
        return spark.read.option("mergeSchema", True).parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if any(condition in str(error) for condition in UNREADABLE_CONDITIONS):
            return None
        raise
