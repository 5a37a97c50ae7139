"""Directory and marker file utilities for any file system Spark supports: HDFS, object storage or local disk."""

from __future__ import annotations

import re
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# A row group is read by a single task, and trips compress so well that a default-sized group holds millions of rows.
ROWS_PER_GROUP = 500_000
PARQUET_OPTIONS = {"parquet.block.row.count.limit": str(ROWS_PER_GROUP)}

# Covers six years of monthly partitions for one cab type. Beyond this limit, a task sorts its remaining rows.
OPEN_FILES_PER_TASK = 80

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_FOOTER_COUNT_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_GLOB_METACHARACTERS = re.compile(r"[*?{}\[\]\\]")


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers (one per partition) for the session, unless already configured.

    By default a task first sorts all of its rows by partition, which for trips takes about 30 times its input
    size. An open writer buffers only one encoded row group, whose size is capped by ``PARQUET_OPTIONS``.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, OPEN_FILES_PER_TASK)


def aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the config of ``spark`` that counts rows from Parquet footers instead of scanning.

    Aggregate pushdown requires the V2 Parquet reader. Enabling it in the caller's session would affect all other scans.
    """
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | _FOOTER_COUNT_SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def listing_fingerprint(df: DataFrame) -> str:
    """Return a hash that changes when an input file of ``df`` is added, removed or rewritten. Reads metadata only."""
    return (
        _aggregate_file_metadata(
            df, "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        )
        or "0"
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, or 0 if it has none. Reads metadata only."""
    return _aggregate_file_metadata(df, "sum(length)") or 0


def _aggregate_file_metadata(df: DataFrame, agg_expr: str) -> str | int | None:
    paths = [
        _GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()
    ]
    if not paths:
        return None
    return (
        df.sparkSession.read.format("binaryFile")
        .load(paths)
        .selectExpr(agg_expr)
        .first()[0]
    )


class StoragePath:
    """A path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        )

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def touch(self) -> None:
        """Create an empty file and its parent directory if they don't exist."""
        self.file_system.createNewFile(self.hadoop_path)

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
