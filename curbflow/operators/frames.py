"""DataFrame helpers for unions, repartitioning, local relations and broadcast joins."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbflow.sources.files import input_bytes

MAX_BROADCAST_ROWS = 500_000

# Equivalent to a few hundred thousand trips in Parquet.
INPUT_BYTES_PER_TASK = 4 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the size of the input files.

    Spark sizes partitions by compressed shuffle bytes, which puts millions of narrow rows in each task.
    DataFrames with no input files fall back to that default.
    """
    if not (num_partitions := math.ceil(input_bytes(rows) / INPUT_BYTES_PER_TASK)):
        return rows.repartition(*key)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *key
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Convert a small list of rows to a local relation, which has a known size and needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit, avoiding a shuffle. Assumes fixed-width rows."""
    return rows.hint("broadcast") if row_count <= MAX_BROADCAST_ROWS else rows
