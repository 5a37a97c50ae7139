"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbflow.llm.corpus import get_shuffle_partitions

ROWS_PER_BATCH = 4096
BYTES_PER_BATCH = 8 << 20
_ROWS_PER_SLICE = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Item = TypeVar("Item")


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 12 MB, unless a limit is already configured.

    Text processing uses about ten times the input size in memory, and Spark's default limit is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "12m")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. ``func`` yields the columns of each output batch."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but for processing large records, such as documents or blocks, one at a time.

    ``func`` consumes and yields tuples, which are transferred to and from Spark in size-limited Arrow batches.
    """
    return map_batches(
        df, lambda batches: to_column_batches(func(iter_records(batches))), schema
    )


def group_round_robin(
    df: DataFrame, num_ids: int, id_col: str, *extra_cols: str
) -> GroupedData:
    """Partition round-robin by ``id_col``, an int below ``num_ids``, then group by it and any ``extra_cols``.

    The groups are few and compute-heavy for their size. With hash partitioning, several would collide or be
    coalesced into one task.
    """
    num_partitions = max(1, min(num_ids, 4 * get_shuffle_partitions(df.sparkSession)))
    return df.repartitionById(num_partitions, id_col).groupBy(id_col, *extra_cols)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply ``func``, which returns the output columns, to each group. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.table(list(func(group)), schema=arrow_schema)
        _release_memory()
        return result

    return groups.applyInArrow(process_group, schema)


def chunk_by_weight(
    items: Iterable[Item], max_weight: int, weight_fn: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Yield consecutive chunks with a total weight of at most ``max_weight``. An oversized item gets its own chunk."""
    chunk, total = [], 0
    for item in items:
        weight = weight_fn(item)
        if chunk and total + weight > max_weight:
            yield chunk
            chunk, total = [], 0
        chunk.append(item)
        total += weight
    if chunk:
        yield chunk


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as Python tuples, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_SLICE).columns
                )
            )


def to_column_batches(records: Iterable[tuple]) -> Iterator[list[list]]:
    """Convert ``records`` to columnar batches, limited by both row count and byte size."""

    def estimate_size(record: tuple) -> int:
        size = sum(
            len(value)
            for value in record
            if isinstance(value, (bytes, str, list, np.ndarray))
        )
        return max(size, BYTES_PER_BATCH // ROWS_PER_BATCH)

    return (
        list(map(list, zip(*chunk)))
        for chunk in chunk_by_weight(records, BYTES_PER_BATCH, estimate_size)
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks, and each pool would retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
