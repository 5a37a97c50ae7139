"""Partitioned Parquet tables under a single root path, with one directory per layer.

All updates use Spark's dynamic partition overwrite, which stages its output and commits partitions only
after every task has succeeded. A job can therefore read the partitions it replaces, and a failed job leaves
them unchanged. The commit is not atomic across partitions, and each partition supports one writer at a time.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.parsing import quoted
from curbflow.layouts import to_ddl
from curbflow.months import month_batches
from curbflow.operators import frames
from curbflow.operators.frames import broadcast_if_small, create_local_df, union_all
from curbflow.operators.merge import accumulated, enforced_key, upserted
from curbflow.scratch import create_scratch_folder, temporary_copy
from curbflow.sources.files import (
    PARQUET_OPTIONS,
    StoragePath,
    aggregate_pushdown_session,
    enable_concurrent_writers,
)

log = logging.getLogger(__name__)

Partition = tuple[int | str, ...]

# Metadata log of Spark's streaming file sink. Readers of such a table ignore files that aren't listed in it.
STREAM_LOG = "_spark_metadata"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and partitioning.

    ``derived`` maps hidden int partition columns to the SQL expressions that compute them from the key.
    An ``extensible`` table allows schema evolution by keeping undeclared columns. ``rebalance`` shuffles
    rows before writing to produce few, evenly sized files; disable it when the input is already ordered.
    """

    layer: str
    name: str
    columns: dict[str, str]
    partition_by: tuple[str, ...]
    key: tuple[str, ...] = ()
    derived: dict[str, str] = field(default_factory=dict)
    extensible: bool = False
    rebalance: bool = True

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"


class TableStats(NamedTuple):
    """A table's location and counts after a load. Each row counts as one trip unless it has a ``trip_count``."""

    table: str
    destination: str
    row_count: int
    trip_count: int


class Table:
    """A single table in a :class:`Warehouse`."""

    def __init__(self, path: StoragePath, spec: TableSpec) -> None:
        self.spark = path.spark
        self.path = path
        self.spec = spec

    def exists(self) -> bool:
        return self.path.exists()

    def has(self, partition: Partition) -> bool:
        """Return whether this partition, or partition prefix, exists and is non-empty."""
        return any(
            not name.startswith((".", "_")) for name in self._folder(partition).names()
        )

    def partitions(self) -> list[Partition]:
        """Discover the non-empty partitions by listing directories."""
        partitions: list[Partition] = [()]
        for column in self.spec.partition_by:
            prefix = f"{column}="
            partitions = [
                (
                    *parent,
                    (
                        int(value)
                        if (value := name.removeprefix(prefix)).isdigit()
                        else value
                    ),
                )
                for parent in partitions
                for name in self._folder(parent).names()
                if name.startswith(prefix)
            ]
        return list(filter(self.has, partitions))

    def create_if_absent(self) -> None:
        """Create the layer and table directories. Until written, the table reads as empty with its declared schema."""
        self.path.make_folder()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table's current contents. If ``partitions`` is given, list and read only those partitions."""
        return self.scan(partitions).drop(*self.spec.derived)

    def scan(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the derived partition columns.

        For an extensible table, the schemas of all scanned files are merged.
        """
        col_types = self.spec.columns | dict.fromkeys(self.spec.derived, "int")
        paths = (
            [self.path]
            if partitions is None
            else [self._folder(part) for part in partitions if self.has(part)]
        )
        if not paths:
            return create_local_df(self.spark, [], to_ddl(col_types))

        df = (
            self.spark.read.option("basePath", str(self.path))
            .schema(to_ddl(col_types))
            .parquet(*map(str, paths))
        )
        if self.spec.extensible and df.inputFiles():
            df = self.spark.read.options(
                basePath=str(self.path), mergeSchema=True
            ).parquet(*map(str, paths))
        return df.selectExpr(*map(quoted, dict.fromkeys([*col_types, *df.columns])))

    def declared(self) -> "Table":
        """Return the table with only its declared columns, which avoids reading every footer to merge schemas."""
        return Table(self.path, replace(self.spec, extensible=False))

    def read_to_count(self) -> DataFrame:
        """Read with aggregate pushdown, so total and per-partition row counts use only the Parquet footers."""
        return (
            Table(
                StoragePath(aggregate_pushdown_session(self.spark), str(self.path)),
                self.spec,
            )
            .declared()
            .scan()
        )

    def report(self, row_count: int | None = None) -> TableStats:
        """Compute and log the table's statistics. A trip-level table isn't read if ``row_count`` is provided."""
        if "trip_count" in self.spec.columns:
            counts = (
                self.declared()
                .read()
                .selectExpr("count(*)", "coalesce(sum(trip_count), 0)")
                .first()
            )
        else:
            if row_count is None:
                # The pushed-down count sums the footer row counts, so it is null when there are none.
                row_count = self.read_to_count().selectExpr("count(*)").first()[0] or 0
            counts = row_count, row_count
        stats = TableStats(self.spec.full_name, str(self.path), *counts)
        log.info("%s at %s holds %d rows for %d trips", *stats)
        return stats

    def conformed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's schema and add the derived partition columns."""
        spec, input_columns = self.spec, df.columns
        cast_exprs = [
            f"CAST({'NULL' if spec.extensible and name not in input_columns else name} AS {data_type}) AS {name}"
            for name, data_type in spec.columns.items()
        ]
        extra_columns = [
            quoted(name)
            for name in input_columns
            if spec.extensible and name not in spec.columns
        ]
        return df.selectExpr(
            *cast_exprs,
            *extra_columns,
            *(f"{sql} AS {name}" for name, sql in spec.derived.items()),
        )

    def partitions_of(self, df: DataFrame) -> dict[Partition, int]:
        """Return the row count of ``df`` per target partition."""
        counts = df.groupBy(*self._partition_values()).count().collect()
        return {tuple(partition): count for *partition, count in counts}

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Existing data is untouched until ``df`` has been fully written."""
        self.replace_partitions(df, also_clear=self.partitions())

    def replace_partitions(
        self, df: DataFrame, also_clear: Iterable[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate those in ``also_clear`` that receive no rows."""
        files_before = [
            (path, path.names())
            for path in map(self._folder, filter(self.has, also_clear))
        ]
        df = self.conformed(df)
        self._writer(df).mode("overwrite").save()
        for path, files in files_before:
            if files == path.names():
                # A partitioned write of an empty DataFrame creates no data files.
                empty_writer = df.limit(0).write.partitionBy(*self.spec.partition_by)
                empty_writer.option("partitionOverwriteMode", "static").mode(
                    "overwrite"
                ).parquet(str(path))

    def upsert(self, df: DataFrame) -> None:
        """Update rows with matching keys and insert the rest, without deleting any.

        Only the affected partitions are read and rewritten. The entire batch is rejected if it contains a
        duplicate or null key.
        """
        self._merge(df, upserted)

    def accumulate(self, sums_df: DataFrame, load_id: int) -> None:
        """Add one load's sums to the stored sums. Load IDs must be increasing; replaying a load is a no-op."""
        self._merge(sums_df.withColumn("last_load", F.lit(load_id)), accumulated)

    @contextmanager
    def unseen(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows of ``df`` whose keys aren't in the table yet, scanning only their target partitions.

        The join strategy is chosen per partition. Where the batch has few rows, such as late arrivals for an old
        month, their keys are broadcast, so the existing keys are scanned without a shuffle regardless of batch size.
        """
        if not self._has_partitions():
            yield df
            return
        with temporary_copy(df) as batch_df:
            join_keys = list(self.spec.key)
            counts = self.partitions_of(batch_df)
            overlap = {
                partition: count
                for partition, count in counts.items()
                if self.has(partition)
            }
            new_dfs = [
                batch_df.filter(self._belongs_to(counts.keys() - overlap.keys()))
            ]
            for partitions in month_batches(overlap, frames.MAX_BROADCAST_ROWS):
                chunk_df, row_count = batch_df.filter(
                    self._belongs_to(partitions)
                ), sum(map(overlap.get, partitions))
                keys_df = broadcast_if_small(chunk_df.select(*join_keys), row_count)
                matched_df = (
                    self.read(partitions)
                    .select(*join_keys)
                    .join(keys_df, join_keys, "left_semi")
                )
                new_dfs.append(
                    chunk_df.join(
                        broadcast_if_small(matched_df, row_count),
                        join_keys,
                        "left_anti",
                    )
                )
            yield union_all(new_dfs)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files without rewriting existing ones."""
        self._writer(self.conformed(df)).mode("append").save()

    def _merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
    ) -> None:
        self.create_if_absent()
        with enforced_key(self.conformed(df), self.spec.key) as validated_df:
            if not self._has_partitions():
                self._writer(validated_df).mode("overwrite").save()
                return
            with temporary_copy(validated_df) as source:
                target = self.scan(self.partitions_of(source))
                self._writer(
                    merge_fn(target, source, (*self.spec.key, *self.spec.derived))
                ).mode("overwrite").save()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if (self.path / STREAM_LOG).exists():
            raise RuntimeError(
                f"{self.spec.full_name} at {self.path} is kept by a stream and takes no other writes."
            )
        if self.spec.rebalance:
            # Unlike repartitioning, the rebalance hint splits a skewed partition across multiple tasks.
            df = df.hint("rebalance", *self.spec.partition_by)
        enable_concurrent_writers(df.sparkSession)
        writer = df.write.format("parquet").partitionBy(*self.spec.partition_by)
        return writer.options(
            path=str(self.path), partitionOverwriteMode="dynamic", **PARQUET_OPTIONS
        )

    def _has_partitions(self) -> bool:
        return any(
            name.startswith(f"{self.spec.partition_by[0]}=")
            for name in self.path.names()
        )

    def _partition_values(self) -> list[Column]:
        return [
            F.expr(self.spec.derived.get(name, name)) for name in self.spec.partition_by
        ]

    def _belongs_to(self, partitions: Iterable[Partition]) -> Column:
        return F.concat_ws("/", *self._partition_values()).isin(
            ["/".join(map(str, part)) for part in partitions]
        )

    def _folder(self, partition: Partition) -> StoragePath:
        return self.path / "/".join(
            f"{name}={value}" for name, value in zip(self.spec.partition_by, partition)
        )


class Warehouse:
    """The tables under ``destination``, which defaults to a scratch directory deleted when the application exits."""

    def __init__(self, spark: SparkSession, destination: str | None = None) -> None:
        self.spark = spark
        self.root = StoragePath(spark, destination or create_scratch_folder(spark))
        self.refresh_journals = self.root / "_runs"
        self.stream_progress = self.root / "_streams"

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.root / spec.layer / spec.name, spec)

    def create_layers(self, layers: Iterable[str]) -> None:
        """Create any missing layer directories. ``sources.catalog`` registers them as Spark SQL namespaces."""
        for layer in set(layers):
            (self.root / layer).make_folder()
