"""Streaming trip sources and helpers for running the jobs that consume them.

A feed is a stream of source rows, read with an explicit schema. A job takes feeds and a warehouse and
returns a ``DataStreamWriter`` that checkpoints to that warehouse. Pass it to :func:`run_available_now` to
process the available data, or set a trigger and start it to keep it running.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbflow.layouts import CAB_TYPES, SOURCE_COLUMNS, SOURCE_FILE_KEY, to_ddl
from curbflow.months import FileMonth
from curbflow.operators.frames import create_local_df, union_all
from curbflow.plans.cleaning import type_trips
from curbflow.sources.landing import file_name, with_file_metadata
from curbflow.sources.trip_tables import table_schema
from curbflow.sources.warehouse import Warehouse
from curbflow.tables import RAW_TRIPS

# Glob matching the year and month in a file name.
MONTH_GLOB = "[0-9][0-9][0-9][0-9]-{0[1-9],1[0-2]}"

# Process a backlog of part files in micro-batches of about this size, so a failure loses at most one batch of work.
BYTES_PER_BATCH = 256 * 2**30


class SplitFile(RuntimeError):
    """Raised when parts of one monthly file arrive in different micro-batches."""


def read_monthly_file_streams(
    spark: SparkSession, landing_dir: str, cab_types: Sequence[str] = CAB_TYPES
) -> list[DataFrame]:
    """Stream monthly files that match the declared schemas. For schema drift, see :func:`read_bronze_streams`.

    A month may be one Parquet file, or a directory of part files that is renamed into place when complete.
    """

    def read_stream(cab_type: str) -> DataFrame:
        reader = spark.readStream.schema(to_ddl(SOURCE_COLUMNS[cab_type]))
        return with_file_metadata(
            reader.parquet(f"{landing_dir}/{file_name(cab_type, MONTH_GLOB)}"), cab_type
        )

    return [read_stream(cab_type) for cab_type in cab_types]


def read_table_streams(
    spark: SparkSession,
    data_dir: str,
    cab_types: Sequence[str] = CAB_TYPES,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> list[DataFrame]:
    """Stream the trip tables as part files are added. The path is a glob so that it also matches a single file."""
    return [
        spark.readStream.schema(table_schema(cab_type))
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{data_dir}/{{{cab_type}_trips.parquet}}")
        .withColumn("cab_type", F.lit(cab_type))
        for cab_type in cab_types
    ]


def read_bronze_streams(
    warehouse: Warehouse, cab_types: Sequence[str] = CAB_TYPES
) -> list[DataFrame]:
    """Stream the bronze table as ``plans.bronze.ingest_new_files`` adds complete monthly files to it.

    Bronze stores source values as strings, so this feed is unaffected by schema drift or unreadable files.
    """
    bronze_df = warehouse.spark.readStream.schema(to_ddl(RAW_TRIPS.columns)).parquet(
        str(warehouse[RAW_TRIPS].path)
    )
    return [bronze_df.filter(F.col("cab_type").isin(*cab_types))]


def typed_stream(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union the feeds into one stream of typed trips."""
    return union_all(map(type_trips, feeds))


def stream_writer(
    stream: DataFrame, warehouse: Warehouse, job_name: str
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to the warehouse, alongside its output tables."""
    return stream.writeStream.option(
        "checkpointLocation", str(warehouse.stream_progress / job_name)
    )


def foreach_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_handler: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch and its ID to ``batch_handler``, which must be idempotent.

    A stateful stream's session disables adaptive query execution, which is needed for evenly sized files and
    skewed joins. A union with an empty DataFrame moves the batch into the warehouse's session.
    """
    empty_df = create_local_df(warehouse.spark, [], to_ddl(dict(stream.dtypes)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(empty_df.union(batch_df), batch_id)

    return stream_writer(stream, warehouse, job_name).foreachBatch(process_batch)


def require_whole_files(
    df: DataFrame, warehouse: Warehouse, job_name: str, batch_id: int
) -> None:
    """Record the monthly source files in ``df``, raising ``SplitFile`` if one also appeared in another batch.

    A job that deduplicates only within a batch would double-count duplicates split across batches.
    """
    markers_dir = warehouse.stream_progress / f"{job_name}_files"
    batch_id_by_file = dict(name.split("@") for name in markers_dir.names())
    file_keys = df.select(*SOURCE_FILE_KEY).distinct().collect()
    files = [file_name(cab_type, FileMonth(*month)) for cab_type, *month in file_keys]
    if split_files := sorted(
        file
        for file in files
        if batch_id_by_file.get(file, str(batch_id)) != str(batch_id)
    ):
        raise SplitFile(
            f"{job_name} needs each monthly file whole, but more has arrived of {', '.join(split_files)}."
        )
    for file in files:
        (markers_dir / f"{file}@{batch_id}").touch()


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
