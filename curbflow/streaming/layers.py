"""Streaming jobs that update the bronze, silver and gold layers. Late-arriving rows are never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from curbflow.plans.bronze import bronze_rows
from curbflow.plans.cleaning import filter_valid_trips, deduplicate_trips
from curbflow.plans.gold import Rollup
from curbflow.plans.incremental import add_sums
from curbflow.plans.silver import gathered_by_file, stamped
from curbflow.scratch import temporary_copy
from curbflow.sources.files import ROWS_PER_GROUP, enable_concurrent_writers
from curbflow.sources.warehouse import Warehouse
from curbflow.streaming.feeds import (
    foreach_batch_writer,
    require_whole_files,
    stream_writer,
    typed_stream,
)
from curbflow.tables import CLEAN_TRIPS, RAW_TRIPS


def bronze_job(feeds: Sequence[DataFrame], warehouse: Warehouse) -> DataStreamWriter:
    """Append incoming rows to bronze as strings. The file sink's metadata log provides exactly-once semantics."""
    table = warehouse[RAW_TRIPS]
    table.create_if_absent()
    bronze_df = table.conformed(bronze_rows(feeds))
    enable_concurrent_writers(bronze_df.sparkSession)
    # The file sink ignores Parquet options, so limit the row group size by capping records per file.
    writer = stream_writer(bronze_df, warehouse, RAW_TRIPS.name).option(
        "maxRecordsPerFile", ROWS_PER_GROUP
    )
    return (
        writer.format("parquet")
        .partitionBy(*RAW_TRIPS.partition_by)
        .option("path", str(table.path))
    )


def silver_job(feeds: Sequence[DataFrame], warehouse: Warehouse) -> DataStreamWriter:
    """Append valid trips to silver, keeping the first occurrence of each key per file month.

    Each batch is deduplicated against the table itself, reading only the partitions of its own source files.
    A state store would have to retain every key indefinitely, and would send all duplicates of a key to one task.
    """
    table = warehouse[CLEAN_TRIPS]
    table.create_if_absent()

    def append_new_trips(valid_df: DataFrame, _: int) -> None:
        with table.unseen(deduplicate_trips(valid_df)) as new_trips:
            table.append(stamped(gathered_by_file(new_trips)))

    return foreach_batch_writer(
        filter_valid_trips(typed_stream(feeds)),
        warehouse,
        CLEAN_TRIPS.name,
        append_new_trips,
    )


def gold_job(
    feeds: Sequence[DataFrame], warehouse: Warehouse, rollup: Rollup
) -> DataStreamWriter:
    """Idempotently aggregate batches of complete monthly files into a gold table. Late part files raise an error."""
    warehouse[rollup.table].create_if_absent()

    def aggregate_batch(valid_df: DataFrame, batch_id: int) -> None:
        with temporary_copy(
            rollup.sums_per_file(deduplicate_trips(valid_df))
        ) as file_sums:
            require_whole_files(file_sums, warehouse, rollup.table.name, batch_id)
            add_sums(warehouse, rollup, rollup.added_up(file_sums), batch_id)

    return foreach_batch_writer(
        filter_valid_trips(typed_stream(feeds), rollup.needs),
        warehouse,
        rollup.table.name,
        aggregate_batch,
    )
