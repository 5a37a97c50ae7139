"""Entry points that run the streaming jobs that accept out-of-order rows on a directory of source tables.

Each processes the available data and returns its output table. A rerun with the same ``destination`` reads
only the data added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from curbflow.layouts import FOR_HIRE, TRIP_COLUMNS
from curbflow.sources.warehouse import Warehouse
from curbflow.sources.zones import read_zone_lookup
from curbflow.streaming import layers, monitors
from curbflow.streaming.feeds import run_available_now, read_table_streams
from curbflow.tables import CLEAN_TRIPS


def stream_silver_trips(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Clean and deduplicate incoming trips, and append the new ones to silver.

    Produces the same keys as a batch build. When duplicates conflict, the row from the earliest micro-batch is kept.
    """
    warehouse = Warehouse(spark, destination)
    run_available_now(layers.silver_job(read_table_streams(spark, data_dir), warehouse))
    return warehouse[CLEAN_TRIPS].read().select(*TRIP_COLUMNS)


def stream_borough_demand(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Count pickups per borough in one-hour windows that slide every 15 minutes.

    Trips are deduplicated across files and assigned to their event-time windows however late they arrive.
    """
    warehouse = Warehouse(spark, destination)
    run_available_now(
        monitors.borough_demand_job(
            read_table_streams(spark, data_dir),
            warehouse,
            read_zone_lookup(spark, data_dir),
        )
    )
    return warehouse[monitors.BOROUGH_DEMAND].read().drop("last_load")


def stream_base_activity(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Sessionize each base's dispatch activity, so that outages show up as gaps.

    One row per session: a sequence of valid pickups with no gap over six hours. A late row can merge two sessions.
    """
    warehouse = Warehouse(spark, destination)
    run_available_now(
        monitors.base_activity_job(
            read_table_streams(spark, data_dir, FOR_HIRE), warehouse
        )
    )
    return warehouse[monitors.BASE_SESSIONS].read()


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Count invalid rows per meter vendor and base, to trace data quality issues to their source.

    One row per sender and file, with ``alert`` set once it has at least ten rows and more than 20% are rejected.
    """
    warehouse = Warehouse(spark, destination)
    run_available_now(
        monitors.reject_monitor_job(read_table_streams(spark, data_dir), warehouse)
    )
    return warehouse[monitors.SENDER_REJECTS].read()
