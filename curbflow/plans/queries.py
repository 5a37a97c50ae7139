"""Entry points for the layer jobs, which run on a directory of source tables or upstream layers.

Jobs that write tables put them under ``destination``, or a scratch directory by default, and return
what they wrote. Jobs that load bronze require source tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.layouts import METERED, TRIP_COLUMNS, ZONE_HOUR_KEY
from curbflow.months import (
    ALL_MONTHS,
    in_months,
    file_months,
    rows_per_month,
    since,
    up_to,
)
from curbflow.operators.frames import create_local_df, union_all
from curbflow.plans.cleaning import clean_trips, type_trips
from curbflow.plans.gold import (
    Rollup,
    base_rank,
    fare_profile,
    rebuild_table,
    zone_demand,
)
from curbflow.plans.incremental import add_load
from curbflow.plans.inputs import (
    read_clean_trips,
    read_published,
    read_raw_trips,
    read_typed_trips,
)
from curbflow.scratch import temporary_copy
from curbflow.sources.trip_tables import read_reissues
from curbflow.sources.warehouse import TableStats, Warehouse
from curbflow.tables import BASE_RANK, CLEAN_TRIPS, FARE_PROFILE, RAW_TRIPS, ZONE_DEMAND

# Table display names used in reports.
REPORTED_NAMES = {
    ZONE_DEMAND.full_name: "gold_zone_demand",
    FARE_PROFILE.full_name: "gold_fare_profile",
    BASE_RANK.full_name: "gold_base_rank",
}


def table_sizes(spark: SparkSession, tables: Sequence[TableStats]) -> DataFrame:
    """Return the row count and underlying trip count of each table written by a refresh."""
    rows = [
        (REPORTED_NAMES[stats.table], stats.row_count, stats.trip_count)
        for stats in tables
    ]
    return create_local_df(
        spark, rows, "table_name string, row_count bigint, trip_count bigint"
    )


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source rows with standardized column names and types, before any filtering.

    This is the input to the cleaning rules. Unparseable values are null, as is the duration when either
    timestamp is missing.
    """
    return read_typed_trips(spark, data_dir)


def gold_zone_demand(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write hourly demand per pickup zone, the input to the demand reports and forecasts.

    One row per zone, date and hour with metered trips: trip count, mean fare and distance, and the mean tip as a
    fraction of the fare.
    """
    return _upsert_runs(spark, data_dir, destination, zone_demand, [F.lit(True)])


def gold_fare_profile(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the mean fare, tip and duration of metered trips by hour of the week.

    One row per cab type, weekday and hour. A ``surge_index`` of 1.2 means that fares in that slot are 20% above the
    cab type's mean.
    """
    return _upsert_runs(spark, data_dir, destination, fare_profile, [F.lit(True)])


def gold_base_rank(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the daily ranking of for-hire dispatching bases.

    One row per base code (not normalized) and date. For-hire records have no amounts, so revenue is
    0 and ``revenue_rank`` is based on trip count.
    """
    return _upsert_runs(spark, data_dir, destination, base_rank, [F.lit(True)])


def zone_demand_merge(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    first_until: tuple[int, int] = (2023, 6),
    second_from: tuple[int, int] = (2023, 5),
) -> DataFrame:
    """Upsert zone demand from two overlapping runs; the second overwrites matching hours and deletes nothing.

    The first run covers file months up to ``first_until`` and the second those from ``second_from``. Rows are replaced,
    not summed, so a few late-arriving trips can overwrite a full hour. :func:`zone_demand_incremental` avoids this.
    """
    return _upsert_runs(
        spark,
        data_dir,
        destination,
        zone_demand,
        [up_to(*first_until), since(*second_from)],
    )


def base_rank_upsert(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    first_until: tuple[int, int] = (2023, 6),
    second_from: tuple[int, int] = (2023, 5),
) -> DataFrame:
    """Upsert base ranks from two overlapping runs; a base missing from the second keeps its earlier rank.

    The runs split the file months as in :func:`zone_demand_merge`. Each ranks only its own input, so one date can
    have ranks from both runs.
    """
    return _upsert_runs(
        spark,
        data_dir,
        destination,
        base_rank,
        [up_to(*first_until), since(*second_from)],
    )


def fare_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    first_until: tuple[int, int] = (2023, 6),
    last_from: tuple[int, int] = (2023, 5),
) -> DataFrame:
    """Upsert the fare profile in three runs: earlier yellow files, all green files, then later yellow files.

    Each run computes the surge index from its own trips. A cab type missing from a run keeps its existing rows.
    """
    is_yellow = F.col("cab_type") == "yellow"
    runs = [is_yellow & up_to(*first_until), ~is_yellow, is_yellow & since(*last_from)]
    return _upsert_runs(spark, data_dir, destination, fare_profile, runs)


def zone_demand_incremental(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    load_ends: Sequence[tuple[int, int]] = ((2023, 6), (2023, 7)),
) -> DataFrame:
    """Load zone demand incrementally, adding late trips to existing hours, and return each row with its last load ID.

    ``load_ends`` gives the last file month of each load. A final load covers the remaining months.
    """
    warehouse = Warehouse(spark, destination)
    pending_trips = read_clean_trips(spark, data_dir, METERED, zone_demand.needs)
    for load_id, end_month in enumerate(load_ends, start=1):
        add_load(
            warehouse, zone_demand, pending_trips.filter(up_to(*end_month)), load_id
        )
        pending_trips = pending_trips.filter(~up_to(*end_month))
    sums_table = add_load(warehouse, zone_demand, pending_trips, len(load_ends) + 1)
    last_loads = (
        sums_table.read().groupBy(*ZONE_HOUR_KEY).agg(F.max("load").alias("last_load"))
    )
    return warehouse[ZONE_DEMAND].read().join(last_loads, list(ZONE_HOUR_KEY))


def zone_demand_rebuild_changes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write zone demand, rebuild it with the reissued files, and return the inserted, updated and deleted rows.

    Consumers can apply these changes to their own copy of the table. Each file is cleaned only once: the rebuild
    replaces the sums of the superseded files with those of their reissues.
    """
    table = Warehouse(spark, destination)[ZONE_DEMAND]
    reissues = read_reissues(spark, data_dir)
    is_superseded = (F.col("cab_type") == "yellow") & in_months(
        rows_per_month(reissues)
    )
    original_trips = read_clean_trips(
        spark, data_dir, METERED, zone_demand.needs
    ).withColumn("withdrawn", is_superseded)
    with temporary_copy(zone_demand.sums(original_trips, "withdrawn")) as old_sums:
        table.overwrite(zone_demand.finish(zone_demand.added_up(old_sums)))

        reissued_sums = zone_demand.sums(
            clean_trips(type_trips(reissues), zone_demand.needs)
        )
        new_sums = union_all([old_sums.filter("NOT withdrawn"), reissued_sums])
        changes = rebuild_table(
            table, zone_demand.finish(zone_demand.added_up(new_sums))
        )
    return changes.selectExpr(
        *ZONE_HOUR_KEY, "new.*", "change_type", "old.trip_count AS old_trip_count"
    )


def _upsert_runs(
    spark: SparkSession,
    data_dir: str,
    destination: str | None,
    rollup: Rollup,
    runs: Sequence[Column],
) -> DataFrame:
    """Upsert a gold table once per predicate in ``runs``, aggregating only the matching files each time."""
    table = Warehouse(spark, destination)[rollup.table]
    trips = read_clean_trips(spark, data_dir, rollup.cab_types, rollup.needs)
    for file_filter in runs:
        table.upsert(rollup(trips.filter(file_filter)))
    return table.read()
