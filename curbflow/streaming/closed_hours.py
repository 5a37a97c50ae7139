"""Publish final hourly demand per zone, for consumers that cannot handle updates.

An hour closes once the stream has seen pickups later than its end plus the allowed lateness. Spark's built-in
watermark is unsuitable: one meter set to next year would advance it past all real trips, and it drops late rows
silently. Here only trips with a plausible timestamp (picked up by the end of their source file's month) advance
the watermark. Future-dated trips are held in their own open hour like any other, and trips for an hour that is
already closed are written to a late-trips table.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbflow.functions.clock import (
    EPOCH_HOUR_EXPR,
    SECONDS_PER_HOUR,
    file_month_index,
    month_index,
    period_index,
)
from curbflow.layouts import TRIP_COLUMNS, ZONE_HOUR_KEY, to_ddl
from curbflow.operators.frames import create_local_df, union_all
from curbflow.plans.cleaning import filter_valid_trips, deduplicate_trips
from curbflow.plans.gold import filter_metered, zone_hour_counts
from curbflow.scratch import temporary_copy
from curbflow.sources.warehouse import TableSpec, Warehouse
from curbflow.streaming.feeds import (
    foreach_batch_writer,
    require_whole_files,
    typed_stream,
)
from curbflow.tables import ZONE_HOUR_COLUMNS

# Each micro-batch writes only its own partition and reads only the previous batch's, so replays are idempotent.
_COUNT_COLUMNS = ZONE_HOUR_COLUMNS | {"trip_count": "bigint", "batch": "int"}
CLOSED_HOURS = TableSpec("gold", "closed_hours", _COUNT_COLUMNS, ("batch",))
LATE_TRIPS = TableSpec(
    "silver", "late_trips", TRIP_COLUMNS | {"batch": "int"}, ("batch",)
)
OPEN_HOURS = TableSpec("work", "closed_hours_still_open", _COUNT_COLUMNS, ("batch",))
WATERMARK = TableSpec(
    "work",
    "closed_hours_clock",
    {"first_open_hour": "bigint", "batch": "int"},
    ("batch",),
)


def closed_hours_job(
    feeds: Sequence[DataFrame],
    warehouse: Warehouse,
    lateness: timedelta = timedelta(days=31),
) -> DataStreamWriter:
    """Publish metered trip counts as each hour closes, from a stream of complete monthly files.

    The default ``lateness`` lets one cab type's file arrive a month behind the other's. Additional parts of an
    already processed file raise ``SplitFile``.
    """
    closed_hours, late_trips, open_hours, watermark_table = (
        warehouse[spec] for spec in (CLOSED_HOURS, LATE_TRIPS, OPEN_HOURS, WATERMARK)
    )
    for table in (closed_hours, late_trips, open_hours, watermark_table):
        table.create_if_absent()

    def close_hours(valid_df: DataFrame, batch_id: int) -> None:
        batch_col = F.lit(batch_id)
        previous_watermark = _first_open_hour(watermark_table.read([(batch_id - 1,)]))
        is_late = period_index("pickup_at", SECONDS_PER_HOUR) < previous_watermark
        with temporary_copy(deduplicate_trips(valid_df)) as trips:
            require_whole_files(trips, warehouse, CLOSED_HOURS.name, batch_id)
            watermark = max(
                previous_watermark, _compute_watermark_hour(trips, lateness)
            )
            late_trips.replace_partitions(
                trips.filter(is_late).withColumn("batch", batch_col)
            )
            pending_counts = union_all(
                [
                    open_hours.read([(batch_id - 1,)]),
                    zone_hour_counts(trips.filter(~is_late)),
                ]
            )
            counts = pending_counts.groupBy(*ZONE_HOUR_KEY).agg(
                F.sum("trip_count").alias("trip_count"), batch_col.alias("batch")
            )
            with temporary_copy(counts) as hourly_counts:
                closed_hours.replace_partitions(
                    hourly_counts.filter(f"{EPOCH_HOUR_EXPR} < {watermark}")
                )
                open_hours.replace_partitions(
                    hourly_counts.filter(f"{EPOCH_HOUR_EXPR} >= {watermark}")
                )
        watermark_table.replace_partitions(
            create_local_df(
                warehouse.spark, [(watermark, batch_id)], to_ddl(WATERMARK.columns)
            )
        )

    return foreach_batch_writer(
        filter_metered(filter_valid_trips(typed_stream(feeds))),
        warehouse,
        CLOSED_HOURS.name,
        close_hours,
    )


def reconcile_hourly_counts(warehouse: Warehouse) -> DataFrame:
    """Reconcile all trips processed by the job, per zone and hour.

    ``status`` is 'published', 'open' for an hour that hasn't closed yet, or 'missed' if all its trips arrived
    late. ``trip_count`` counts on-time trips and ``late_trips`` counts late arrivals.
    """
    last_batch = sorted(warehouse[WATERMARK].partitions())[-1:]
    count_dfs = [
        warehouse[CLOSED_HOURS].read().withColumnRenamed("batch", "published_in_batch"),
        warehouse[OPEN_HOURS].read(last_batch),
        zone_hour_counts(warehouse[LATE_TRIPS].read()).withColumnRenamed(
            "trip_count", "late_trips"
        ),
    ]
    status_expr = """
        CASE WHEN count(published_in_batch) > 0 THEN 'published'
             WHEN count(trip_count) > 0 THEN 'open'
             ELSE 'missed'
        END"""
    return (
        union_all(count_dfs)
        .groupBy(*ZONE_HOUR_KEY)
        .agg(
            F.expr(f"{status_expr} AS status"),
            F.expr("coalesce(sum(trip_count), 0) AS trip_count"),
            F.expr("coalesce(sum(late_trips), 0) AS late_trips"),
            F.expr("max(published_in_batch) AS published_in_batch"),
        )
    )


def _first_open_hour(watermark_df: DataFrame) -> int:
    return watermark_df.selectExpr("coalesce(max(first_open_hour), 0)").first()[0]


def _compute_watermark_hour(trips: DataFrame, lateness: timedelta) -> int:
    """Return the epoch hour of the latest plausible pickup time minus ``lateness``."""
    plausible_trips = trips.filter(month_index("pickup_at") <= file_month_index())
    max_pickup_seconds = plausible_trips.selectExpr(
        "coalesce(unix_timestamp(max(pickup_at)), 0)"
    ).first()[0]
    return (max_pickup_seconds - int(lateness.total_seconds())) // SECONDS_PER_HOUR
