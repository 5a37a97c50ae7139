"""Streaming trip monitors. Rows may arrive in any order and in any batch, with no limit on lateness."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbflow.functions.clock import SECONDS_PER_HOUR, period_index, period_start
from curbflow.layouts import FILE_MONTH_COLUMNS, SOURCE_FILE_KEY, TRIP_COLUMNS, TRIP_KEY
from curbflow.operators.frames import broadcast_if_small
from curbflow.plans.cleaning import rules_predicate, filter_valid_trips
from curbflow.plans.gold import filter_dispatched, rebuild_table
from curbflow.scratch import temporary_copy
from curbflow.sources.warehouse import Partition, Table, TableSpec, Warehouse
from curbflow.sources.zones import with_zone_names
from curbflow.streaming.feeds import foreach_batch_writer, typed_stream

QUARTER_HOUR = SECONDS_PER_HOUR // 4
QUARTERS_PER_WINDOW = 4
SESSION_GAP_HOURS = 6
_BASE = "dispatching_base_num"

# Flag a sender once it has at least 10 rows in a file and more than 20% of them are rejected.
ALERT_CONDITION = "row_count >= 10 AND rejected_rows * 5 > row_count"

SEEN_TRIPS = TableSpec(
    "work",
    "borough_demand_seen_trips",
    {name: TRIP_COLUMNS[name] for name in TRIP_KEY},
    partition_by=("pickup_month",),
    key=TRIP_KEY,
    derived={"pickup_month": "year(pickup_at) * 100 + month(pickup_at)"},
)
BOROUGH_DEMAND = TableSpec(
    "gold",
    "borough_demand",
    {
        "borough": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "trip_count": "bigint",
        "fhv_trips": "bigint",
        "last_load": "int",
    },
    partition_by=("trip_year",),
    key=("borough", "window_start", "window_end"),
    derived={"trip_year": "year(window_start)"},
)
BASE_SESSIONS = TableSpec(
    "gold",
    "base_spells",
    {
        "dispatching_base_num": "string",
        "first_pickup_at": "timestamp_ntz",
        "last_pickup_at": "timestamp_ntz",
        "row_count": "bigint",
    },
    partition_by=("trip_year",),
    key=("dispatching_base_num", "first_pickup_at"),
    derived={"trip_year": "year(first_pickup_at)"},
)
# Intermediate tables with the same aggregates per base: by six-hour period, and by session split at year boundaries.
BASE_PERIODS = replace(
    BASE_SESSIONS,
    layer="work",
    name="base_periods",
    columns=BASE_SESSIONS.columns | {"period": "bigint"},
    key=("dispatching_base_num", "period"),
)
SESSIONS_WITHIN_YEARS = replace(
    BASE_SESSIONS, layer="work", name="base_spells_within_years"
)
SENDER_REJECTS = TableSpec(
    "gold",
    "sender_rejects",
    {
        "cab_type": "string",
        **FILE_MONTH_COLUMNS,
        "sender": "string",
        "row_count": "bigint",
        "rejected_rows": "bigint",
        "bad_time_rows": "bigint",
        "reject_share": "double",
        "alert": "boolean",
    },
    partition_by=("file_year",),
    key=(*SOURCE_FILE_KEY, "sender"),
)


def borough_demand_job(
    feeds: Sequence[DataFrame], warehouse: Warehouse, lookup: DataFrame
) -> DataStreamWriter:
    """Count distinct valid trips per borough in one-hour windows that slide every 15 minutes.

    Counts are written before the trips are marked as seen, and a batch increments each window only once, so a
    batch can be replayed from any point of failure.
    """
    seen_table = warehouse[SEEN_TRIPS]
    demand_table = warehouse[BOROUGH_DEMAND]
    demand_table.create_if_absent()

    def count_new_trips(batch_keys: DataFrame, batch_id: int) -> None:
        with seen_table.unseen(batch_keys.distinct()) as unseen_keys, temporary_copy(
            unseen_keys
        ) as new_keys:
            demand_table.accumulate(count_by_borough_window(new_keys, lookup), batch_id)
            seen_table.append(new_keys)

    trip_keys = filter_valid_trips(typed_stream(feeds)).select(*TRIP_KEY)
    return foreach_batch_writer(
        trip_keys, warehouse, BOROUGH_DEMAND.name, count_new_trips
    )


def count_by_borough_window(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count trips per borough and sliding window, pre-aggregating by quarter hour to avoid exploding trip rows."""
    quarter_hour_counts = (
        with_zone_names(trips, lookup, "pickup")
        .groupBy(
            F.col("pickup_borough").alias("borough"),
            period_index("pickup_at", QUARTER_HOUR).alias("quarter"),
        )
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("count_if(cab_type = 'fhv') AS fhv_trips"),
        )
    )
    return (
        quarter_hour_counts.selectExpr(
            "*",
            f"explode(sequence(quarter - {QUARTERS_PER_WINDOW - 1}, quarter)) AS opening",
        )
        .groupBy("borough", "opening")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("fhv_trips").alias("fhv_trips"),
        )
        .select(
            "borough",
            period_start("opening", QUARTER_HOUR).alias("window_start"),
            period_start(f"opening + {QUARTERS_PER_WINDOW}", QUARTER_HOUR).alias(
                "window_end"
            ),
            "trip_count",
            "fhv_trips",
        )
    )


def base_activity_job(
    feeds: Sequence[DataFrame], warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each base's activity sessions: sequences of valid pickups with no gap longer than six hours.

    State is one row per base and six-hour period, since a session gap cannot fit inside a period. It grows with
    time rather than trip volume, and high-volume bases are pre-aggregated before the shuffle. Each batch upserts
    its changed periods and recomputes sessions for those bases and years, reading another year only if a session
    may extend into it.
    """
    sessions_table, periods_table, yearly_sessions = (
        warehouse[spec] for spec in (BASE_SESSIONS, BASE_PERIODS, SESSIONS_WITHIN_YEARS)
    )
    sessions_table.create_if_absent()
    periods = (
        filter_dispatched(filter_valid_trips(typed_stream(feeds)))
        .groupBy(
            _BASE,
            period_index("pickup_at", SESSION_GAP_HOURS * SECONDS_PER_HOUR).alias(
                "period"
            ),
        )
        .agg(
            F.min("pickup_at").alias("first_pickup_at"),
            F.max("pickup_at").alias("last_pickup_at"),
            F.count("*").alias("row_count"),
        )
    )

    def update_sessions(updates_df: DataFrame, _: int) -> None:
        with temporary_copy(updates_df) as changed_periods:
            periods_table.upsert(changed_periods)
            changed_years = periods_table.partitions_of(changed_periods)
            bases = broadcast_if_small(
                changed_periods.select(_BASE).distinct(), sum(changed_years.values())
            )

            def recompute_sessions(
                target: Table,
                source: Table,
                partitions: Collection[Partition],
                *group_cols: Column,
            ) -> DataFrame:
                recomputed_df = sessionize_periods(
                    source.read(partitions).join(bases, _BASE, "left_semi"), *group_cols
                )
                return (
                    target.read(partitions)
                    .join(bases, _BASE, "left_anti")
                    .unionByName(recomputed_df)
                )

            yearly_sessions.replace_partitions(
                recompute_sessions(
                    yearly_sessions,
                    periods_table,
                    changed_years,
                    F.year("first_pickup_at"),
                )
            )
            affected_years = _affected_years(yearly_sessions, bases, changed_years)
            rebuild_table(
                sessions_table,
                recompute_sessions(sessions_table, yearly_sessions, affected_years),
                within=affected_years,
            )

    return foreach_batch_writer(
        periods, warehouse, BASE_SESSIONS.name, update_sessions
    ).outputMode("update")


def _affected_years(
    yearly_sessions: Table, bases: DataFrame, years: Collection[Partition]
) -> set[Partition]:
    """Return ``years`` plus any years that sessions of ``bases`` near a year boundary may extend into."""
    gap = f"INTERVAL {SESSION_GAP_HOURS} HOURS"
    adjacent_years_expr = (
        f"explode(array(year(first_pickup_at - {gap}), year(last_pickup_at + {gap})))"
    )
    affected_years = set(years)
    pending_years = set(years)
    stored_years = set(yearly_sessions.partitions())
    while pending_years and stored_years - affected_years:
        adjacent_years_df = (
            yearly_sessions.read(pending_years)
            .join(bases, _BASE, "left_semi")
            .selectExpr(adjacent_years_expr)
            .distinct()
        )
        pending_years = set(map(tuple, adjacent_years_df.collect())) - affected_years
        affected_years |= pending_years
    return affected_years


def sessionize_periods(periods: DataFrame, *group_cols: Column) -> DataFrame:
    """Merge active periods at most ``SESSION_GAP_HOURS`` apart into sessions, per base and ``group_cols``."""
    window = Window.partitionBy(_BASE, *group_cols).orderBy("first_pickup_at")
    gap = F.col("first_pickup_at") - F.lag("last_pickup_at").over(window)
    return (
        periods.withColumn(
            "resumes", gap > F.expr(f"INTERVAL {SESSION_GAP_HOURS} HOURS")
        )
        .withColumn("spell", F.count_if("resumes").over(window))
        .groupBy(_BASE, *group_cols, "spell")
        .agg(
            F.min("first_pickup_at").alias("first_pickup_at"),
            F.max("last_pickup_at").alias("last_pickup_at"),
            F.sum("row_count").alias("row_count"),
        )
        .select(*BASE_SESSIONS.columns)
    )


def reject_monitor_job(
    feeds: Sequence[DataFrame], warehouse: Warehouse
) -> DataStreamWriter:
    """Count total and rejected rows per file for each vendor and base, and flag high rejection rates."""
    table = warehouse[SENDER_REJECTS]
    table.create_if_absent()
    sender = F.expr(
        "coalesce(IF(cab_type = 'fhv', dispatching_base_num, vendor_id), '(none)') AS sender"
    )
    counts = (
        typed_stream(feeds)
        .groupBy(*SOURCE_FILE_KEY, sender)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if(NOT {rules_predicate()}) AS rejected_rows"),
            F.expr(
                "count_if(pickup_at IS NULL OR dropoff_at IS NULL) AS bad_time_rows"
            ),
        )
        .selectExpr(
            "*",
            "rejected_rows / row_count AS reject_share",
            f"{ALERT_CONDITION} AS alert",
        )
    )
    writer = foreach_batch_writer(
        counts,
        warehouse,
        SENDER_REJECTS.name,
        lambda updates_df, _: table.upsert(updates_df),
    )
    return writer.outputMode("update")
