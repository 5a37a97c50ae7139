"""The streaming jobs give the same tables for any order of arrival, across restarts and replays."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from curbflow.definitions import load_sql_definitions
from curbflow.layouts import SILVER_KEY
from curbflow.operators.frames import create_local_df
from curbflow.plans.gold import base_rank, zone_demand
from curbflow.sources.landing import read_files
from curbflow.sources.warehouse import Table
from curbflow.streaming import closed_hours, layers, monitors
from curbflow.streaming.feeds import (
    SplitFile,
    run_available_now,
    read_monthly_file_streams,
    read_table_streams,
)
from curbflow.streaming.queries import stream_silver_trips
from curbflow.tables import CLEAN_TRIPS
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    BASE_TIME,
    at,
    make_fhv_row,
    write_landing_file,
    source,
    unreadable,
    values,
    make_yellow_row,
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def run(spark, warehouse, landing):
    """Start a job afresh on the landing folder and let it work off what is there."""
    return lambda job, *more: run_available_now(
        job(read_monthly_file_streams(spark, str(landing)), warehouse, *more)
    )


def delete_last_commit(warehouse):
    """Leave a job as if it had died after writing its last batch, so that it replays that batch."""
    last = max(Path(str(warehouse.root)).glob("_streams/*/commits/[0-9]*"))
    for file in last.parent.glob(f"*{last.name}*"):
        file.unlink()


def test_streamed_silver_has_the_clean_keys_and_only_valid_rows(
    spark, data_dir, clean_table
):
    stored = stream_silver_trips(spark, data_dir)
    assert_same_rows(stored.select(*SILVER_KEY), clean_table.select(list(SILVER_KEY)))
    graded = load_sql_definitions()["graded_trips"]
    valid = run_sql(
        f"SELECT * EXCLUDE (reject_reason) FROM ({graded}) WHERE reject_reason IS NULL",
        data_dir,
    )
    assert stored.exceptAll(spark.createDataFrame(valid, stored.schema)).isEmpty()


def test_silver_remembers_trips_across_batches_and_restarts(spark, warehouse, tmp_path):
    def add_and_run(*rows):
        part = source(spark, "yellow", *rows).drop("cab_type")
        part.write.mode("append").parquet(str(tmp_path / "yellow_trips.parquet"))
        stream_silver_trips(spark, str(tmp_path), str(warehouse.root))

    add_and_run(
        make_yellow_row(fare_amount=20.0), make_yellow_row(at(hours=1), fare_amount=0.0)
    )
    add_and_run(
        make_yellow_row(), make_yellow_row(at(hours=1)), make_yellow_row(file_month=6)
    )
    delete_last_commit(warehouse)
    add_and_run(make_yellow_row(file_month=6))
    assert values(
        warehouse[CLEAN_TRIPS].read(), "file_month", "hour(pickup_at)", "fare_amount"
    ) == [
        (5, 12, 20),
        (5, 13, 10),
        (6, 12, 10),
    ]


def test_a_backlog_is_worked_off_in_batches_of_bounded_size(spark, warehouse, tmp_path):
    for rows in (
        [make_yellow_row()],
        [make_yellow_row(), make_yellow_row(at(hours=1))],
    ):
        part = source(spark, "yellow", *rows).drop("cab_type").coalesce(1)
        part.write.mode("append").parquet(str(tmp_path / "yellow_trips.parquet"))
    run_available_now(
        layers.silver_job(
            read_table_streams(spark, str(tmp_path), ["yellow"], bytes_per_batch=1),
            warehouse,
        )
    )
    assert values(
        warehouse[CLEAN_TRIPS].read(), "count(*)", "count(DISTINCT loaded_at)"
    ) == [(2, 2)]


def test_borough_demand_counts_a_trip_once_despite_resending_and_a_crash(
    spark, warehouse, landing, run, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    lookup = create_local_df(
        spark,
        [(1, "North", "Pier")],
        "locationid bigint, borough string, zone_name string",
    )
    write_landing_file(
        spark, landing, "fhv", "2023-05", make_fhv_row("K1"), make_fhv_row("K2")
    )
    run(monitors.borough_demand_job, lookup)
    write_landing_file(spark, landing, "fhv", "2023-06", make_fhv_row())
    write_landing_file(
        spark, landing, "yellow", "2023-06", make_yellow_row(at(microseconds=-1))
    )
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="made-up failure"
    ):
        patched.setattr(Table, "append", fail)
        run(monitors.borough_demand_job, lookup)
    run(monitors.borough_demand_job, lookup)
    assert values(
        warehouse[monitors.BOROUGH_DEMAND].read(),
        "window_start",
        "trip_count",
        "fhv_trips",
    ) == [
        (at(minutes=-60), 1, 0),
        (at(minutes=-45), 2, 1),
        (at(minutes=-30), 2, 1),
        (at(minutes=-15), 2, 1),
        (BASE_TIME, 1, 1),
    ]


def test_a_late_row_joins_two_spells_even_across_years(spark, warehouse, landing, run):
    new_year = at(days=244, hours=12)
    before = new_year - timedelta(hours=6)
    after = new_year + timedelta(hours=6)
    spells = warehouse[monitors.BASE_SESSIONS]
    write_landing_file(
        spark,
        landing,
        "fhv",
        "2024-01",
        make_fhv_row(pickup=before),
        make_fhv_row(pickup=after),
        make_fhv_row(pickup=after),
    )
    run(monitors.base_activity_job)
    assert values(spells.read(), "row_count") == [1, 2]
    write_landing_file(spark, landing, "fhv", "2024-02", make_fhv_row(pickup=new_year))
    run(monitors.base_activity_job)
    assert values(spells.read(), "*") == [("K00001", before, after, 4)]


def test_the_reject_monitor_adds_up_the_parts_of_a_file(spark, warehouse, landing, run):
    def add_and_run(*rows):
        part = source(spark, "fhv", *rows).drop("cab_type", "file_year", "file_month")
        part.write.mode("append").parquet(str(landing / "fhv_tripdata_2023-05.parquet"))
        run(monitors.reject_monitor_job)
        return values(
            warehouse[monitors.SENDER_REJECTS].read(),
            "sender",
            "rejected_rows",
            "bad_time_rows",
            "alert",
        )

    assert add_and_run(
        *[make_fhv_row(None)] * 8, *[make_fhv_row(None, seconds=1)] * 2
    ) == [("(none)", 2, 0, False)]
    delete_last_commit(warehouse)
    assert add_and_run(make_fhv_row(None, pickup_datetime=None)) == [
        ("(none)", 3, 1, True)
    ]


def test_hours_close_once_and_a_wrong_clock_closes_none(spark, warehouse, landing, run):
    def deliver(month, *days):
        write_landing_file(
            spark,
            landing,
            "yellow",
            month,
            *(make_yellow_row(at(days=day)) for day in days),
        )
        run(closed_hours.closed_hours_job, timedelta(days=10))

    deliver("2023-05", 0, 25, 500)
    published = warehouse[closed_hours.CLOSED_HOURS].read().inputFiles()
    deliver("2023-06", 0, 1, 25, 55)
    delete_last_commit(warehouse)
    deliver("2023-07")

    ledger = closed_hours.reconcile_hourly_counts(warehouse)
    day = f"datediff(trip_date, '{BASE_TIME.date()}')"
    assert values(
        ledger, day, "status", "trip_count", "late_trips", "published_in_batch"
    ) == [
        (0, "published", 1, 1, 0),
        (1, "missed", 0, 1, None),
        (25, "published", 2, 0, 1),
        (55, "open", 1, 0, None),
        (500, "open", 1, 0, None),
    ]
    assert set(published) <= set(
        warehouse[closed_hours.CLOSED_HOURS].read().inputFiles()
    )
    assert values(warehouse[closed_hours.LATE_TRIPS].read(), "pickup_at") == [
        BASE_TIME,
        at(days=1),
    ]


@pytest.mark.parametrize(
    "job", [(layers.gold_job, zone_demand), (closed_hours.closed_hours_job,)]
)
def test_a_month_that_comes_in_two_batches_is_refused_rather_than_miscounted(
    spark, warehouse, landing, run, job
):
    def add_part():
        part = source(spark, "yellow", make_yellow_row()).drop(
            "cab_type", "file_year", "file_month"
        )
        part.write.mode("append").parquet(
            str(landing / "yellow_tripdata_2023-05.parquet")
        )

    add_part()
    run(*job)
    stored = set(Path(str(warehouse.root)).rglob("*.parquet"))
    add_part()
    with pytest.raises(
        Exception, match=f"{SplitFile.__name__}.*yellow_tripdata_2023-05"
    ):
        run(*job)
    assert set(Path(str(warehouse.root)).rglob("*.parquet")) == stored


@pytest.mark.parametrize(
    "rollup", [zone_demand, base_rank], ids=lambda rollup: rollup.table.name
)
def test_a_load_neither_scans_nor_rewrites_the_gold_of_other_times(
    spark, warehouse, landing, run, rollup
):
    def deliver(month, *days):
        write_landing_file(
            spark,
            landing,
            "yellow",
            month,
            *(make_yellow_row(at(days=day)) for day in days),
        )
        write_landing_file(
            spark,
            landing,
            "fhv",
            month,
            *(make_fhv_row(pickup=at(days=day)) for day in days),
        )
        run(layers.gold_job, rollup)

    deliver("2023-05", -400, -40, 0)
    with unreadable(warehouse.root, "trip_*=2022*"), unreadable(
        warehouse.root, "trip_month=202303"
    ):
        deliver("2023-06", 0, 40)
    assert values(warehouse[rollup.table].read(), "month(trip_date)", "trip_count") == [
        (3, 1),
        (3, 1),
        (5, 2),
        (6, 1),
    ]


def test_spells_are_rejoined_only_in_the_years_that_they_run_through(
    spark, warehouse, landing, run
):
    tireless = [
        make_fhv_row("K2", datetime(2021, 12, 31) + timedelta(hours=6 * step))
        for step in range(4 * 367)
    ]
    write_landing_file(
        spark,
        landing,
        "fhv",
        "2023-01",
        make_fhv_row(pickup=datetime(2019, 5, 1)),
        make_fhv_row(),
        *tireless,
    )
    run(monitors.base_activity_job)
    write_landing_file(
        spark,
        landing,
        "fhv",
        "2023-02",
        make_fhv_row("K2", datetime(2023, 1, 2)),
        make_fhv_row(pickup=at(hours=1)),
    )
    with unreadable(warehouse.root, "trip_year=2019"), unreadable(
        warehouse.root, "base_periods/trip_year=202[12]"
    ):
        run(monitors.base_activity_job)
        delete_last_commit(warehouse)
        run(monitors.base_activity_job)
    assert values(warehouse[monitors.BASE_SESSIONS].read(), "*") == [
        ("K00001", datetime(2019, 5, 1), datetime(2019, 5, 1), 1),
        ("K00001", BASE_TIME, at(hours=1), 2),
        ("K2", datetime(2021, 12, 31), datetime(2023, 1, 2), len(tireless) + 1),
    ]


def test_closing_hours_reads_only_what_the_last_batch_left_open(
    spark, warehouse, landing, run
):
    def deliver(month, *days):
        write_landing_file(
            spark,
            landing,
            "yellow",
            month,
            *(make_yellow_row(at(days=day)) for day in days),
        )
        run(closed_hours.closed_hours_job, timedelta(days=10))

    deliver("2023-05", 0, 70)
    deliver("2023-06", 40)
    with unreadable(warehouse.root, "batch=0"):
        deliver("2023-07", 70, 85)
    published = warehouse[closed_hours.CLOSED_HOURS].read()
    assert values(published, "month(trip_date)", "trip_count", "batch") == [
        (5, 1, 1),
        (6, 1, 2),
        (7, 2, 2),
    ]
