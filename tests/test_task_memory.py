"""Tests that per-task memory usage stays bounded as the number of trips grows."""

import pyarrow.parquet as pq
import pytest

from curbflow.analytics.fleet import compute_peak_concurrency
from curbflow.operators import frames
from curbflow.quality.losses import find_key_collisions
from curbflow.streaming.feeds import run_available_now, read_monthly_file_streams
from curbflow.streaming.layers import bronze_job
from tests.rows import (
    at,
    write_landing_file,
    source,
    make_trip,
    create_trips_df,
    make_yellow_row,
)


def test_peak_concurrency_scales_task_count_instead_of_task_size(
    spark, tmp_path, recorded_tasks, monkeypatch
):
    def measure_max_rows_per_task(hours):
        rows = [
            make_trip(at(hours=hour, minutes=minute))
            for hour in range(-12, hours - 12)
            for minute in (0, 5, 20)
        ]
        create_trips_df(spark, *rows).coalesce(1).write.option(
            "maxRecordsPerFile", 360
        ).parquet(str(tmp_path / str(hours)))
        peaks_df = compute_peak_concurrency(
            spark.read.parquet(str(tmp_path / str(hours)))
        )
        with recorded_tasks() as tasks:
            assert [(row.trip_count, row.peak_trips) for row in peaks_df.collect()] == [
                (72, 2)
            ] * (hours // 24)
        shuffle_write_tasks = [
            task
            for task in tasks
            if task["Shuffle Write Metrics"]["Shuffle Records Written"]
        ]
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"]
            for task in shuffle_write_tasks
        )

    monkeypatch.setattr(frames, "INPUT_BYTES_PER_TASK", 1000, raising=False)
    assert measure_max_rows_per_task(1920) < 2 * measure_max_rows_per_task(240)


def test_key_collisions_distribute_skewed_key_across_tasks(spark, recorded_tasks):
    trips_df = create_trips_df(
        spark,
        *(
            make_trip(fare_amount=n + 1.0, dropoff_zone_id=n % 263 + 1)
            for n in range(800)
        )
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with recorded_tasks() as tasks:
            assert [
                (row.variant_count, row.dropoff_zone_count)
                for row in find_key_collisions(trips_df).collect()
            ] == [(800, 263)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 200
    )


def test_bronze_stream_writes_small_row_groups_without_sorting(
    spark, warehouse, tmp_path, recorded_tasks, monkeypatch
):
    monkeypatch.setattr("curbflow.streaming.layers.ROWS_PER_GROUP", 100, raising=False)
    for month in ("2023-05", "2023-06"):
        write_landing_file(
            spark, tmp_path / "landing", "yellow", month, *[make_yellow_row()] * 300
        )
    with recorded_tasks() as tasks:
        run_available_now(
            bronze_job(
                read_monthly_file_streams(spark, str(tmp_path / "landing"), ["yellow"]),
                warehouse,
            )
        )
    footers = [
        pq.read_metadata(file) for file in (tmp_path / "warehouse").rglob("*.parquet")
    ]
    assert max(task["Peak Execution Memory"] for task in tasks) == 0
    assert [(footer.num_rows, footer.num_row_groups) for footer in footers] == [
        (100, 1)
    ] * 6
