"""Tests for the data quality checks, using deliberately invalid data."""

import random
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from curbflow.operators.frames import create_local_df
from curbflow.plans.inputs import read_clean_trips, read_raw_trips
from curbflow.quality import charges, checks, drift, losses, queries, source_files
from curbflow.quality.near_duplicates import find_near_duplicate_groups
from tests.comparison import assert_same_rows
from tests.rows import (
    at,
    ride,
    source,
    make_trip,
    create_trips_df,
    values,
    make_yellow_row,
)


def test_audit_counts_each_violation_type(spark):
    rows = [
        *(make_trip(file_month=month) for month in (4, 5, 6)),
        make_trip(at(hours=1), fare_amount=0.0, trip_distance=-1.0),
        make_trip(at(hours=2), trip_duration_min=11.0),
        make_trip(at(hours=3), trip_duration_min=8.99),
        make_trip(at(hours=4), trip_duration_min=11.01),
        ride(None, dropoff_zone_id=None, trip_duration_min=None),
    ]
    assert values(checks.audit(create_trips_df(spark, *rows)), "*") == [
        ("duplicate_keys", 8, 1, False),
        ("duration", 8, 2, False),
        ("value_rules", 8, 1, False),
        ("zone_range", 8, 0, True),
    ]


def test_checks_pass_on_empty_tables(spark):
    assert set(
        values(
            checks.audit(create_trips_df(spark)), "checked_rows", "violations", "passed"
        )
    ) == {(0, 0, True)}
    assert values(checks.null_counts(create_trips_df(spark)), "*") == [(0,) * 7]
    assert values(
        checks.primary_key_check("t", create_trips_df(spark), ["cab_type"]), "*"
    ) == [("t", 0, 0, 0, 0, True)]


def test_primary_key_check_detects_duplicates_and_nulls(spark):
    df = create_local_df(
        spark, [(1, 1), (1, 1), (1, 1), (1, None), (2, 1)], "a int, b int"
    )
    assert values(checks.primary_key_check("t", df, ["a", "b"]), "*") == [
        ("t", 5, 3, 1, 1, False)
    ]


def test_summaries_are_sorted_and_round_half_to_even(spark):
    trips_df = create_trips_df(
        spark,
        make_trip(seconds=150, fare_amount=3.5),
        make_trip(seconds=150, fare_amount=3.5),
        ride("K1"),
    )
    assert [row.cab_type for row in checks.row_distribution(trips_df).collect()] == [
        "yellow",
        "fhv",
    ]
    assert values(checks.rounded_averages(trips_df), "*") == [
        ("fhv", None, None, 10),
        ("yellow", 2, 4, 2),
    ]


def test_source_checks_return_same_results_on_bronze_string_columns(spark, data_dir):
    raw_trips = read_raw_trips(spark, data_dir)
    assert_same_rows(
        losses.parse_profile(raw_trips), queries.bronze_parse_profile(spark, data_dir)
    )
    assert_same_rows(
        charges.total_mismatches(raw_trips),
        queries.charge_total_mismatches(spark, data_dir),
    )


def test_schema_drift_skips_unreadable_files_and_malformed_entries(spark):
    january_schema = [
        ("A b", "int"),
        ("a_B", "string"),
        ("gone", None),
        ("same", None),
        (None, "int"),
        ("n", "int"),
    ]
    march_schema = [("a_b", "int"), ("same", None), ("N", None), ("new", "int")]
    files = [
        ("fhv_tripdata_2023-01.parquet", january_schema),
        ("fhv_tripdata_2023-02.parquet", None),
        ("fhv_tripdata_2023-03.parquet", march_schema),
        ("fhv_tripdata_2023-13.parquet", []),
        ("green_tripdata_2023-04.parquet", march_schema),
    ]
    files_df = create_local_df(
        spark,
        files,
        "file_name string, footer array<struct<col_name: string, col_type: string>>",
    )
    assert values(
        source_files.detect_schema_drift(files_df),
        "file_month",
        "column_name",
        "change_type",
        "old_name",
    ) == [
        (3, "a_b", "respelled", "A b"),
        (3, "gone", "dropped", "gone"),
        (3, "n", "retyped", "n"),
        (3, "new", "added", None),
    ]


def test_drift_alerts_on_unit_change_but_not_on_small_samples(spark):
    trips_in_miles = [
        make_trip(trip_distance=1.0 + n % 4, file_month=3) for n in range(400)
    ]
    trips_in_metres = [
        make_trip(trip_distance=1609.0 * (1 + n % 4)) for n in range(400)
    ]
    small_sample = [ride("K1", file_month=4), ride("K1", at(hours=5))]
    shifts_df = drift.distribution_shifts(
        create_trips_df(spark, *trips_in_miles, *trips_in_metres, *small_sample)
    )
    assert values(
        shifts_df.filter("shift > 0"),
        "cab_type",
        "file_month",
        "feature",
        "shift",
        "alert",
    ) == [
        ("fhv", 5, "pickup_hour", 1, False),
        ("yellow", 5, "trip_distance", 1, True),
    ]


@pytest.mark.parametrize("hours", [1, -1, 0])
def test_drift_detects_one_hour_clock_shift_without_false_positives(
    spark, data_root, hours
):
    trips_df = read_clean_trips(
        spark, str(data_root / "sf0.1"), needs=["trip_distance", "fare_amount"]
    )
    shifted_pickup_expr = f"IF(cab_type = 'yellow' AND file_month = 6, pickup_at + INTERVAL {hours} HOURS, pickup_at)"
    alerts_df = drift.distribution_shifts(
        trips_df.withColumn("pickup_at", F.expr(shifted_pickup_expr))
    ).filter("alert")
    expected_alerts = [("yellow", 6, hours), ("yellow", 7, -hours)]
    assert values(alerts_df, "cab_type", "file_month", "clock_shift_hours") == (
        expected_alerts if hours else []
    )


def find_duplicate_groups_brute_force(rows):
    def is_near_duplicate(left, right):
        within_tolerance = all(
            abs(left[col] - right[col]) <= timedelta(seconds=15)
            for col in ("pickup_at", "dropoff_at")
        )
        return within_tolerance and left["dropoff_zone_id"] == right["dropoff_zone_id"]

    groups = []
    for row in rows:
        matching_groups = [
            group
            for group in groups
            if any(is_near_duplicate(row, member) for member in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            sum(matching_groups, [row])
        ]
    sorted_groups = [
        sorted(map(itemgetter("dropoff_zone_id", "pickup_at", "dropoff_at"), group))
        for group in groups
    ]
    return sorted(
        (*group[0], group[-1][1], len(group))
        for group in sorted_groups
        if len(group) > 1
    )


@pytest.mark.parametrize("step", [5, 0.25])
def test_near_duplicate_groups_match_brute_force(spark, step):
    rng = random.Random(11)

    def random_seconds(low, high):
        return rng.randint(int(low / step), int(high / step)) * step

    random_trips = [
        make_trip(
            at(seconds=random_seconds(-200, 200)),
            random_seconds(1700, 1900),
            dropoff_zone_id=1 + n % 6,
        )
        for n in range(600)
    ]
    chained_trips = [
        make_trip(at(seconds=15 * n), dropoff_zone_id=9) for n in range(150)
    ]
    outside_tolerance = [
        make_trip(dropoff_zone_id=10),
        make_trip(at(seconds=15, microseconds=1), dropoff_zone_id=10),
    ]
    redelivered_trips = [
        make_trip(at(minutes=7), dropoff_zone_id=11, file_month=month)
        for month in (5, 6)
    ]
    rows = random_trips + chained_trips + outside_tolerance + redelivered_trips
    groups_df = find_near_duplicate_groups(create_trips_df(spark, *rows)).drop(
        "cab_type", "pickup_zone_id"
    )
    assert values(groups_df, "*") == find_duplicate_groups_brute_force(rows)


@pytest.mark.parametrize("up", [1, -1])
def test_diagonal_grid_cells_merge_only_when_trips_are_within_tolerance(spark, up):
    def make_trip_at(pickup_offset, dropoff_offset, zone_id):
        pickup = at(seconds=pickup_offset)
        dropoff = at(seconds=607.5 + up * (dropoff_offset - 7.5))
        return make_trip(
            pickup, (dropoff - pickup).total_seconds(), dropoff_zone_id=zone_id
        )

    diagonal_points = [
        (20, 20),
        (25, 17),
        (25.000001, 17),
        (25, 17.000001),
        (24.999999, 16.999999),
        (16, 25),
    ]
    rows = [
        make_trip_at(*point, zone_id)
        for zone_id, candidate in enumerate(diagonal_points, 1)
        for point in [(2, 10), (10, 2), candidate]
    ]
    groups_df = find_near_duplicate_groups(create_trips_df(spark, *rows)).drop(
        "cab_type", "pickup_zone_id"
    )
    assert values(groups_df, "*") == find_duplicate_groups_brute_force(rows)
    assert [
        count for _, count in values(groups_df, "dropoff_zone_id", "trip_count")
    ] == [2, 3, 2, 2, 3, 3]
