"""Tests for type casting, validation and deduplication. The malformed values are synthetic."""

import random
from datetime import datetime
from itertools import combinations, product

import numpy as np
import pytest

from curbflow.functions.parsing import (
    ISO_TIMESTAMP_PATTERN,
    LOCAL_TIMESTAMP_PATTERN,
    as_amount,
    as_text,
    as_time,
    as_whole_number,
)
from curbflow.layouts import SILVER_KEY
from curbflow.operators.frames import create_local_df
from curbflow.plans.cleaning import (
    TIE_BREAK_COLUMNS,
    clean_trips,
    type_trips,
    filter_valid_trips,
)
from curbflow.plans.inputs import read_raw_trips, read_typed_trips
from tests.comparison import assert_same_rows
from tests.rows import (
    CLOCKS_FORWARD,
    INFINITY,
    NAN,
    at,
    ride,
    source,
    make_trip,
    create_trips_df,
    values,
    make_yellow_row,
)

TIMESTAMP_CASES = {
    "2023-01-05 10:15:30": datetime(2023, 1, 5, 10, 15, 30),
    "2023-01-05T10:15:30.25  ": datetime(2023, 1, 5, 10, 15, 30, 250_000),
    "2023-01-05 10:15:30-08:00": datetime(2023, 1, 5, 10, 15, 30),
    "2023-01-05T10:15Z": datetime(2023, 1, 5, 10, 15),
    "2023-01-05 ": datetime(2023, 1, 5),
    "2023-03-12 02:30:00": CLOCKS_FORWARD,
    **dict.fromkeys(
        [
            None,
            "",
            "junk",
            " 2023-01-05",
            "2023-1-5 10:15:30",
            "01/05/2023 10:15",
            "2023-01-05 1:2:3",
        ]
    ),
    **dict.fromkeys(
        [
            "2023-02-30 00:00:00",
            "0000-00-00 00:00:00",
            "2023-01-05 25:00:00",
            "2023-01-05 10:15:30\n",
        ]
    ),
}
INTEGER_CASES = {
    **{
        "41": 41,
        "41.0": 41,
        " +4.19e1 ": 41,
        "-1.9": -1,
        ".9": 0,
        "7.": 7,
        "2147483647.5": 2**31 - 1,
    },
    **dict.fromkeys([None, "", ".", "NaN", "Infinity", "1e12", "2147483648"]),
    **dict.fromkeys(["1,5", "$3", "4d", "0x1p3", "٤١", "\t4"]),
}
AMOUNT_CASES = {
    **{
        "12.3": float(np.float32("12.3")),
        "-1E+2": -100.0,
        "1e-60": 0.0,
        "3e38": float(np.float32(3e38)),
    },
    **dict.fromkeys([None, "1e39", "-1e39", "inf", "nan", "12f", "1" * 5000 + "x"]),
}


@pytest.mark.parametrize(
    "parse, cases",
    [
        (as_time, TIMESTAMP_CASES),
        (as_whole_number, INTEGER_CASES),
        (as_amount, AMOUNT_CASES),
    ],
)
def test_parsers_convert_valid_strings_and_return_null_otherwise(spark, parse, cases):
    strings_df = create_local_df(spark, [(text,) for text in cases], "text string")
    assert (
        dict(strings_df.selectExpr("text", parse("text", "string")).collect()) == cases
    )


def test_timestamp_fast_path_matches_full_regex(spark):
    canonical = "2023-11-15 10:15:30"
    mutations = {
        canonical[:i]
        + first_char
        + canonical[i + 1 : j]
        + second_char
        + canonical[j + 1 :]
        for i, j in combinations(range(len(canonical)), 2)
        for first_char, second_char in product("19 -+:.TZ\n", repeat=2)
    }
    match_expr = f"IF(t RLIKE r'{ISO_TIMESTAMP_PATTERN}', t, NULL)"
    regex_parse_expr = f"try_cast(regexp_extract({match_expr}, r'{LOCAL_TIMESTAMP_PATTERN}', 0) AS TIMESTAMP_NTZ)"
    strings_df = create_local_df(spark, [(text,) for text in mutations], "t string")
    assert (
        values(
            strings_df.filter(
                f"{as_time('t', 'string')} IS DISTINCT FROM {regex_parse_expr}"
            ),
            "t",
        )
        == []
    )


def test_non_finite_and_overflowing_numbers_become_null(spark):
    numbers_df = create_local_df(
        spark, [(NAN,), (INFINITY,), (-INFINITY,), (1e300,)], "n double"
    )
    assert set(
        values(numbers_df, as_amount("n", "double"), as_whole_number("n", "double"))
    ) == {(None, None)}


def test_timezone_aware_timestamps_are_formatted_in_utc(spark):
    timestamp_df = spark.sql("SELECT TIMESTAMP'2023-03-12 02:30:00.5Z' AS t")
    assert values(timestamp_df, as_text("t", "timestamp")) == ["2023-03-12 02:30:00.5"]


def test_casting_bronze_strings_matches_casting_source_tables(spark, data_dir):
    assert_same_rows(
        type_trips(read_raw_trips(spark, data_dir)), read_typed_trips(spark, data_dir)
    )


def test_duration_counts_whole_wall_clock_seconds(spark):
    rows = [
        make_yellow_row(at(microseconds=900_000), 59.2),
        make_yellow_row(datetime(1969, 12, 31, 23, 59, 0, 500_000), 119.5),
        make_yellow_row(datetime(2023, 3, 12, 1, 30), 7200),
    ]
    assert values(type_trips(source(spark, "yellow", *rows)), "trip_duration_min") == [
        1,
        2,
        120,
    ]


def test_validation_rules_have_inclusive_bounds_and_reject_nulls(spark):
    valid_rows = [
        make_trip(seconds=60),
        make_trip(seconds=18_000),
        make_trip(pickup_zone_id=263, dropoff_zone_id=1),
        make_trip(datetime(2019, 1, 1)),
        make_trip(datetime(2024, 12, 31, 23, 59, 59)),
        make_trip(tip_amount=None),
        ride(None),
    ]
    invalid_rows = [
        make_trip(seconds=59),
        make_trip(seconds=18_001),
        make_trip(datetime(2018, 12, 31, 23, 59, 59)),
        make_trip(datetime(2025, 1, 1)),
        make_trip(dropoff_at=None),
        *(
            make_trip(**{column: zone})
            for column in ("pickup_zone_id", "dropoff_zone_id")
            for zone in (0, 264, None)
        ),
        *(
            make_trip(**{column: value})
            for column in ("fare_amount", "trip_distance", "total_amount")
            for value in (0.0, None)
        ),
    ]
    assert_same_rows(
        filter_valid_trips(create_trips_df(spark, *valid_rows, *invalid_rows)),
        create_trips_df(spark, *valid_rows),
    )


def test_deduplication_keeps_first_row_in_tie_break_order_with_nulls_last(spark):
    duplicates = [
        ride("b"),
        ride(None),
        ride("B"),
        ride("A", dropoff_zone_id=3),
        ride("z", file_month=6),
    ]
    for rows in (duplicates, duplicates[::-1]):
        assert values(
            clean_trips(create_trips_df(spark, *rows)),
            "file_month",
            "dispatching_base_num",
        ) == [(5, "B"), (6, "z")]


@pytest.mark.parametrize(
    "needs",
    [(), ("dropoff_zone_id",), ("tip_amount", "fare_amount"), ("passenger_count",)],
)
def test_column_pruning_preserves_selected_values(spark, needs):
    choose = random.Random(1).choice
    numeric_columns = [
        column
        for column in TIE_BREAK_COLUMNS
        if column not in ("dispatching_base_num", "vendor_id")
    ]
    rows = [
        make_trip(
            at(minutes=n % 20),
            **{column: choose([1, 2, 2, None]) for column in numeric_columns},
        )
        for n in range(600)
    ]
    trips = create_trips_df(spark, *rows)
    columns = (*SILVER_KEY, "trip_duration_min", *needs)
    assert_same_rows(
        clean_trips(trips, needs).select(*columns), clean_trips(trips).select(*columns)
    )
