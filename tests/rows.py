"""Builders for small test inputs. All trips, including their malformed strings, are synthetic test data."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.layouts import (
    FILE_MONTH_COLUMNS,
    SOURCE_COLUMNS,
    SOURCE_FILE_KEY,
    TRIP_COLUMNS,
    to_ddl,
)
from curbflow.operators.frames import create_local_df

# Falls on a Monday.
BASE_TIME = datetime(2023, 5, 1, 12)
NAN, INFINITY = float("nan"), float("inf")


def at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` shifted by the given offset."""
    return BASE_TIME + timedelta(**offset)


def make_trip(pickup: datetime = BASE_TIME, seconds: float = 600, **changes) -> dict:
    """Build a valid yellow taxi trip in the typed trip schema."""
    return {
        "cab_type": "yellow",
        "pickup_at": pickup,
        "dropoff_at": pickup + timedelta(seconds=seconds),
        "pickup_zone_id": 1,
        "dropoff_zone_id": 2,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "tip_amount": 1.0,
        "total_amount": 11.0,
        "trip_duration_min": seconds / 60,
        "file_year": 2023,
        "file_month": 5,
    } | changes


def ride(
    base: str | None, pickup: datetime = BASE_TIME, seconds: float = 600, **changes
) -> dict:
    """Build a valid for-hire trip in the typed trip schema."""
    null_meter_fields = dict.fromkeys(
        ("trip_distance", "fare_amount", "tip_amount", "total_amount")
    )
    return (
        make_trip(
            pickup,
            seconds,
            cab_type="fhv",
            dispatching_base_num=base,
            **null_meter_fields,
        )
        | changes
    )


def make_yellow_row(
    pickup: datetime = BASE_TIME, seconds: float = 600, **changes
) -> dict:
    """Build a valid yellow taxi row in the raw source schema."""
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "tip_amount": 1.0,
        "total_amount": 11.0,
        "file_year": 2023,
        "file_month": 5,
    } | changes


def make_green_row(
    pickup: datetime = BASE_TIME, seconds: float = 600, **changes
) -> dict:
    """Build a valid green taxi row in the raw source schema."""
    row = {
        name.replace("tpep", "lpep"): value
        for name, value in make_yellow_row(pickup, seconds).items()
    }
    string_fields = {
        name: str(row[name])
        for name, dtype in SOURCE_COLUMNS["green"].items()
        if dtype == "string" and name in row
    }
    return row | string_fields | changes


def make_fhv_row(
    base: str | None = "K00001",
    pickup: datetime = BASE_TIME,
    seconds: float = 600,
    **changes,
) -> dict:
    """Build a valid for-hire row in the raw source schema."""
    return {
        "dispatching_base_num": base,
        "pickup_datetime": str(pickup),
        "dropoff_datetime": str(pickup + timedelta(seconds=seconds)),
        "pulocationid": 1.0,
        "dolocationid": 2.0,
        "file_year": 2023,
        "file_month": 5,
    } | changes


def create_df(spark: SparkSession, columns: dict[str, str], rows) -> DataFrame:
    return create_local_df(
        spark, [[row.get(name) for name in columns] for row in rows], to_ddl(columns)
    )


def create_trips_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, TRIP_COLUMNS, rows)


def source(spark: SparkSession, cab_type: str, *rows: dict) -> DataFrame:
    """Create a DataFrame of raw source rows with a ``cab_type`` column."""
    return create_df(
        spark, SOURCE_COLUMNS[cab_type] | FILE_MONTH_COLUMNS, rows
    ).withColumn("cab_type", F.lit(cab_type))


def write_landing_file(
    spark: SparkSession, folder: Path, cab_type: str, month: str, *rows: dict
) -> None:
    """Write rows to a landing directory as a single monthly Parquet file."""
    folder.mkdir(exist_ok=True)
    table = source(spark, cab_type, *rows).drop(*SOURCE_FILE_KEY).toArrow()
    pq.write_table(table, folder / f"{cab_type}_tripdata_{month}.parquet")


def corrupt_parquet_pages(path: Path) -> None:
    """Overwrite the first pages of a Parquet file with invalid bytes, leaving the footer intact."""
    content = path.read_bytes()
    path.write_bytes(content[:4] + b"\xff" * 40 + content[44:])


@contextmanager
def unreadable(folder: object, pattern: str) -> Iterator[None]:
    """Temporarily corrupt matching Parquet files so any job that scans them fails. The job must not replace them."""
    original_contents = {
        path: path.read_bytes()
        for path in Path(str(folder)).glob(f"**/{pattern}/**/*.parquet")
    }
    assert original_contents
    for path in original_contents:
        corrupt_parquet_pages(path)
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    yield
    for path, content in original_contents.items():
        assert path.exists()
        path.write_bytes(content)


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns or SQL expressions as sorted tuples, nulls first. Return scalars for a single column."""
    sorted_rows = sorted(
        df.selectExpr(*columns).collect(),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in sorted_rows]


CLOCKS_FORWARD = datetime(2023, 3, 12, 2, 30)
CLOCKS_BACK = datetime(2023, 11, 5, 1, 30)

EDGE_CASE_ROWS = {
    "yellow_trips": [
        {"file_year": 2023, "file_month": 5},
        make_yellow_row(CLOCKS_FORWARD, 3600),
        make_yellow_row(CLOCKS_BACK, 3600, vendorid=6),
        make_yellow_row(datetime(1969, 12, 31, 23, 59, 59, 500_000), 61),
        make_yellow_row(datetime(2024, 12, 31, 23, 59, 59, 999_999), 18_000),
        make_yellow_row(at(microseconds=900_000), 59.2),
        make_yellow_row(at(microseconds=1), 360, vendorid=6),
        make_yellow_row(at(minutes=1), 360.000001, vendorid=6),
        make_yellow_row(tip_amount=NAN, passenger_count=-INFINITY),
        make_yellow_row(tip_amount=None, vendorid=None),
        make_yellow_row(total_amount=-11.0, file_month=2),
        make_yellow_row(at(hours=1), trip_distance=1e39),
        make_yellow_row(at(hours=2), pulocationid=2**40),
        make_yellow_row(extra=NAN, tolls_amount=0.0, file_month=3),
        make_yellow_row(file_year=2021),
    ],
    "green_trips": [
        {"file_year": 2023, "file_month": 11},
        make_green_row(CLOCKS_FORWARD, file_month=8),
        make_green_row(
            lpep_pickup_datetime="2023-05-01T12:00:00+05:30",
            fare_amount=" 1.25e1 ",
            pulocationid="263.9",
        ),
        make_green_row(
            lpep_pickup_datetime="2023-05-01 12:01",
            tip_amount="1f",
            passenger_count="-0.9",
        ),
        make_green_row(lpep_pickup_datetime="2023-05-01 24:00:00"),
        make_green_row(at(hours=1), fare_amount="١٢", dolocationid="0x10"),
    ],
    "fhv_trips": [
        {"file_year": 2023, "file_month": 5},
        *(
            make_fhv_row(base, at(minutes=n))
            for n, base in enumerate(
                ["", " ", "\u00a0k1 ", "K1", "é1", "\U0001f695", None]
            )
        ),
        *(make_fhv_row(base, at(days=1)) for base in ["\U0001f695", "￮", None]),
        make_fhv_row("K2", datetime(2023, 12, 31, 23, 59, 59), 18_000),
        make_fhv_row("K2", datetime(2024, 1, 1, 5, 59, 59)),
        make_fhv_row("K2", datetime(2024, 1, 1, 11, 59, 59, 1)),
        make_fhv_row("K3", CLOCKS_FORWARD),
        make_fhv_row("K3", CLOCKS_FORWARD + timedelta(hours=6, minutes=1)),
    ],
    "yellow_reissues": [
        make_yellow_row(extra=NAN, tolls_amount=-0.0, file_month=3),
        make_yellow_row(fare_amount=0.0, file_year=2021),
        make_yellow_row(file_year=2024, file_month=6),
    ],
}
