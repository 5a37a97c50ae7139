"""Tests for the command-line interface."""

import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbflow.cli import main
from curbflow.tables import CLEAN_TRIPS, ZONE_DEMAND
from tests.rows import (
    at,
    make_fhv_row,
    make_green_row,
    write_landing_file,
    values,
    make_yellow_row,
)


def test_cli_lists_and_runs_queries(spark, data_dir, capsys):
    assert main(["list"]) == 0
    assert main(["query", "silver_row_distribution", data_dir]) == 0
    output = capsys.readouterr().out
    assert "cleaning_funnel: Follow each file" in output and "|yellow" in output


def test_stream_ingests_files_once_despite_schema_drift_and_retries_corrupt_files(
    spark, warehouse, tmp_path
):
    landing = tmp_path / "landing"
    path_args = ["--landing", str(landing), "--warehouse", str(warehouse.root)]

    def run_stream():
        assert main(["stream", CLEAN_TRIPS.name, ZONE_DEMAND.name, *path_args]) == 0
        return values(warehouse[ZONE_DEMAND].read(), "trip_count", "avg_fare")

    assert run_stream() == []
    write_landing_file(
        spark, landing, "yellow", "2023-05", make_yellow_row(), make_yellow_row()
    )
    # Simulate a corrupt download with synthetic bytes.
    (landing / "green_tripdata_2023-05.parquet").write_bytes(b"<html>not found</html>")
    assert run_stream() == [(1, 10)]

    write_landing_file(
        spark, landing, "green", "2023-05", make_green_row(fare_amount="20")
    )
    drifted_columns = {
        name.upper().replace("_", " "): [str(value)]
        for name, value in make_yellow_row(fare_amount=60.0).items()
    }
    pq.write_table(
        pa.table(drifted_columns), landing / "yellow_tripdata_2023-06.parquet"
    )
    assert run_stream() == run_stream() == [(3, 30)]
    assert values(warehouse[CLEAN_TRIPS].read(), "file_month", "fare_amount") == [
        (5, 10),
        (5, 20),
        (6, 60),
    ]

    for command in ("refresh", "reload"):
        with pytest.raises(RuntimeError, match="second time"):
            main([command, "--years", "2023", *path_args])


def test_refresh_without_input_exits_with_error_message(spark, warehouse, tmp_path):
    with pytest.raises(SystemExit, match="None of the requested"):
        main(
            [
                "refresh",
                "--landing",
                str(tmp_path),
                "--years",
                "2023",
                "--warehouse",
                str(warehouse.root),
            ]
        )


def test_query_rejects_unknown_setting(spark, data_dir):
    with pytest.raises(SystemExit, match="no setting night"):
        main(["query", "top_bases_on_date", data_dir, "--set", "night", "2023-05-01"])


def test_inspect_reports_file_status_and_schema_drift(spark, tmp_path, capsys):
    write_landing_file(
        spark,
        tmp_path,
        "fhv",
        "2023-05",
        *(make_fhv_row(pickup=at(days=day)) for day in range(31))
    )
    pq.write_table(
        pa.table({"PULocationID": [7]}), tmp_path / "fhv_tripdata_2023-07.parquet"
    )
    # Simulate a corrupt download with synthetic bytes.
    (tmp_path / "fhv_tripdata_2023-06.parquet").write_bytes(b"<html>not found</html>")

    assert main(["inspect", "--landing", str(tmp_path), "--years", "2023"]) == 0
    output = capsys.readouterr().out.replace(" ", "")
    statuses = dict(re.findall(r"fhv_tripdata_2023-(0[4-7])\.parquet\|(\w+)", output))
    assert statuses == {"04": "missing", "06": "unreadable", "07": "ok"}
    assert (
        "|fhv|2023|7|pulocationid|retyped|pulocationid|double|PULocationID|bigint|"
        in output
    )
