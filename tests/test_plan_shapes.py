"""Tests for physical plan properties that matter at scale but don't show in results on small datasets."""

import re

import pytest
from curbflow.operators import frames
from curbflow.plans.cleaning import clean_trips
from curbflow.plans.gold import fare_profile
from curbflow.plans.inputs import read_clean_trips, read_typed_trips
from curbflow.quality.losses import find_key_collisions, parse_profile
from curbflow.registry import discover_queries
from curbflow.streaming.monitors import SEEN_TRIPS
from tests.rows import at, source, make_trip, create_trips_df, values


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's plan as text, with AQE and automatic broadcast joins disabled."""
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    yield explain
    for key in conf_overrides:
        spark.conf.unset(key)


def count_shuffles(plan_text):
    return len(re.findall(r"[+:]- Exchange ", plan_text))


def test_cleaning_shuffles_once_after_map_side_deduplication(spark, data_dir, plan):
    plan_text = plan(read_clean_trips(spark, data_dir))
    assert count_shuffles(plan_text) == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_text)


def test_key_collisions_use_two_shuffles_with_partial_aggregation(
    spark, data_dir, plan
):
    plan_text = plan(find_key_collisions(read_typed_trips(spark, data_dir)))
    assert (
        count_shuffles(plan_text)
        == len(re.findall(r"Exchange .*\n.*Aggregate.*partial_", plan_text))
        == 2
    )


def test_validation_does_not_reparse_columns(spark, data_dir, plan):
    typed_plan = plan(read_typed_trips(spark, data_dir))
    clean_plan = plan(read_clean_trips(spark, data_dir))
    assert clean_plan.count("RLIKE") == typed_plan.count("RLIKE") > 0


def test_unused_tables_and_columns_are_pruned(spark, data_dir, plan):
    plan_text = plan(
        fare_profile(clean_trips(read_typed_trips(spark, data_dir), fare_profile.needs))
    )
    assert plan_text.count("FileScan") == 2
    assert not re.search("passenger_count|vendorid|fhv_trips", plan_text)


def test_late_trips_in_large_batch_do_not_shuffle_historical_months(
    spark, warehouse, plan, monkeypatch
):
    def create_keys_df(*days):
        return create_trips_df(
            spark, *(make_trip(at(days=day)) for day in days)
        ).select(*SEEN_TRIPS.key)

    table = warehouse[SEEN_TRIPS]
    table.append(create_keys_df(-70, -40, -10, -9))
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 3)
    with table.unseen(create_keys_df(-70, -69, -40, -39, -8, *range(20))) as new_df:
        assert count_shuffles(plan(new_df)) == 0
        assert values(new_df, "pickup_at") == [
            at(days=day) for day in (-69, -39, -8, *range(20))
        ]


@pytest.mark.parametrize(
    "name",
    ["trips_with_boroughs", "route_fare_outliers", "base_estimated_revenue_rank"],
)
def test_zone_and_route_joins_are_broadcast(spark, data_dir, plan, name):
    assert set(
        re.findall(r"\w+Join", plan(discover_queries()[name](spark, data_dir)))
    ) == {"BroadcastHashJoin"}


@pytest.mark.parametrize(
    "name",
    [
        "borough_dashboard_cube",
        "cleaning_funnel",
        "dedup_collisions",
        "peak_concurrent_trips",
        "route_fare_outliers",
        "stratified_trip_sample",
        "zone_hourly_series",
        "zone_net_flow",
    ],
)
def test_reports_scan_once_without_python_udfs_or_cross_joins(
    spark, data_dir, plan, name
):
    plan_text = plan(discover_queries()[name](spark, data_dir))
    assert len(re.findall(r"FileScan.*yellow_trips", plan_text)) == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_text)
