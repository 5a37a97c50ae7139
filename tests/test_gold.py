"""Tests for gold table aggregations, incremental loads and rebuilds."""

import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from curbflow.plans.gold import (
    ROLLUPS,
    base_rank,
    fare_profile,
    rebuild_table,
    zone_demand,
)
from curbflow.plans.incremental import add_load
from curbflow.sources.warehouse import Table
from curbflow.tables import ZONE_DEMAND
from tests.comparison import assert_same_rows
from tests.rows import at, ride, make_trip, create_trips_df, values


def exact_mean(numbers, scale):
    mean = sum(Fraction(float(number)) for number in numbers) / len(numbers)
    unscaled = math.floor(abs(mean) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if mean >= 0 else -unscaled).scaleb(-scale)


def test_means_match_exact_rational_arithmetic(spark):
    rng = random.Random(7)
    amounts = {
        zone: np.float32(
            [
                (rng.randint(800, 1599) / 100, rng.randint(-200, 300) / 100)
                for _ in range(2 + zone % 3)
            ]
        )
        for zone in range(1, 264)
    }
    rows = [
        make_trip(pickup_zone_id=zone, fare_amount=float(fare), tip_amount=float(tip))
        for zone, pairs in amounts.items()
        for fare, tip in pairs
    ]
    assert values(
        zone_demand(create_trips_df(spark, *rows)),
        "pickup_zone_id",
        "avg_fare",
        "avg_tip_pct",
    ) == [
        (zone, exact_mean(pairs[:, 0], 2), exact_mean(pairs[:, 1] / pairs[:, 0], 4))
        for zone, pairs in amounts.items()
    ]


def test_undefined_or_overflowing_means_are_null(spark):
    rows = [
        make_trip(fare_amount=1e8, tip_amount=None),
        make_trip(pickup_zone_id=2, fare_amount=0.01, tip_amount=3e38),
    ]
    assert values(
        zone_demand(create_trips_df(spark, *rows)),
        "pickup_zone_id",
        "avg_fare",
        "avg_tip_pct",
    ) == [
        (1, None, None),
        (2, Decimal("0.01"), None),
    ]


def test_fare_profile_uses_trip_weighted_surge_baseline_and_rounds_half_up(spark):
    sunday = datetime(2023, 1, 1, 8)
    rows = [
        make_trip(sunday, 6789, fare_amount=40.0),
        make_trip(),
        make_trip(),
        make_trip(cab_type="green"),
        ride("K1"),
    ]
    assert values(
        fare_profile(create_trips_df(spark, *rows)),
        "cab_type",
        "day_of_week",
        "avg_duration_min",
        "surge_index",
    ) == [
        ("green", 1, 10, 1),
        ("yellow", 0, Decimal("113.2"), 2),
        ("yellow", 1, 10, Decimal("0.5")),
    ]


def test_base_rank_uses_unnormalized_codes_and_leaves_gaps_after_ties(spark):
    rows = [ride(base) for base in ("K1", "K1", "K1 ", "K1 ", "", None)]
    ranks = base_rank(create_trips_df(spark, *rows, make_trip()))
    assert values(
        ranks, "dispatching_base_num", "revenue_rank", "total_revenue", "avg_fare"
    ) == [
        ("", 3, 0, 0),
        ("K1", 1, 0, 0),
        ("K1 ", 1, 0, 0),
    ]


LOAD_BATCHES = [
    [
        make_trip(tip_amount=None),
        make_trip(at(hours=1)),
        make_trip(at(days=365)),
        ride("K1"),
        ride("K1", at(days=1)),
    ],
    [make_trip(fare_amount=10.01), ride("K2"), ride("K2", at(hours=1))],
]


@pytest.mark.parametrize("rollup", ROLLUPS, ids=lambda rollup: rollup.table.name)
@pytest.mark.parametrize("order", [(0, 1, 1, 0), (1, 0)], ids=["repeated", "reversed"])
def test_incremental_loads_match_full_build(spark, warehouse, rollup, order):
    for load_id in order:
        add_load(
            warehouse, rollup, create_trips_df(spark, *LOAD_BATCHES[load_id]), load_id
        )
    assert_same_rows(
        warehouse[rollup.table].read(),
        rollup(create_trips_df(spark, *LOAD_BATCHES[0], *LOAD_BATCHES[1])),
    )


def test_retry_completes_interrupted_load(spark, warehouse, monkeypatch):
    def fail_upsert(*_):
        raise OSError("made-up failure")

    add_load(warehouse, zone_demand, create_trips_df(spark, *LOAD_BATCHES[0]), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "upsert", fail_upsert)
        add_load(warehouse, zone_demand, create_trips_df(spark, *LOAD_BATCHES[1]), 1)
    add_load(warehouse, zone_demand, create_trips_df(spark, *LOAD_BATCHES[1]), 1)
    assert_same_rows(
        warehouse[ZONE_DEMAND].read(),
        zone_demand(create_trips_df(spark, *LOAD_BATCHES[0], *LOAD_BATCHES[1])),
    )


def test_load_rewrites_only_affected_year_partitions(spark, warehouse):
    add_load(warehouse, zone_demand, create_trips_df(spark, *LOAD_BATCHES[0]), 0)
    unaffected_files = {
        file
        for file in warehouse[ZONE_DEMAND].read().inputFiles()
        if "trip_year=2024" in file
    }
    add_load(warehouse, zone_demand, create_trips_df(spark, *LOAD_BATCHES[1]), 1)
    assert unaffected_files and unaffected_files <= set(
        warehouse[ZONE_DEMAND].read().inputFiles()
    )


def test_rebuild_deletes_stale_keys_and_returns_changes(spark, warehouse):
    table = warehouse[ZONE_DEMAND]
    unchanged_trip = make_trip(tip_amount=None)
    only_trip_in_partition = make_trip(at(days=365), pickup_zone_id=3)
    table.upsert(
        zone_demand(
            create_trips_df(
                spark,
                unchanged_trip,
                make_trip(pickup_zone_id=2),
                only_trip_in_partition,
            )
        )
    )

    snapshot = zone_demand(
        create_trips_df(
            spark,
            unchanged_trip,
            make_trip(pickup_zone_id=2, tip_amount=None),
            make_trip(pickup_zone_id=4),
        )
    )
    changes = rebuild_table(table, snapshot)
    assert values(changes, "pickup_zone_id", "change_type") == [
        (2, "update"),
        (3, "delete"),
        (4, "insert"),
    ]
    assert_same_rows(table.read(), snapshot)
    assert rebuild_table(table, snapshot).isEmpty()
