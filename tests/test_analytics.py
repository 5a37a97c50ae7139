"""Brute-force checks of reports without a SQL definition, and edge cases for the other reports."""

import heapq
import math
from collections import defaultdict
from datetime import datetime
from statistics import median_low

import numpy as np
import pandas as pd
import pytest

from curbflow.analytics import (
    bases,
    boroughs,
    fleet,
    network,
    queries,
    revenue,
    routes,
    sampling,
    surge,
)
from curbflow.layouts import CAB_SLOT_KEY, ROUTE_KEY, SILVER_KEY, TRIP_COLUMNS
from curbflow.operators.frames import create_local_df
from tests.comparison import assert_same_rows
from tests.rows import BASE_TIME, at, ride, make_trip, create_trips_df, values


def make_route_trips(origin, destination, seconds=600, count=1):
    return [
        make_trip(seconds=seconds, pickup_zone_id=origin, dropoff_zone_id=destination)
    ] * count


def test_route_adjusted_surge_matches_trip_level_fit(spark, data_dir, clean):
    trips = clean[clean.cab_type != "fhv"].assign(factor=1.0)
    for _ in range(10):
        by_route = trips.groupby(["cab_type", *ROUTE_KEY])
        trips["price"] = by_route.fare_amount.transform(
            "sum"
        ) / by_route.factor.transform("sum")
        by_slot = trips.groupby(list(CAB_SLOT_KEY))
        trips["factor"] = by_slot.fare_amount.transform(
            "sum"
        ) / by_slot.price.transform("sum")
    trips["raw"] = trips.fare_amount / trips.groupby("cab_type").fare_amount.transform(
        "mean"
    )
    expected = trips.groupby(list(CAB_SLOT_KEY)).agg(
        n=("raw", "size"), raw=("raw", "mean"), factor=("factor", "first")
    )

    actual = (
        queries.route_adjusted_surge(spark, data_dir)
        .toPandas()
        .set_index(list(CAB_SLOT_KEY))
        .sort_index()
    )
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_flow_importance_converges_to_pagerank_fixed_point(spark, data_dir, clean):
    zones = (
        queries.zone_flow_importance(spark, data_dir).toPandas().set_index("zone_id")
    )
    contributions = clean.pickup_zone_id.map(zones.importance / zones.departures)
    damped_inflow = 0.85 * contributions.groupby(clean.dropoff_zone_id).sum().reindex(
        zones.index, fill_value=0
    )
    np.testing.assert_allclose(
        zones.importance,
        damped_inflow + (1 - damped_inflow.sum()) / len(zones),
        rtol=1e-10,
    )
    assert (
        zones.arrivals[zones.arrivals > 0].to_dict()
        == clean.dropoff_zone_id.value_counts().to_dict()
    )


def test_flow_importance_redistributes_rank_from_dangling_zones(spark):
    actual = values(
        network.flow_importance(
            create_trips_df(spark, *make_route_trips(5, 9, count=2))
        ),
        "*",
    )
    assert actual == [
        (5, 2, 0, pytest.approx(1 / 2.85)),
        (9, 0, 2, pytest.approx(1.85 / 2.85)),
    ]


def test_travel_times_match_dijkstra(spark, data_dir, clean):
    graph = defaultdict(dict)
    for (start, end), minutes in (
        clean.groupby(list(ROUTE_KEY)).trip_duration_min.agg(list).items()
    ):
        if start != end and len(minutes) >= 3:
            graph[start][end] = round(median_low(minutes) * 60)
    expected = []
    for start in list(graph):
        shortest, heap = {}, [(0, 0, start)]
        while heap:
            seconds, hops, zone = heapq.heappop(heap)
            if zone not in shortest:
                shortest[zone] = (seconds, hops)
                for neighbor, weight in graph[zone].items():
                    if neighbor not in shortest:
                        heapq.heappush(heap, (seconds + weight, hops + 1, neighbor))
        expected += [
            (start, end, *shortest[end], graph[start].get(end))
            for end in shortest
            if end != start
        ]
    assert values(queries.zone_travel_times(spark, data_dir), "*") == sorted(expected)


def test_travel_times_prefer_fewer_hops_and_skip_rare_routes(spark):
    rows = [
        *make_route_trips(1, 2, 100, 3),
        *make_route_trips(2, 3, 200, 3),
        *make_route_trips(1, 3, 300, 3),
        *make_route_trips(3, 4, 60, 2),
        *make_route_trips(1, 1, 60, 3),
    ]
    assert values(network.travel_times(create_trips_df(spark, *rows)), "*") == [
        (1, 2, 100, 1, 100),
        (1, 3, 300, 1, 300),
        (2, 3, 200, 1, 200),
    ]


def test_isolated_zone_forms_its_own_catchment(spark):
    rows = [
        *make_route_trips(7, 7, count=2),
        *make_route_trips(5, 3),
        *make_route_trips(5, 4),
        *make_route_trips(2, 5),
    ]
    assert values(network.catchments(create_trips_df(spark, *rows)), "*") == [
        (2, 5, 2, 3, 3),
        (3, None, 2, 3, 3),
        (4, None, 4, 1, 0),
        (5, 3, 2, 3, 3),
        (7, None, 7, 1, 2),
    ]


def test_fare_quantiles_are_within_rank_error_bound(spark):
    size = 100_000
    permuted_fare_expr = f"float(id * 7919 % {size}) AS fare_amount"
    fares = spark.range(size).selectExpr(
        "'green' AS cab_type", "1 AS pickup_zone_id", permuted_fare_expr
    )
    actual = revenue.estimate_fare_quantiles(fares).first()
    assert actual.trip_count == size
    assert actual[3:] == pytest.approx(
        [0.5 * size, 0.9 * size, 0.99 * size], abs=0.001 * size + 1
    )


def test_fare_quantiles_cover_every_zone(spark, data_dir, clean):
    fares_by_group = dict(
        list(
            clean[clean.cab_type != "fhv"]
            .groupby(["cab_type", "pickup_zone_id"])
            .fare_amount
        )
    )
    actual = queries.approx_fare_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.trip_count for row in actual} == {
        group: len(fares) for group, fares in fares_by_group.items()
    }
    for row in actual:
        fares = fares_by_group[row[:2]]
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert (fares < estimate).sum() <= (q + 0.001) * len(fares) + 1
            assert (fares <= estimate).sum() >= (q - 0.001) * len(fares) - 1


def test_approx_route_coverage_is_close_to_exact_counts(spark, data_dir, clean):
    rides = clean[clean.dispatching_base_num.notna()]
    rides = rides.assign(route=rides.pickup_zone_id * 1000 + rides.dropoff_zone_id)
    rides = pd.concat(
        [
            rides.assign(month=rides.pickup_at.dt.strftime("%Y-%m")),
            rides.assign(month="ALL"),
        ]
    )
    expected = rides.groupby(["dispatching_base_num", "month"]).route.agg(
        ["size", "nunique"]
    )

    actual = queries.approx_base_coverage(spark, data_dir).collect()
    assert {row[:2]: row.trip_count for row in actual} == expected["size"].to_dict()
    assert {row[:2]: row.route_count for row in actual} == pytest.approx(
        expected["nunique"].to_dict(), rel=0.05, abs=2
    )


def test_stratified_sample_is_unbiased_and_weights_sum_to_trip_count(
    spark, data_dir, clean, clean_table
):
    sample_df = queries.stratified_trip_sample(spark, data_dir)
    strata = clean.groupby(["cab_type", "pickup_zone_id"]).pickup_at
    population = clean.assign(n=strata.transform("size"), place=strata.rank())
    sample = sample_df.toPandas().merge(
        population[[*SILVER_KEY, "n", "place"]], validate="1:1"
    )

    assert (
        sample.groupby(["cab_type", "pickup_zone_id"]).size().to_dict()
        == strata.size().clip(upper=20).to_dict()
    )
    assert (sample.stratum_trips == sample.n).all()
    assert sample.sample_weight.sum() == pytest.approx(len(clean))
    assert ((sample.place - 0.5) / sample.n).mean() == pytest.approx(
        0.5, abs=1 / math.sqrt(len(sample))
    )
    assert (
        sample_df.select(*TRIP_COLUMNS)
        .exceptAll(spark.createDataFrame(clean_table, create_trips_df(spark).schema))
        .isEmpty()
    )


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark):
    trips = create_trips_df(spark, *(make_trip(at(minutes=n)) for n in range(200)))
    sample = sampling.stratified_sample(trips)
    assert_same_rows(sampling.stratified_sample(trips.repartition(5)), sample)
    assert values(sampling.stratified_sample(trips, seed=1), "pickup_at") != values(
        sample, "pickup_at"
    )


def test_peak_concurrency_spans_midnight_and_orders_dropoffs_before_pickups(spark):
    midnight = datetime(2023, 5, 2)
    rows = [
        make_trip(at(hours=9), 18_000),
        make_trip(at(hours=11), 3600),
        make_trip(midnight),
        make_trip(at(hours=13)),
        make_trip(at(hours=14)),
    ]
    assert values(
        fleet.compute_peak_concurrency(create_trips_df(spark, *rows)),
        "trip_count",
        "peak_trips",
        "peak_at",
    ) == [
        (2, 2, at(hours=11)),
        (3, 2, midnight),
    ]


def test_pickup_waits_span_midnight_and_max_wait_is_inclusive(spark):
    late_evening = at(hours=11, minutes=20)
    arrivals = [
        make_trip(late_evening, pickup_zone_id=100 + zone, dropoff_zone_id=zone)
        for zone in (5, 6, 7)
    ]
    waits = {5: 3600, 6: 3601, 7: 0}
    departures = [
        make_trip(at(hours=11.5, seconds=wait), pickup_zone_id=zone)
        for zone, wait in waits.items()
    ]
    actual = fleet.compute_pickup_waits(
        create_trips_df(
            spark, *arrivals, *departures, ride("K1", at(hours=11.6), pickup_zone_id=6)
        )
    )
    assert values(actual.where("zone_id > 2").drop("cab_type"), "*") == [
        (5, 23, 1, 1, 60, 60),
        (6, 23, 1, 0, None, 60),
        (7, 23, 1, 1, 0, 0),
    ]


def test_pickup_matches_only_one_dropoff_even_when_resent(spark):
    arrivals = [
        make_trip(pickup_zone_id=100 + i, dropoff_zone_id=5) for i in range(100)
    ]
    pickups = [
        make_trip(at(minutes=20), pickup_zone_id=5, file_month=month)
        for month in (5, 6)
    ]
    actual = fleet.compute_pickup_waits(
        create_trips_df(spark, *arrivals, *pickups)
    ).where("zone_id = 5")
    assert values(
        actual, "dropoffs", "followed_dropoffs", "avg_wait_min", "avg_idle_min"
    ) == [(100, 1, 10, 59.5)]


def test_pickup_waits_match_lifo_simulation(spark):
    rng = np.random.default_rng(0)
    intervals = set(
        zip(rng.integers(600, 900, 400).tolist(), rng.integers(1, 40, 400).tolist())
    )
    stack, waits = [], []
    for minute, is_pickup in sorted(
        event
        for start, duration in intervals
        for event in ((start, True), (start + duration, False))
    ):
        if not is_pickup:
            stack.append(minute)
        elif stack and minute - stack[-1] <= 5:
            waits.append(minute - stack.pop())
    trips = create_trips_df(
        spark,
        *(
            make_trip(at(minutes=start), 60 * duration, dropoff_zone_id=1)
            for start, duration in intervals
        ),
    )
    agg_exprs = (
        "sum(dropoffs)",
        "sum(followed_dropoffs)",
        "round(sum(followed_dropoffs * avg_wait_min))",
    )
    assert values(fleet.compute_pickup_waits(trips, 5), *agg_exprs) == [
        (len(intervals), len(waits), sum(waits))
    ]


def test_pooling_max_wait_is_inclusive_and_duplicates_are_ignored(spark):
    across_hour_boundary = [make_trip(at(minutes=-1)), ride("K1", at(minutes=4))]
    beyond_max_wait = [
        make_trip(at(hours=2)),
        make_trip(at(hours=2, minutes=5, microseconds=1)),
    ]
    unmatched = [
        make_trip(at(hours=3)),
        make_trip(at(hours=3), file_month=6),
        make_trip(at(hours=3), dropoff_zone_id=3),
    ]
    actual = fleet.compute_pooling_potential(
        create_trips_df(spark, *across_hour_boundary, *beyond_max_wait, *unmatched)
    )
    assert values(actual, "hour_of_day", "trip_count", "poolable_trips") == [
        (11, 1, 1),
        (12, 1, 1),
        (14, 2, 0),
        (15, 2, 0),
    ]


def test_estimated_revenue_falls_back_from_route_to_zone_to_city_to_zero(spark):
    totals = [(1, 2, 10.0), (1, 2, 20.0), (1, 3, 30.0), (4, 4, 40.0), (4, 4, 50.0)]
    cab_trips = [
        make_trip(
            pickup_zone_id=origin, dropoff_zone_id=destination, total_amount=total
        )
        for origin, destination, total in totals
    ]
    rides = [
        ride("route"),
        ride("zone", dropoff_zone_id=9),
        ride("city", pickup_zone_id=9),
    ]
    columns = (
        "estimated_revenue",
        "dispatching_base_num",
        "route_priced_trips",
        "revenue_rank",
    )
    assert values(
        bases.estimated_revenue(create_trips_df(spark, *cab_trips, *rides)), *columns
    ) == [
        (10, "route", 1, 3),
        (20, "zone", 0, 2),
        (30, "city", 0, 1),
    ]
    assert (
        values(
            bases.estimated_revenue(create_trips_df(spark, *rides)),
            "estimated_revenue",
            "revenue_rank",
        )
        == [(0, 1)] * 3
    )


def test_any_deviating_fare_is_an_outlier_when_iqr_is_zero(spark):
    low_volume_trips = [
        *make_route_trips(1, 3, count=6),
        make_trip(dropoff_zone_id=3, fare_amount=99.0),
    ]
    rows = [
        *make_route_trips(1, 2, count=7),
        make_trip(fare_amount=10.01),
        *low_volume_trips,
    ]
    assert values(
        routes.find_fare_outliers(create_trips_df(spark, *rows)),
        "double(fare)",
        "lower_quartile",
    ) == [(10.01, 10)]


def test_join_with_malformed_lookup_does_not_drop_or_duplicate_trips(spark):
    zones = [
        (1, "North", "Pier"),
        (1, "North", "Pier"),
        (2, None, "Hill"),
        (2**40, "South", None),
    ]
    lookup = create_local_df(
        spark, zones, "locationid bigint, borough string, zone_name string"
    )
    joined = boroughs.join_zone_names(
        create_trips_df(spark, make_trip(), make_trip(dropoff_zone_id=3)), lookup
    )
    assert values(
        joined, "pickup_at", "pickup_borough", "dropoff_borough", "dropoff_zone_name"
    ) == [
        (BASE_TIME, "North", "Unknown", None),
        (BASE_TIME, "North", "Unknown", "Hill"),
    ]


def test_top_n_queries_return_sorted_rows(spark, data_dir):
    zones = [
        (-row.avg_trips, row.pickup_zone_id)
        for row in queries.monday_rush_top_zones(spark, data_dir).collect()
    ]
    hours = [
        (-row.surge_index, row.hour_of_day)
        for row in queries.friday_yellow_surge(spark, data_dir).collect()
    ]
    ranks = [
        (row.revenue_rank, row[0])
        for row in queries.top_bases_on_date(spark, data_dir).collect()
    ]
    assert (zones, hours, ranks) == (sorted(zones), sorted(hours), sorted(ranks))


@pytest.mark.parametrize(
    "report",
    [
        network.flow_importance,
        network.travel_times,
        network.catchments,
        surge.route_adjusted,
        bases.estimated_revenue,
    ],
)
def test_empty_input_returns_empty_result_with_same_schema(spark, report):
    actual = report(create_trips_df(spark))
    assert (
        actual.isEmpty()
        and actual.dtypes
        == report(create_trips_df(spark, *make_route_trips(1, 2, count=3))).dtypes
    )
