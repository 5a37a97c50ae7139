"""Boundary tests for reports, using small inputs and hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from curbflow.analytics import bases, boroughs, demand, fleet, revenue, routes, surge
from curbflow.layouts import CAB_TYPES, TRIP_COLUMNS
from curbflow.models.demand import seasonal_backtest
from curbflow.operators.frames import create_local_df
from curbflow.periods import Period
from curbflow.quality import losses, source_files
from curbflow.quality.queries import violation_samples
from tests.rows import (
    NAN,
    BASE_TIME,
    at,
    create_df,
    ride,
    source,
    make_trip,
    create_trips_df,
    values,
    make_yellow_row,
)


def offset_date(days: int) -> date:
    """Return the date `days` days after BASE_TIME. Day 0 is a Monday."""
    return BASE_TIME.date() + timedelta(days=days)


def create_zone_demand_df(spark, *rows):
    """Create a zone demand DataFrame from (zone, day offset, hour, trip count) tuples."""
    dated_rows = [(zone, offset_date(day), *rest) for zone, day, *rest in rows]
    return create_local_df(
        spark,
        dated_rows,
        "pickup_zone_id int, trip_date date, hour_of_day int, trip_count bigint",
    )


def create_daily_ranking_df(spark, *rows):
    """Create a daily ranking DataFrame from (base, day offset, trip count, rank) tuples."""
    dated_rows = [(base, offset_date(day), *rest) for base, day, *rest in rows]
    return create_local_df(
        spark,
        dated_rows,
        "dispatching_base_num string, trip_date date, trip_count bigint, revenue_rank int",
    )


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


@pytest.fixture
def lookup(spark):
    zones = [(1, "North", "Pier"), (2, "North", "Mill"), (3, "South", "Gate")]
    return create_local_df(
        spark, zones, "locationid bigint, borough string, zone_name string"
    )


def test_demand_consistency_includes_empty_days_and_period_bounds(spark):
    demand_df = create_zone_demand_df(
        spark,
        (1, 0, 8, 1),
        (1, 3, 8, 3),
        (1, 4, 8, 99),
        (2, 1, 8, 4),
        *((3, n, 8, 1) for n in range(-1, 3)),
    )
    actual = demand.compute_demand_consistency(
        demand_df, Period(offset_date(0), offset_date(3))
    )
    assert values(
        actual,
        "pickup_zone_id",
        "active_days",
        "mean_trips",
        "stddev_trips",
        "demand_rank",
    ) == approx_rows(
        (1, 2, 1, math.sqrt(1.5), 1),
        (2, 1, 1, math.sqrt(3), 1),
        (3, 3, 0.75, math.sqrt(3) / 4, 3),
    )


def test_hourly_series_zero_fills_leading_interior_and_trailing_gaps(spark):
    actual = demand.build_hourly_series(
        create_zone_demand_df(spark, (1, 1, 0, 2), (1, 3, 23, 5), (2, 5, 0, 1)),
        Period(offset_date(0), offset_date(4)),
    )
    daily_rows = values(
        actual, "trip_date", "hourly_trips[0]", "hourly_trips[23]", "day_trips"
    )
    assert daily_rows == [
        (offset_date(0), 0, 0, 0),
        (offset_date(1), 2, 0, 2),
        (offset_date(2), 0, 0, 0),
        (offset_date(3), 0, 5, 5),
        (offset_date(4), 0, 0, 0),
    ]


def test_forecast_features_look_back_exactly_168_hours(spark):
    history = [
        (1, -1, 23, 1000),
        (1, 0, 0, 100),
        (1, 6, 0, 60),
        (1, 6, 23, 8),
        (2, 6, 23, 3),
    ]
    actual = demand.build_forecast_features(
        create_zone_demand_df(spark, *history, (1, 7, 0, 7))
    ).filter("trip_count = 7")
    assert values(
        actual, "lag_1h", "lag_24h", "lag_168h", "mean_prev_168h", "city_prev_hour"
    ) == [(8, 60, 100, 1, 11)]


def test_anomaly_score_threshold_is_inclusive(spark):
    history = [(zone, 7 * week, 0, 9) for zone in (1, 2, 3, 4) for week in range(4)]
    demand_df = create_zone_demand_df(
        spark, *history, (1, 28, 0, 18), (2, 28, 0, 17), (4, 28, 0, 1), (5, 28, 0, 3)
    )
    actual = demand.detect_anomalies(demand_df, Period(offset_date(0), offset_date(28)))
    assert values(actual, "pickup_zone_id", "score", "direction") == [
        (1, 3, "spike"),
        (3, -3, "drop"),
        (5, 3, "spike"),
    ]


def test_monthly_growth_spans_year_boundary_but_not_missing_months(spark):
    january = [
        make_trip(datetime(2023, 1, 1)),
        *[ride("K1", datetime(2023, 1, 31))] * 3,
    ]
    actual = demand.compute_monthly_growth(
        create_trips_df(
            spark,
            make_trip(datetime(2022, 12, 31)),
            *january,
            make_trip(datetime(2023, 3, 1)),
        )
    )
    expected = [(1, 0.75, 1, 3), (3, 0, 0, None), (12, 0, 0, None)]
    assert (
        values(actual, "month(month_start)", "fhv_share", "previous_trips", "growth")
        == expected
    )


def test_backtest_averages_errors_over_all_hours(spark):
    actual = seasonal_backtest(
        create_zone_demand_df(spark, (1, 0, 5, 16), (1, 28, 6, 3), (2, 0, 5, 4)),
        Period(offset_date(0), offset_date(28)),
    )
    assert values(actual, "*") == approx_rows(
        (1, 3, 7 / 24, math.sqrt(25 / 24), 1 / 24)
    )


def test_running_net_flow_resets_at_midnight(spark):
    trips = create_trips_df(
        spark, make_trip(), make_trip(at(hours=11, minutes=50), dropoff_zone_id=1)
    )
    actual = fleet.compute_net_flow(trips).filter("zone_id = 1")
    assert values(actual, "day_of_week", "hour_of_day", "running_net") == [
        (1, 12, -1),
        (1, 23, -2),
        (2, 0, 1),
    ]


def test_flow_shares_sum_to_one_per_origin_and_cab_type(spark, lookup):
    rows = [
        make_trip(),
        make_trip(seconds=60, fare_amount=4.0),
        make_trip(seconds=60, fare_amount=4.0),
        make_trip(dropoff_zone_id=3),
    ]
    assert values(
        boroughs.compute_flow_matrix(create_trips_df(spark, *rows, ride("K1")), lookup),
        "*",
    ) == [
        ("fhv", "North", "North", 1, 1, 10, None),
        ("yellow", "North", "North", 3, 0.75, 4, 6),
        ("yellow", "North", "South", 1, 0.25, 10, 10),
    ]


def test_cube_subtotals_use_distinct_zone_counts_and_trip_weighted_means(spark, lookup):
    trips = create_trips_df(
        spark,
        make_trip(),
        make_trip(at(days=31)),
        ride("K1", seconds=60),
        make_trip(seconds=180, pickup_zone_id=3),
    )
    cube = boroughs.build_dashboard_cube(trips, lookup).filter(
        "cab_type || pickup_month || pickup_hour = 'ALLALLALL'"
    )
    expected = [("ALL", 4, 33, 6, 2), ("North", 3, 22, 7, 1), ("South", 1, 11, 3, 1)]
    assert (
        values(
            cube, "borough", "trip_count", "revenue", "avg_duration_min", "zone_count"
        )
        == expected
    )


def test_traffic_speed_is_lower_median_of_intra_borough_trips(spark, lookup):
    noon_trips = [make_trip(trip_distance=miles) for miles in (1.0, 2.0, 3.0, 60_000.0)]
    trips = create_trips_df(
        spark,
        *noon_trips,
        make_trip(at(hours=1), trip_distance=7.0),
        make_trip(dropoff_zone_id=3),
    )
    actual = boroughs.compute_traffic_speeds(trips, lookup)
    assert values(
        actual, "hour_of_day", "trip_count", "median_mph", "speed_index"
    ) == approx_rows((12, 4, 12, 12 / 18), (13, 1, 42, 42 / 18))


def test_busiest_routes_min_share_is_inclusive(spark):
    trips = create_trips_df(
        spark,
        *[make_trip()] * 9,
        make_trip(dropoff_zone_id=3),
        *[ride("K1")] * 10,
        ride("K1", dropoff_zone_id=3),
    )
    actual = routes.get_busiest_routes(trips, Fraction(1, 10))
    assert values(actual, "cab_type", "dropoff_zone_id", "estimated_trips") == [
        ("fhv", 2, 10),
        ("yellow", 2, 9),
        ("yellow", 3, 1),
    ]


def test_peak_slots_include_ties_at_rank_ten(spark):
    surge_indexes = [*range(20, 11, -1), 5, 5, 4]
    slots = [
        ("yellow", 0, hour, 1, Decimal(surge_index))
        for hour, surge_index in enumerate(surge_indexes)
    ]
    slots.append(("green", 0, 9, 1, Decimal(7)))
    schema = "cab_type string, day_of_week int, hour_of_day int, trip_count bigint, surge_index decimal(18,3)"
    actual = surge.find_peak_slots(create_local_df(spark, slots, schema)).filter(
        "surge_rank > 8"
    )
    assert values(actual, "hour_of_day", "surge_rank", "surge_gap") == [
        (8, 9, None),
        (9, 10, -2),
        (10, 10, None),
    ]


def test_heatmap_baselines_are_trip_weighted_means(spark, lookup):
    trips = create_trips_df(
        spark,
        *[make_trip()] * 3,
        make_trip(at(hours=1), fare_amount=50.0),
        make_trip(pickup_zone_id=3, fare_amount=45.0),
    )
    actual = surge.build_zone_heatmap(trips, lookup)
    assert values(actual, "avg_fare", "zone_surge", "city_surge") == approx_rows(
        (10, 0.5, 0.4), (45, 1, 1.8), (50, 2.5, 2)
    )


def test_predictability_uses_exclusive_surge_threshold_and_requires_five_days(spark):
    five_days = [
        make_trip(at(days=day), fare_amount=fare)
        for day, fare in enumerate((11.0, 12.0, 9.0, 8.0, 10.0))
    ]
    four_days = [make_trip(at(days=day), pickup_zone_id=2) for day in range(4)]
    actual = surge.compute_predictability(
        create_trips_df(spark, *five_days, *four_days)
    )
    assert values(actual, "*") == approx_rows((1, 12, 5, 1, math.sqrt(0.025), 0.2))


def test_flat_fares_inflate_raw_surge_but_not_metered_surge(spark):
    rows = [make_trip(ratecodeid=1), make_trip(ratecodeid=2, fare_amount=70.0)]
    rows += [make_trip(at(hours=1), ratecodeid=1), make_trip(at(hours=2))]
    actual = surge.compute_standard_rate_surge(
        create_df(spark, TRIP_COLUMNS | {"ratecodeid": "int"}, rows)
    )
    assert values(
        actual, "hour_of_day", "metered_trips", "raw_surge", "metered_surge"
    ) == approx_rows((12, 1, 1.6, 1), (13, 1, 0.4, 1), (14, 0, 0.4, None))


def test_peak_windows_end_when_cumulative_share_reaches_eighty_percent(spark):
    totals = {1: 0.5, 2: 0.3, 3: 0.1, 4: 0.1}
    actual = revenue.find_peak_windows(
        create_trips_df(
            spark,
            *(make_trip(pickup_zone_id=z, total_amount=t) for z, t in totals.items()),
        )
    )
    assert values(
        actual, "pickup_zone_id", "revenue_position", "cumulative_share", "is_peak"
    ) == approx_rows(
        (1, 1, 0.5, True), (2, 2, 0.8, True), (3, 3, 0.9, False), (4, 4, 1, False)
    )


def test_reversal_must_negate_exact_total_and_may_precede_charge(spark):
    charges = [make_trip(), make_trip(at(hours=1))]
    reversals = [make_trip(total_amount=-11.0, file_month=month) for month in (4, 7)]
    reversals.append(make_trip(at(hours=1), total_amount=-11.01))
    actual = revenue.find_reversed_charges(
        create_trips_df(spark, *charges), create_trips_df(spark, *charges, *reversals)
    )
    assert values(actual, "pickup_at", "reversal_count", "months_to_reversal") == [
        (BASE_TIME, 2, -1)
    ]


def test_unrecorded_tips_are_estimated_only_for_zero_tip_cash_trips(spark):
    payments = [(1, 2.0), (2, 0.0), (2, 1.0), (3, 0.0), (1, None)]
    rows = [
        make_trip(payment_type=payment_type, tip_amount=tip)
        for payment_type, tip in payments
    ]
    actual = revenue.compute_tip_rates(
        create_df(spark, TRIP_COLUMNS | {"payment_type": "int"}, rows)
    )
    assert values(actual, "*") == approx_rows(("yellow", 1, 4, 0.5, 0.075, 0.2, 2))


def test_underperformers_exclude_bases_at_exactly_half_of_baseline_volume(spark):
    baseline_counts = {"half": 4, "below": 4, "stopped": 4, "small": 3}
    history = [
        (base, 7 * week, trip_count, 1)
        for base, trip_count in baseline_counts.items()
        for week in range(4)
    ]
    ranks = create_daily_ranking_df(
        spark, *history, ("half", 34, 2, 1), ("below", 28, 1, 1)
    )
    actual = bases.find_underperformers(ranks, Period(offset_date(0), offset_date(40)))
    assert values(actual, bases.BASE, "week_start", "volume_ratio") == [
        ("below", offset_date(28), 0.25),
        ("stopped", offset_date(28), 0),
    ]


def test_streak_continues_at_rank_five_and_breaks_at_rank_six_or_missing_day(spark):
    ranks = create_daily_ranking_df(
        spark,
        *(("K1", day, 1, rank) for day, rank in {0: 2, 1: 5, 2: 6, 3: 1, 5: 3}.items()),
    )
    assert values(
        bases.find_top_rank_streaks(ranks), "first_date", "day_count", "best_rank"
    ) == [
        (offset_date(0), 2, 2),
        (offset_date(3), 1, 1),
        (offset_date(5), 1, 3),
    ]


def test_market_share_normalizes_case_and_non_breaking_spaces_but_not_tabs(spark):
    trips = create_trips_df(
        spark, *map(ride, ["K1", "\u00a0k1 ", "K1\u00a0", "K1\t", " \u00a0", None])
    )
    actual = bases.market_share(trips)
    assert values(
        actual,
        "base_code",
        "spelling_count",
        "market_share",
        "share_rank",
        "concentration",
    ) == [
        ("K1", 3, 0.75, 1, 0.625),
        ("K1\t", 1, 0.25, 2, 0.625),
    ]


def test_key_collisions_require_distinct_valid_rows(spark):
    rides = [
        ride("K1", dropoff_zone_id=63),
        *[ride("K2", dropoff_zone_id=64)] * 2,
        ride(None, dropoff_zone_id=127),
    ]
    actual = losses.find_key_collisions(
        create_trips_df(
            spark, *rides, make_trip(), make_trip(), make_trip(fare_amount=0.0)
        )
    )
    assert values(
        actual, "row_count", "variant_count", "base_count", "dropoff_zone_count"
    ) == [(4, 3, 2, 3)]


def test_key_collisions_count_nulls_and_spellings_as_variants_and_skip_null_keys(spark):
    rides = [ride(base) for base in ("K1", "k1", "K1 ", "", None, None)]
    cab_trips = [
        make_trip(),
        make_trip(tip_amount=None),
        make_trip(tip_amount=None),
        make_trip(fare_amount=12.0),
    ]
    null_key_trips = [
        make_trip(fare_amount=fare) | {name: None}
        for fare in (1.0, 2.0)
        for name in ("pickup_at", "pickup_zone_id")
    ]
    actual = losses.find_key_collisions(
        create_trips_df(spark, *rides, *cab_trips, *null_key_trips)
    )
    count_columns = ["row_count", "variant_count", "base_count", "dropoff_zone_count"]
    assert values(actual, *count_columns, "min_fare", "max_fare") == [
        (4, 3, 0, 1, 10, 12),
        (6, 5, 4, 1, None, None),
    ]
    assert {dtype for _, dtype in actual.select(*count_columns).dtypes} == {"bigint"}
    assert losses.find_key_collisions(create_trips_df(spark)).isEmpty()


def test_months_late_spans_year_boundaries_in_both_directions(spark):
    months = [(2022, 12), (2023, 5), (2024, 1)]
    actual = source_files.count_late_arrivals(
        create_trips_df(
            spark,
            *(make_trip(file_year=year, file_month=month) for year, month in months),
        )
    )
    assert values(actual, "months_late", "trip_count", "resent_count") == [
        (-5, 1, 0),
        (0, 1, 1),
        (8, 1, 1),
    ]


def test_reissue_diff_treats_nan_null_and_negative_zero_as_unchanged_and_counts_duplicates(
    spark,
):
    original = [
        make_yellow_row(extra=NAN),
        make_yellow_row(extra=0.0),
        *[make_yellow_row()] * 3,
        make_yellow_row(file_month=6),
    ]
    reissued = [
        make_yellow_row(extra=NAN),
        make_yellow_row(extra=-0.0),
        make_yellow_row(),
        make_yellow_row(extra=0.5),
    ]
    actual = source_files.diff_reissues(
        source(spark, "yellow", *original), source(spark, "yellow", *reissued)
    )
    assert values(
        actual, "file_month", "unchanged_rows", "removed_rows", "added_rows"
    ) == [(5, 3, 2, 1)]


def test_violation_samples_respect_limit_and_sort_null_timestamps_last(spark, tmp_path):
    rows = [make_yellow_row(at(minutes=minute), fare_amount=0.0) for minute in range(3)]
    rows += [
        make_yellow_row(fare_amount=0.0, pulocationid=264, tpep_pickup_datetime=None),
        make_yellow_row(at(days=1), dolocationid=0),
    ]
    for cab_type in CAB_TYPES:
        source_df = source(
            spark, cab_type, *(rows if cab_type == "yellow" else ())
        ).drop("cab_type")
        source_df.write.parquet(str(tmp_path / f"{cab_type}_trips.parquet"))
    assert values(
        violation_samples(spark, str(tmp_path), per_check=2),
        "check_name",
        "sample_no",
        "pickup_at",
    ) == [
        ("value_rules", 1, BASE_TIME),
        ("value_rules", 2, at(minutes=1)),
        ("zone_range", 1, at(days=1)),
        ("zone_range", 2, None),
    ]
