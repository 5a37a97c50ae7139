"""Tests for model accuracy against baselines on holdout data, data leakage and small datasets."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from curbflow.analytics.demand import Period
from curbflow.definitions import load_sql_definitions
from curbflow.layouts import ZONE_HOUR_KEY
from curbflow.models import demand, duration, fare_rates, queries, surge, zone_rhythms
from curbflow.models.scoring import report_errors
from curbflow.operators.frames import create_local_df
from curbflow.plans.gold import zone_hour_counts
from tests.comparison import run_sql
from tests.rows import at, make_trip, create_trips_df, values

DECEMBER = datetime(2023, 12, 1)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.1"])
def scale(request, data_root):
    """Return the dataset directory, its clean trips, and whether it is large enough to clearly beat a baseline."""
    dataset_dir = str(data_root / request.param)
    trips = (
        run_sql(load_sql_definitions()["dated_trips"], dataset_dir)
        .to_pandas()
        .astype({"fare_amount": "float64"})
    )
    return dataset_dir, trips, len(trips) > 400_000


def test_demand_forecast_beats_zone_mean_baseline(spark, scale):
    dataset_dir, trips, is_large = scale
    cab_trips = trips[trips.cab_type != "fhv"]
    train_counts = cab_trips[
        cab_trips.trip_date.between(*queries.DEMAND_TRAINING)
    ].pickup_zone_id.value_counts()
    result = queries.zone_demand_forecast(spark, dataset_dir).toPandas()

    assert (
        len(result)
        == len(result.drop_duplicates(list(ZONE_HOUR_KEY)))
        == len(train_counts) * 336
    )
    holdout_mask = cab_trips.trip_date.between(date(2024, 1, 18), date(2024, 1, 31))
    holdout_trips = cab_trips[
        holdout_mask & cab_trips.pickup_zone_id.isin(train_counts.index)
    ]
    actual = result[result.actual_trips > 0].set_index(list(ZONE_HOUR_KEY)).actual_trips
    assert (
        actual.to_dict() == holdout_trips.groupby(list(ZONE_HOUR_KEY)).size().to_dict()
    )
    assert (
        np.isfinite(result.predicted_trips).all()
        and (result.predicted_trips >= 0).all()
    )
    baseline = result.pickup_zone_id.map(train_counts / (413 * 24))
    error_ratio = np.linalg.norm(
        result.predicted_trips - result.actual_trips
    ) / np.linalg.norm(baseline - result.actual_trips)
    assert error_ratio <= (0.95 if is_large else 1.05)


def test_surge_forecast_beats_no_surge_baseline(spark, scale):
    dataset_dir, trips, is_large = scale
    cab_trips = trips[trips.cab_type != "fhv"]
    group_keys = ["cab_type", "trip_date", "hour_of_day"]
    baseline_fare = (
        cab_trips[cab_trips.pickup_at < DECEMBER].groupby("cab_type").fare_amount.mean()
    )
    expected = (
        cab_trips[cab_trips.pickup_at >= DECEMBER]
        .groupby(group_keys)
        .fare_amount.mean()
        / baseline_fare
    )
    result = (
        queries.surge_window_forecast(spark, dataset_dir)
        .toPandas()
        .set_index(group_keys)
    )

    assert result.actual_surge.to_dict() == pytest.approx(expected.to_dict())
    assert (
        np.isfinite(result.predicted_surge).all() and (result.predicted_surge > 0).all()
    )
    model_error, baseline_error = (
        (pred - result.actual_surge).abs() @ result.trip_count
        for pred in (result.predicted_surge, 1)
    )
    assert model_error <= (0.95 if is_large else 1.2) * baseline_error


def test_duration_model_beats_median_baseline(spark, scale):
    dataset_dir, trips, is_large = scale
    result = queries.trip_duration_model(spark, dataset_dir).toPandas()
    assert len(result) == (trips.pickup_at >= DECEMBER).sum()
    assert result.predicted_min.between(1, 300).all()
    median = trips[trips.pickup_at < DECEMBER].trip_duration_min.median()
    model_mae, baseline_mae = (
        (pred - result.trip_duration_min).abs().mean()
        for pred in (result.predicted_min, median)
    )
    assert model_mae <= (0.75 if is_large else 1.05) * baseline_mae


def test_zones_are_assigned_to_nearest_centroid(spark, scale):
    dataset_dir, trips, is_large = scale
    profiles = pd.crosstab(trips.pickup_zone_id, trips.hour_of_day, normalize="index")
    result = (
        queries.zone_profile_clusters(spark, dataset_dir)
        .toPandas()
        .set_index("pickup_zone_id")
        .sort_index()
    )

    assert list(result.cluster_id.unique()) == [0, 1, 2, 3]
    assert result.peak_hour.to_dict() == profiles.idxmax(axis=1).to_dict()
    centroids = profiles.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.centre_distance,
        distances[np.arange(len(result)), result.cluster_id],
        atol=1e-12,
    )
    np.testing.assert_allclose(result.centre_distance, distances.min(axis=1), atol=1e-9)
    total_sum_of_squares = np.square(profiles - profiles.mean()).to_numpy().sum()
    assert (
        np.square(result.centre_distance).sum()
        <= (0.25 if is_large else 1) * total_sum_of_squares
    )


def test_fare_rates_match_trip_level_least_squares(spark, data_dir, clean):
    trip_groups = clean[
        (clean.trip_distance <= 100) & (clean.fare_amount <= 300)
    ].groupby(["cab_type", "hour_of_day"])
    result = queries.fare_rate_regression(spark, data_dir).collect()
    assert {row[:2]: row.trip_count for row in result} == trip_groups.size().to_dict()
    for row in result:
        group = trip_groups.get_group(row[:2])
        design_matrix = np.column_stack(
            [np.ones(len(group)), group.trip_distance, group.trip_duration_min]
        )
        coefficients, rss = np.linalg.lstsq(design_matrix, group.fare_amount)[:2]
        assert row[3:] == pytest.approx(
            [*coefficients, np.sqrt(rss[0] / len(group))], rel=1e-8
        )


def test_fare_rates_are_null_for_small_samples_or_collinear_features(spark):
    def make_hourly_trips(hour_offset, miles_and_minutes):
        return [
            make_trip(
                at(hours=hour_offset),
                minutes * 60,
                trip_distance=miles,
                fare_amount=3 + 2 * miles + minutes / 2,
            )
            for miles, minutes in miles_and_minutes
        ]

    rows = [
        *make_hourly_trips(0, [(n, n * n) for n in range(1, 11)]),
        *make_hourly_trips(1, [(n, n * n) for n in range(1, 10)]),
        *make_hourly_trips(2, [(n, 1.1 + n * 0.7) for n in range(1, 30)]),
        *make_hourly_trips(3, [(0.1, n) for n in range(1, 30)]),
        *make_hourly_trips(4, [(n, 10.1) for n in range(1, 30)]),
    ]
    rates_df = fare_rates.fit_hourly_rates(
        create_trips_df(spark, *rows).repartition(7)
    ).drop("cab_type", "trip_count")
    exact_fit, *null_fits = values(rates_df, "*")
    assert exact_fit == pytest.approx((12, 3, 2, 0.5, 0), abs=1e-6)
    assert null_fits == [(hour, None, None, None, None) for hour in (13, 14, 15, 16)]


@pytest.fixture
def past_and_futures(spark):
    """Return two DataFrames with the same training trips but different holdout trips and partition counts.

    All holdout trips share the same zones and pickup time.
    """
    train_rows = [
        make_trip(
            at(hours=-7 * n),
            60 * (3 + n % 11),
            pickup_zone_id=1 + n % 3,
            fare_amount=5.0 + n % 7,
        )
        for n in range(1, 200)
    ]
    holdouts = [make_trip(at(days=2))], [
        make_trip(at(days=2), 9000, fare_amount=900.0)
    ] * 50
    return [
        create_trips_df(spark, *train_rows, *holdout).repartition(2 + n)
        for n, holdout in enumerate(holdouts)
    ]


def test_predictions_are_independent_of_holdout_data_and_partitioning(past_and_futures):
    def collect_predictions(trips_df):
        is_holdout = trips_df.pickup_at >= "2023-05-02"
        train_period = Period(date(2023, 3, 1), date(2023, 5, 1))
        return (
            values(
                demand.forecast(zone_hour_counts(trips_df), train_period),
                *ZONE_HOUR_KEY,
                "predicted_trips",
            ),
            values(surge.forecast(trips_df, date(2023, 5, 2)), "predicted_surge"),
            set(
                values(
                    duration.fit(trips_df.where(~is_holdout)).predict(
                        trips_df.where(is_holdout)
                    ),
                    "predicted_min",
                )
            ),
        )

    first, second = map(collect_predictions, past_and_futures)
    assert first == second and all(first)


def test_duration_model_handles_unseen_zones_and_empty_training_set(spark):
    unseen_df = create_trips_df(
        spark, make_trip(at(days=3, hours=5), pickup_zone_id=77, dropoff_zone_id=77)
    )
    assert values(
        duration.fit(create_trips_df(spark, make_trip())).predict(unseen_df),
        "predicted_min",
    ) == [pytest.approx(10)]
    assert values(
        duration.fit(create_trips_df(spark)).predict(unseen_df), "predicted_min"
    ) == [1]


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rows = [
        make_trip(),
        make_trip(pickup_zone_id=3),
        make_trip(pickup_zone_id=3),
        make_trip(at(hours=1), pickup_zone_id=2),
    ]
    assert values(zone_rhythms.cluster_zones(create_trips_df(spark, *rows)), "*") == [
        (1, 1, 12, 0, 0),
        (2, 1, 13, 1, 0),
        (3, 2, 12, 0, 0),
    ]
    assert zone_rhythms.cluster_zones(create_trips_df(spark)).isEmpty()


def test_error_metrics_are_weighted(spark):
    df = create_local_df(
        spark,
        [(0, 4, 2, 1), (0, 0, 2, 3)],
        "actual int, guess int, baseline int, n int",
    )
    assert report_errors("trial", df, "actual", "guess", weight="n") == (1, 2, 2, 2)
