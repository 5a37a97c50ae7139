"""Weighted stratified sampling of clean trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.layouts import SILVER_KEY, TRIP_COLUMNS
from curbflow.operators.ranking import top_n_per_key

STRATUM_KEY = ("pickup_zone_id", "cab_type")


def stratified_sample(
    trips: DataFrame, rows_per_stratum: int = 20, seed: int = 42
) -> DataFrame:
    """Sample up to ``rows_per_stratum`` trips per cab type and pickup zone, weighted to represent the whole stratum.

    Selects the trips with the lowest seeded hash of their key, so the sample doesn't depend on input
    partitioning and each task emits only its local top N per stratum.
    """
    hashed_trips = trips.withColumn("lot", F.xxhash64(F.lit(seed), *SILVER_KEY))
    stratum_sizes = trips.groupBy(*STRATUM_KEY).agg(F.count("*").alias("stratum_trips"))
    return (
        top_n_per_key(hashed_trips, STRATUM_KEY, ["lot", *SILVER_KEY], rows_per_stratum)
        .join(stratum_sizes, list(STRATUM_KEY))
        .selectExpr(
            *TRIP_COLUMNS,
            "stratum_trips",
            f"stratum_trips / least(stratum_trips, {rows_per_stratum:d}) AS sample_weight",
        )
    )
