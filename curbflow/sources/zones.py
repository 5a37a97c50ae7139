"""Helpers for reading the zone lookup table and broadcast-joining it to trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.layouts import FIRST_ZONE, LAST_ZONE

UNKNOWN_BOROUGH = "Unknown"


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the borough and name of each zone."""
    schema = "locationid bigint, borough string, zone_name string"
    return spark.read.schema(schema).parquet(f"{data_dir}/zone_lookup.parquet")


def with_zone_names(df: DataFrame, lookup_df: DataFrame, *prefixes: str) -> DataFrame:
    """Add ``<prefix>_borough`` and ``<prefix>_zone_name`` for each prefix, ``pickup`` or ``dropoff``.

    The lookup is first deduplicated to one row per valid zone ID, so the broadcast has at most 263 rows and
    the left join never drops or duplicates rows. A missing borough defaults to 'Unknown'.
    """
    zones_df = (
        lookup_df.filter(F.col("locationid").between(FIRST_ZONE, LAST_ZONE))
        .groupBy(F.col("locationid").cast("int").alias("zone_id"))
        .agg(F.max(F.struct("borough", "zone_name")).alias("names"))
        .select("zone_id", "names.*")
    )
    for prefix in prefixes:
        prefixed_zones_df = zones_df.toDF(
            f"{prefix}_zone_id", f"{prefix}_borough", f"{prefix}_zone_name"
        )
        df = df.join(F.broadcast(prefixed_zones_df), f"{prefix}_zone_id", "left")
        df = df.fillna(UNKNOWN_BOROUGH, [f"{prefix}_borough"])
    return df
