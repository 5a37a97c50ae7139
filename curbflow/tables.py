"""Table definitions for the bronze, silver and gold layers.

Trip-level tables are partitioned by source file, the unit in which data arrives and is reissued. Gold
tables have at most one row per zone and hour or per base and day regardless of trip volume, so partitioning
by year gives reasonably sized partitions.
"""

from curbflow.layouts import (
    BASE_DAY_KEY,
    BRONZE_COLUMNS,
    CAB_SLOT_KEY,
    FILE_MONTH_KEY,
    SILVER_KEY,
    TRIP_COLUMNS,
    ZONE_HOUR_KEY,
)
from curbflow.sources.warehouse import TableSpec

BY_SOURCE_FILE = (*FILE_MONTH_KEY, "cab_type")
BY_TRIP_YEAR = {
    "partition_by": ("trip_year",),
    "derived": {"trip_year": "year(trip_date)"},
}

ZONE_HOUR_COLUMNS = {"pickup_zone_id": "int", "trip_date": "date", "hour_of_day": "int"}
CAB_SLOT_COLUMNS = {"cab_type": "string", "day_of_week": "int", "hour_of_day": "int"}
BASE_DAY_COLUMNS = {"dispatching_base_num": "string", "trip_date": "date"}

RAW_TRIPS = TableSpec(
    "bronze",
    "raw_trips",
    BRONZE_COLUMNS,
    BY_SOURCE_FILE,
    extensible=True,
    rebalance=False,
)

CLEAN_TRIPS = TableSpec(
    "silver",
    "clean_trips",
    TRIP_COLUMNS | {"trip_id": "string", "loaded_at": "timestamp"},
    BY_SOURCE_FILE,
    key=SILVER_KEY,
    rebalance=False,
)

ZONE_DEMAND = TableSpec(
    "gold",
    "zone_demand_trend",
    {
        **ZONE_HOUR_COLUMNS,
        "trip_count": "bigint",
        "avg_fare": "decimal(10,2)",
        "avg_distance": "decimal(10,2)",
        "avg_tip_pct": "decimal(10,4)",
    },
    key=ZONE_HOUR_KEY,
    **BY_TRIP_YEAR,
)

FARE_PROFILE = TableSpec(
    "gold",
    "hourly_fare_profile",
    {
        **CAB_SLOT_COLUMNS,
        "trip_count": "bigint",
        "avg_fare": "decimal(18,2)",
        "avg_tip_amount": "decimal(18,2)",
        "avg_duration_min": "decimal(18,1)",
        "surge_index": "decimal(18,3)",
    },
    partition_by=("cab_type",),
    key=CAB_SLOT_KEY,
)

BASE_RANK = TableSpec(
    "gold",
    "driver_revenue_rank",
    {
        **BASE_DAY_COLUMNS,
        "trip_count": "bigint",
        "total_revenue": "decimal(18,2)",
        "avg_fare": "decimal(18,2)",
        "revenue_rank": "int",
    },
    key=BASE_DAY_KEY,
    **BY_TRIP_YEAR,
)

LAYER_TABLES = (RAW_TRIPS, CLEAN_TRIPS, ZONE_DEMAND, FARE_PROFILE, BASE_RANK)
