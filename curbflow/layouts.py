"""Schemas and keys for raw and typed trip records."""

METERED = ("yellow", "green")
FOR_HIRE = ("fhv",)
CAB_TYPES = METERED + FOR_HIRE

# City zone IDs are contiguous; higher IDs mean "unknown" or "outside".
FIRST_ZONE, LAST_ZONE = 1, 263

FILE_MONTH_KEY = ("file_year", "file_month")
SOURCE_FILE_KEY = ("cab_type", *FILE_MONTH_KEY)
TRIP_KEY = ("cab_type", "pickup_at", "dropoff_at", "pickup_zone_id")
SILVER_KEY = (*FILE_MONTH_KEY, *TRIP_KEY)
ROUTE_KEY = ("pickup_zone_id", "dropoff_zone_id")
SLOT_KEY = ("day_of_week", "hour_of_day")
ZONE_HOUR_KEY = ("pickup_zone_id", "trip_date", "hour_of_day")
CAB_SLOT_KEY = ("cab_type", *SLOT_KEY)
BASE_DAY_KEY = ("dispatching_base_num", "trip_date")

FILE_MONTH_COLUMNS = {"file_year": "int", "file_month": "int"}

# Source schema for each cab type. Columns whose type drifts between files use the widest type.
SOURCE_COLUMNS = {
    "yellow": {
        "vendorid": "bigint",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "double",
        "trip_distance": "double",
        "ratecodeid": "double",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "extra": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "congestion_surcharge": "double",
        "airport_fee": "double",
        "total_amount": "double",
    },
    "green": {
        "vendorid": "bigint",
        "lpep_pickup_datetime": "string",
        "lpep_dropoff_datetime": "string",
        "store_and_fwd_flag": "string",
        "ratecodeid": "double",
        "pulocationid": "string",
        "dolocationid": "string",
        "passenger_count": "string",
        "trip_distance": "string",
        "fare_amount": "string",
        "tip_amount": "string",
        "total_amount": "string",
        "extra": "double",
        "tolls_amount": "double",
        "congestion_surcharge": "double",
        "ehail_fee": "double",
        "payment_type": "bigint",
        "trip_type": "bigint",
    },
    "fhv": {
        "dispatching_base_num": "string",
        "pickup_datetime": "string",
        "dropoff_datetime": "string",
        "pulocationid": "double",
        "dolocationid": "double",
        "sr_flag": "bigint",
        "affiliated_base_number": "string",
    },
}

BRONZE_COLUMNS = {
    **{name: "string" for columns in SOURCE_COLUMNS.values() for name in columns},
    "cab_type": "string",
    **FILE_MONTH_COLUMNS,
}

TRIP_COLUMNS = {
    "cab_type": "string",
    "pickup_at": "timestamp_ntz",
    "dropoff_at": "timestamp_ntz",
    "pickup_zone_id": "int",
    "dropoff_zone_id": "int",
    "trip_distance": "float",
    "fare_amount": "float",
    "tip_amount": "float",
    "total_amount": "float",
    "passenger_count": "int",
    "trip_duration_min": "double",
    "dispatching_base_num": "string",
    **FILE_MONTH_COLUMNS,
    "vendor_id": "string",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
