"""Parse, validate and deduplicate source rows into clean trips with a single shuffle."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import minutes_between
from curbflow.functions.parsing import as_amount, as_text, as_time, as_whole_number
from curbflow.layouts import (
    CAB_TYPES,
    FIRST_ZONE,
    LAST_ZONE,
    METERED,
    SILVER_KEY,
    SOURCE_FILE_KEY,
    TRIP_COLUMNS,
)
from curbflow.operators.filters import filter_without_pushdown
from curbflow.operators.ranking import top_n_per_key

FIRST_YEAR, LAST_YEAR = 2019, 2024
MIN_MINUTES, MAX_MINUTES = 1, 300


class Field(NamedTuple):
    """A typed column, defined by a parser and a mapping from cab type to source column."""

    parse: Callable[[str, str], str]
    sources: dict[str, str]

    def unparsed(self, available_cols: Collection[str]) -> str:
        """Return SQL selecting the raw value for each cab type, or null if it has no available source column."""
        cab_types_by_col: dict[str, list[str]] = {}
        for cab_type, column in self.sources.items():
            if column in available_cols:
                cab_types_by_col.setdefault(column, []).append(f"'{cab_type}'")
        cases = [
            f"WHEN cab_type IN ({', '.join(types)}) THEN {column}"
            for column, types in cab_types_by_col.items()
        ]
        return f"CASE {' '.join(cases)} END" if cases else "NULL"


FIELDS = {
    "pickup_at": Field(
        as_time,
        {
            "yellow": "tpep_pickup_datetime",
            "green": "lpep_pickup_datetime",
            "fhv": "pickup_datetime",
        },
    ),
    "dropoff_at": Field(
        as_time,
        {
            "yellow": "tpep_dropoff_datetime",
            "green": "lpep_dropoff_datetime",
            "fhv": "dropoff_datetime",
        },
    ),
    "pickup_zone_id": Field(as_whole_number, dict.fromkeys(CAB_TYPES, "pulocationid")),
    "dropoff_zone_id": Field(as_whole_number, dict.fromkeys(CAB_TYPES, "dolocationid")),
    "trip_distance": Field(as_amount, dict.fromkeys(METERED, "trip_distance")),
    "fare_amount": Field(as_amount, dict.fromkeys(METERED, "fare_amount")),
    "tip_amount": Field(as_amount, dict.fromkeys(METERED, "tip_amount")),
    "total_amount": Field(as_amount, dict.fromkeys(METERED, "total_amount")),
    "passenger_count": Field(
        as_whole_number, dict.fromkeys(METERED, "passenger_count")
    ),
    "dispatching_base_num": Field(
        as_text, dict.fromkeys(CAB_TYPES, "dispatching_base_num")
    ),
    "vendor_id": Field(as_text, dict.fromkeys(CAB_TYPES, "vendorid")),
}


class Rule(NamedTuple):
    """A trip validation rule. A condition that evaluates to null counts as a failure."""

    reject_reason: str
    funnel_stage: str
    condition: str


RULES = (
    Rule("bad_time", "timed_rows", "pickup_at IS NOT NULL AND dropoff_at IS NOT NULL"),
    Rule(
        "bad_amount",
        "positive_rows",
        "cab_type = 'fhv' OR (fare_amount > 0 AND trip_distance > 0 AND total_amount > 0)",
    ),
    Rule(
        "bad_year",
        "in_years_rows",
        f"pickup_at >= TIMESTAMP_NTZ'{FIRST_YEAR}-01-01' AND pickup_at < TIMESTAMP_NTZ'{LAST_YEAR + 1}-01-01'",
    ),
    Rule("bad_order", "ordered_rows", "dropoff_at > pickup_at"),
    Rule(
        "bad_duration",
        "duration_rows",
        f"trip_duration_min BETWEEN {MIN_MINUTES} AND {MAX_MINUTES}",
    ),
    Rule(
        "bad_zone",
        "zoned_rows",
        f"pickup_zone_id BETWEEN {FIRST_ZONE} AND {LAST_ZONE}"
        f" AND dropoff_zone_id BETWEEN {FIRST_ZONE} AND {LAST_ZONE}",
    ),
)

# Deduplication sort order: among valid rows with the same key in a file, the first is kept.
TIE_BREAK_COLUMNS = (
    "dropoff_zone_id",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "dispatching_base_num",
    "passenger_count",
    "vendor_id",
)


def rules_predicate(rules: Sequence[Rule] = RULES) -> str:
    """Return a SQL predicate that is true if a typed trip passes all ``rules`` and false (never null) otherwise."""
    return "(" + " AND ".join(f"({rule.condition})" for rule in rules) + ") IS TRUE"


def standardize_column_names(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Map source columns to the standard names in ``FIELDS`` without parsing their values."""
    columns = rows.columns
    field_exprs = [
        f"{field.unparsed(columns)} AS {name}" for name, field in FIELDS.items()
    ]
    return rows.selectExpr(*SOURCE_FILE_KEY, *field_exprs, *carry)


def parse_expressions(renamed_df: DataFrame) -> dict[str, str]:
    """Return SQL to parse and cast each field in the output of :func:`standardize_column_names`."""
    return {
        name: f"CAST({'NULL' if dtype == 'void' else FIELDS[name].parse(name, dtype)} AS {TRIP_COLUMNS[name]})"
        for name, dtype in renamed_df.dtypes
        if name in FIELDS
    }


def type_trips(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Standardize column names and types and add the trip duration.

    Accepts the bronze schema or a tagged source table, batch or streaming. No rows are dropped, and
    unparseable values become null. Columns listed in ``carry`` are passed through.

    Columns are renamed before parsing so that all cab types share one parser per field. With one parser per
    source column, Spark's generated code exceeds the JVM's 8,000-byte method size limit for JIT compilation.
    """
    renamed_df = standardize_column_names(rows, carry)
    return (
        renamed_df.selectExpr(
            *SOURCE_FILE_KEY,
            *(
                f"{sql} AS {name}"
                for name, sql in parse_expressions(renamed_df).items()
            ),
            *carry,
        )
        .withColumn("trip_duration_min", minutes_between("pickup_at", "dropoff_at"))
        .selectExpr(*TRIP_COLUMNS, *carry)
    )


def filter_valid_trips(
    typed_df: DataFrame, required_cols: Sequence[str] = TIE_BREAK_COLUMNS
) -> DataFrame:
    """Return the typed trips that pass every validation rule.

    Callers that use only some of ``TIE_BREAK_COLUMNS`` list them in ``required_cols``. Later tie-break columns
    can't affect their deduplicated values. Catalyst can't infer this, so those columns are pruned here to keep
    them out of the shuffle.
    """
    prefix_length = max(
        (TIE_BREAK_COLUMNS.index(column) + 1 for column in required_cols), default=0
    )
    return filter_without_pushdown(typed_df, rules_predicate()).drop(
        *TIE_BREAK_COLUMNS[prefix_length:]
    )


def deduplicate_trips(valid_df: DataFrame) -> DataFrame:
    """Deterministically deduplicate valid trips by key and file month.

    Passthrough columns are the final tie-breakers. No sort is needed with at most one tie-break column.
    The duration is derived from the key, so it is recomputed rather than shuffled.
    """
    passthrough_cols = [
        column for column in valid_df.columns if column not in TRIP_COLUMNS
    ]
    order_by = [
        column for column in TIE_BREAK_COLUMNS if column in valid_df.columns
    ] + passthrough_cols
    if not order_by:
        deduplicated_df = valid_df.dropDuplicates(list(SILVER_KEY))
    elif len(order_by) == 1:
        deduplicated_df = valid_df.groupBy(*SILVER_KEY).agg(
            F.min(order_by[0]).alias(order_by[0])
        )
    else:
        deduplicated_df = top_n_per_key(
            valid_df, pickup_first_sort_key(SILVER_KEY), order_by
        )
    return deduplicated_df.withColumn(
        "trip_duration_min", minutes_between("pickup_at", "dropoff_at")
    )


def clean_trips(
    typed_df: DataFrame, required_cols: Sequence[str] = TIE_BREAK_COLUMNS
) -> DataFrame:
    """Drop invalid trips, then deduplicate within each file month."""
    return deduplicate_trips(filter_valid_trips(typed_df, required_cols))


def pickup_first_sort_key(key: Sequence[str]) -> list[str]:
    """Move ``pickup_at`` to the front of a trip key, since it resolves nearly every sort comparison."""
    return sorted(key, key=lambda column: column != "pickup_at")
