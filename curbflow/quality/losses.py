"""Data loss metrics and row count reconciliation for each stage from bronze to gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.layouts import LAST_ZONE, SILVER_KEY, SOURCE_FILE_KEY, TRIP_COLUMNS
from curbflow.operators.frames import create_local_df, union_all
from curbflow.plans.cleaning import (
    FIELDS,
    RULES,
    TIE_BREAK_COLUMNS,
    parse_expressions,
    rules_predicate,
    filter_valid_trips,
    standardize_column_names,
)


def parse_profile(rows: DataFrame) -> DataFrame:
    """Count the null, unparseable and parsed source values per file and parsed column.

    Accepts rows in the bronze schema or one tagged source table.
    """
    standardized = standardize_column_names(rows)
    count_structs = ", ".join(
        f"""named_struct(
            'column_name', '{name}',
            'null_rows', count(*) - count({name}),
            'unreadable_rows', count({name}) - count({parse_expr}),
            'parsed_rows', count({parse_expr}),
            'published', cab_type IN {tuple(FIELDS[name].sources)})"""
        for name, parse_expr in parse_expressions(standardized).items()
        if TRIP_COLUMNS[name] != "string"
    )
    counts_per_file = standardized.groupBy(*SOURCE_FILE_KEY).agg(
        F.expr(f"array({count_structs}) AS counts")
    )
    return (
        counts_per_file.select(*SOURCE_FILE_KEY, F.inline("counts"))
        .filter("published")
        .drop("published")
    )


def funnel(typed_trips: DataFrame) -> DataFrame:
    """Per file, count the rows remaining after each successive cleaning rule and after deduplication."""
    failure_cases = " ".join(
        f"WHEN NOT {rules_predicate([rule])} THEN {index}"
        for index, rule in enumerate(RULES)
    )
    checked_trips = typed_trips.selectExpr(
        "*", f"CASE {failure_cases} ELSE {len(RULES)} END AS rules_met"
    )
    is_valid = f"rules_met = {len(RULES)}"
    key_if_valid = [
        F.expr(f"IF({is_valid}, {name}, NULL)")
        for name in SILVER_KEY
        if name not in SOURCE_FILE_KEY
    ]
    stage_counts = [
        F.expr(f"sum(IF(rules_met > {index}, copies, 0)) AS {rule.funnel_stage}")
        for index, rule in enumerate(RULES)
    ]
    return (
        checked_trips.groupBy(*SOURCE_FILE_KEY, "rules_met", *key_if_valid)
        .agg(F.count("*").alias("copies"))
        .groupBy(*SOURCE_FILE_KEY)
        .agg(
            F.sum("copies").alias("raw_rows"),
            *stage_counts,
            F.expr(f"count_if({is_valid}) AS clean_rows"),
        )
    )


def find_key_collisions(typed_trips: DataFrame) -> DataFrame:
    """Return the keys for which deduplication collapses valid rows with different values.

    A key can have any number of variants, so they are grouped first to distribute them across all tasks.
    ``count(DISTINCT ...)`` would shuffle them all again, so dropoff zones are counted with a few 64-bit masks, and
    bases, whose cardinality doesn't grow with the trips, with a set. Spark sorts for this aggregation, so the
    timestamps come first in the grouping key.
    """
    zone_count_expr = " + ".join(
        f"bit_count(bit_or(IF(dropoff_zone_id DIV 64 = {mask_index}, shiftleft(1L, dropoff_zone_id % 64), 0L)))"
        for mask_index in range(LAST_ZONE // 64 + 1)
    )
    variants = (
        filter_valid_trips(typed_trips)
        .groupBy(*SILVER_KEY, *TIE_BREAK_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    measures = {
        "row_count": F.sum("copies"),
        "variant_count": F.count("*"),
        "base_count": F.size(F.collect_set("dispatching_base_num")).cast("bigint"),
        "dropoff_zone_count": F.expr(zone_count_expr).cast("bigint"),
        "min_fare": F.min("fare_amount"),
        "max_fare": F.max("fare_amount"),
    }
    return (
        variants.groupBy(*sorted(SILVER_KEY, key=lambda name: name in SOURCE_FILE_KEY))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .filter("variant_count > 1")
        .select(*SILVER_KEY, *measures)
    )


def reconcile_layers(
    typed_trips: DataFrame,
    silver_trips: DataFrame,
    zone_demand: DataFrame,
    fare_profile: DataFrame,
    base_rank: DataFrame,
) -> DataFrame:
    """Reconcile metered and for-hire row counts from bronze to gold, counting each layer independently."""
    group_expr = "IF(cab_type = 'fhv', 'fhv', 'metered') AS trip_group"
    layer_counts = [
        create_local_df(
            typed_trips.sparkSession,
            [("metered", 0), ("fhv", None)],
            "trip_group string, profile_trips bigint",
        ),
        funnel(typed_trips).selectExpr(
            group_expr,
            "raw_rows AS bronze_rows",
            "raw_rows - zoned_rows AS rejected_rows",
            "zoned_rows - clean_rows AS repeated_rows",
        ),
        silver_trips.selectExpr(
            group_expr,
            "1 AS silver_rows",
            "IF(cab_type = 'fhv' AND dispatching_base_num IS NULL, 1, 0) AS unranked_rows",
        ),
        zone_demand.selectExpr("'metered' AS trip_group", "trip_count AS gold_trips"),
        fare_profile.selectExpr(
            "'metered' AS trip_group", "trip_count AS profile_trips"
        ),
        base_rank.selectExpr("'fhv' AS trip_group", "trip_count AS gold_trips"),
    ]
    count_columns = "bronze_rows rejected_rows repeated_rows silver_rows gold_trips profile_trips unranked_rows".split()
    totals = (
        union_all(layer_counts)
        .groupBy("trip_group")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    is_balanced = """
        bronze_rows = rejected_rows + repeated_rows + silver_rows
        AND silver_rows = gold_trips + unranked_rows
        AND (profile_trips IS NULL OR profile_trips = gold_trips)"""
    non_null_columns = [name for name in count_columns if name != "profile_trips"]
    return totals.fillna(0, non_null_columns).withColumn(
        "balanced", F.expr(is_balanced)
    )
