"""The gold layer: zone demand, the fare profile and the daily ranking of bases.

Each table is computed in two steps. The first aggregates trips into sums and counts, which are additive across
any split of the input; the second derives rounded means and ranks from them. Batch, incremental and
streaming jobs share both steps, so their results are consistent.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.amounts import ratio_of_means, round_to_decimal
from curbflow.functions.clock import (
    day_of_week,
    hour_of_day,
    trip_date,
    minutes_to_seconds,
)
from curbflow.layouts import (
    BASE_DAY_KEY,
    CAB_SLOT_KEY,
    FOR_HIRE,
    METERED,
    SOURCE_FILE_KEY,
    ZONE_HOUR_KEY,
)
from curbflow.operators.merge import diff_by_key
from curbflow.operators.ranking import group_total, rank_descending
from curbflow.scratch import checkpoint
from curbflow.sources.warehouse import Partition, Table, TableSpec
from curbflow.tables import BASE_RANK, FARE_PROFILE, ZONE_DEMAND


def filter_metered(trips: DataFrame) -> DataFrame:
    """Keep yellow and green trips."""
    return trips.filter(F.col("cab_type").isin(*METERED))


def filter_dispatched(trips: DataFrame) -> DataFrame:
    """Keep for-hire trips with a non-null dispatching base."""
    return trips.filter("cab_type = 'fhv' AND dispatching_base_num IS NOT NULL")


def zone_hour_counts(trips: DataFrame) -> DataFrame:
    """Count metered trips per pickup zone, date and hour, for callers that don't need the means."""
    return (
        filter_metered(trips)
        .groupBy("pickup_zone_id", trip_date(), hour_of_day())
        .agg(F.expr("count(*) AS trip_count"))
    )


def zone_demand_sums(trips: DataFrame, *per: str) -> DataFrame:
    """Aggregate metered trips by pickup zone, date, hour and any extra columns in ``per``."""
    tip_share = "IF(fare_amount > 0, CAST(tip_amount / fare_amount AS FLOAT), NULL)"
    return (
        filter_metered(trips)
        .groupBy(*per, "pickup_zone_id", trip_date(), hour_of_day())
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("sum(fare_amount) AS fare_sum"),
            F.expr("sum(trip_distance) AS distance_sum"),
            F.expr(f"sum({tip_share}) AS tip_share_sum"),
            F.expr(f"count({tip_share}) AS tip_count"),
        )
    )


def zone_demand_means(sums: DataFrame, *per: str) -> DataFrame:
    """Compute the mean fare, distance and tip share from :func:`zone_demand_sums`."""
    return sums.select(
        *ZONE_HOUR_KEY,
        "trip_count",
        round_to_decimal(F.expr("fare_sum / trip_count"), 2, digits=10).alias(
            "avg_fare"
        ),
        round_to_decimal(F.expr("distance_sum / trip_count"), 2, digits=10).alias(
            "avg_distance"
        ),
        round_to_decimal(
            F.try_divide("tip_share_sum", "tip_count"), 4, digits=10
        ).alias("avg_tip_pct"),
        *per,
    )


def fare_profile_sums(trips: DataFrame, *per: str) -> DataFrame:
    """Aggregate metered trips by cab type, weekday, hour and any extra columns in ``per``."""
    return (
        filter_metered(trips)
        .groupBy(*per, "cab_type", day_of_week(), hour_of_day())
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("sum(fare_amount) AS fare_sum"),
            F.expr("sum(tip_amount) AS tip_sum"),
            F.expr("count(tip_amount) AS tip_count"),
            F.sum(minutes_to_seconds("trip_duration_min")).alias("second_sum"),
        )
    )


def fare_profile_means(sums: DataFrame, *per: str) -> DataFrame:
    """Compute the means and the surge index from :func:`fare_profile_sums`.

    The index compares a slot's mean fare with that of all trips of its cab type. That baseline comes from
    the 168 slot sums, which avoids a second pass over the trips.
    """
    baseline = group_total("fare_sum", *per, "cab_type"), group_total(
        "trip_count", *per, "cab_type"
    )
    return sums.select(
        *CAB_SLOT_KEY,
        "trip_count",
        round_to_decimal(F.expr("fare_sum / trip_count"), 2).alias("avg_fare"),
        round_to_decimal(F.try_divide("tip_sum", "tip_count"), 2).alias(
            "avg_tip_amount"
        ),
        round_to_decimal(F.expr("second_sum / (60 * trip_count)"), 1).alias(
            "avg_duration_min"
        ),
        round_to_decimal(ratio_of_means("fare_sum", "trip_count", *baseline), 3).alias(
            "surge_index"
        ),
        *per,
    )


def base_day_sums(trips: DataFrame, *per: str) -> DataFrame:
    """Aggregate for-hire trips by base code (not normalized), date and any extra columns in ``per``."""
    return (
        filter_dispatched(trips)
        .groupBy(*per, "dispatching_base_num", trip_date())
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("sum(total_amount) AS revenue_sum"),
            F.expr("count(total_amount) AS priced_count"),
        )
    )


def base_day_ranks(sums: DataFrame, *per: str) -> DataFrame:
    """Rank the bases from :func:`base_day_sums` within each date.

    For-hire records have no amounts, so revenue is 0 and ``revenue_rank`` is based on trip count.
    """
    return sums.select(
        *BASE_DAY_KEY,
        "trip_count",
        round_to_decimal(F.zeroifnull("revenue_sum"), 2).alias("total_revenue"),
        round_to_decimal(
            F.zeroifnull(F.try_divide("revenue_sum", "priced_count")), 2
        ).alias("avg_fare"),
        rank_descending("trip_count", *per, "trip_date").alias("revenue_rank"),
        *per,
    )


@dataclass(frozen=True)
class Rollup:
    """The aggregation that defines a gold table. Call it with clean trips to compute the table's rows.

    ``sums`` computes partial aggregates in columns ending in ``_sum`` or ``_count``, and ``finish`` derives the
    table's rows from them. ``cab_types`` and ``needs`` list the required cab types and columns. Rows with the same
    ``linked_by`` values depend on one another's sums, through a shared baseline or ranking.
    """

    table: TableSpec
    sums: Callable[..., DataFrame]
    finish: Callable[..., DataFrame]
    cab_types: tuple[str, ...]
    needs: tuple[str, ...]
    linked_by: tuple[str, ...]

    def __call__(self, trips: DataFrame, *per: str) -> DataFrame:
        return self.finish(self.sums(trips, *per), *per)

    def sums_per_file(self, trips: DataFrame) -> DataFrame:
        return self.sums(
            trips, *(name for name in SOURCE_FILE_KEY if name not in self.table.key)
        )

    def added_up(self, sums: DataFrame, *per: str) -> DataFrame:
        """Merge partial aggregates by the table key and any extra columns in ``per``."""
        totals = [
            F.sum(name).alias(name)
            for name in sums.columns
            if name.endswith(("_sum", "_count"))
        ]
        return sums.groupBy(*dict.fromkeys((*per, *self.table.key))).agg(*totals)


zone_demand = Rollup(
    ZONE_DEMAND,
    zone_demand_sums,
    zone_demand_means,
    METERED,
    needs=("trip_distance", "fare_amount", "tip_amount"),
    linked_by=ZONE_HOUR_KEY,
)
fare_profile = Rollup(
    FARE_PROFILE,
    fare_profile_sums,
    fare_profile_means,
    METERED,
    needs=("fare_amount", "tip_amount"),
    linked_by=("cab_type",),
)
base_rank = Rollup(
    BASE_RANK,
    base_day_sums,
    base_day_ranks,
    FOR_HIRE,
    needs=("total_amount", "dispatching_base_num"),
    linked_by=("trip_date",),
)
ROLLUPS = (zone_demand, fare_profile, base_rank)


def rebuild_table(
    table: Table, df: DataFrame, within: Iterable[Partition] | None = None
) -> DataFrame:
    """Sync a table, or the partitions in ``within``, to ``df``, deleting stale keys that an upsert would keep.

    Only changed partitions are rewritten. Returns the changes; see ``operators.merge.diff_by_key``.
    """
    key_columns = list(table.spec.key)
    table.create_if_absent()
    changes = checkpoint(diff_by_key(table.read(within), df, key_columns))
    partitions = table.partitions_of(changes)
    unchanged = table.read(partitions).join(changes, key_columns, "left_anti")
    upserts = changes.filter("change_type <> 'delete'").select(*key_columns, "new.*")
    table.replace_partitions(unchanged.unionByName(upserts), also_clear=partitions)
    return changes
