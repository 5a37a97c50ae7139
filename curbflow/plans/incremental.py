"""Incremental updates to the gold tables, without rereading previously loaded files.

Each gold table has a work table of unrounded sums, partitioned by trip month and load. A load writes its own
partitions and recomputes the affected gold rows from the sums of all loads, reading only the months it has trips
in. As a result, late-arriving trips count toward the correct hour, rounding errors don't accumulate, and loads are
idempotent and order-independent. An incrementally maintained gold table must receive all its trips this way.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators.frames import broadcast_if_small
from curbflow.plans.gold import Rollup
from curbflow.scratch import temporary_copy
from curbflow.sources.warehouse import Table, TableSpec, Warehouse

_TRIP_MONTH = {"trip_month": "year(trip_date) * 100 + month(trip_date)"}


def add_load(
    warehouse: Warehouse, rollup: Rollup, trips: DataFrame, load_id: int
) -> Table:
    """Add clean trips from new files to a gold table, and return its work table of per-load sums.

    Idempotent: rerunning a load changes nothing, or completes it if it was interrupted.
    """
    with temporary_copy(rollup.sums(trips)) as sums:
        return add_sums(warehouse, rollup, sums, load_id)


def add_sums(
    warehouse: Warehouse, rollup: Rollup, sums: DataFrame, load_id: int
) -> Table:
    """Like :func:`add_load`, but for pre-aggregated trips. ``sums`` is evaluated several times."""
    gold_spec = rollup.table
    sums = sums.withColumn("load", F.lit(load_id))
    derived = _TRIP_MONTH if "trip_date" in rollup.linked_by else {}
    partition_columns = (*(derived or rollup.linked_by), "load")
    sums_table = warehouse[
        TableSpec(
            "work",
            f"{gold_spec.name}_sums",
            dict(sums.dtypes),
            partition_columns,
            derived=derived,
        )
    ]
    sums_table.create_if_absent()
    sums_table.replace_partitions(sums)

    partition_sizes = sums_table.partitions_of(sums)
    affected_keys = broadcast_if_small(
        sums.select(*rollup.linked_by), sum(partition_sizes.values())
    )
    affected_sums = sums_table.read(
        partition[:-1] for partition in partition_sizes
    ).join(affected_keys, list(rollup.linked_by), "left_semi")
    warehouse[gold_spec].upsert(rollup.finish(rollup.added_up(affected_sums)))
    return sums_table
