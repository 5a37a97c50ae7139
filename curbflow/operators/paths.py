"""All-pairs shortest paths in a directed graph using path doubling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators.frames import broadcast_if_small
from curbflow.scratch import checkpoint

# A path's ``weight`` is encoded as cost * COST_UNIT + hops, so the hop count only breaks ties.
COST_UNIT = 1 << 20

# Spark sizes tasks by their input, which doesn't account for the join's large fan-out.
PATHS_PER_TASK = 5000


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Find the minimum total ``cost`` (a positive integer) from each ``source`` to every other reachable ``target``.

    ``hops`` is the minimum edge count among paths of that cost. Once all shortest paths of up to n edges are known,
    any longer one of up to 2n edges is a prefix of exactly n edges followed by a known path. Each iteration extends
    only this frontier, which shrinks quickly, and paths of n edges take log2(n) iterations. The result has one row
    per connected pair, so this suits location graphs but not trip-level graphs.
    """
    paths = _keep_min_weight_paths(
        edges.selectExpr("source", "target", f"cost * {COST_UNIT}L + 1 AS weight")
    )
    hops = 1
    while True:
        is_frontier = f"weight % {COST_UNIT} = {hops}"
        path_count, frontier_count = paths.selectExpr(
            "count(*)", f"count_if({is_frontier})"
        ).first()
        if not frontier_count:
            return paths.selectExpr(
                "source",
                "target",
                f"weight DIV {COST_UNIT} AS cost",
                f"CAST(weight % {COST_UNIT} AS INT) AS hops",
            )
        prefixes = paths.filter(is_frontier).toDF("source", "stop", "head_weight")
        suffixes = broadcast_if_small(
            paths.toDF("stop", "target", "tail_weight"), path_count
        )
        extended = prefixes.repartition(
            1 + frontier_count // PATHS_PER_TASK, "source"
        ).join(suffixes, "stop")
        paths = _keep_min_weight_paths(
            paths.union(
                extended.selectExpr("source", "target", "head_weight + tail_weight")
            )
        )
        hops *= 2


def _keep_min_weight_paths(paths: DataFrame) -> DataFrame:
    return checkpoint(
        paths.filter("source <> target")
        .groupBy("source", "target")
        .agg(F.min("weight").alias("weight"))
    )
