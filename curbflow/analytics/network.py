"""Graph analytics on clean trips, with zones as nodes and routes as edges.

Trips are first aggregated to one row per route, so iteration cost is independent of trip volume.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import minutes_to_seconds
from curbflow.layouts import LAST_ZONE, ROUTE_KEY
from curbflow.operators.components import connected_components
from curbflow.operators.iteration import fetch_vector, solve_fixed_point, vector_sql
from curbflow.operators.paths import shortest_paths
from curbflow.operators.quantiles import MEDIAN, exact_quantiles, histogram
from curbflow.operators.ranking import group_total
from curbflow.scratch import checkpoint


def flow_importance(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank per zone: the stationary distribution of a random walk along trip flows.

    Teleportation is uniform, so it suffices to start one walk in each zone and count expected visits until it
    teleports. Each iteration scans one row per zone, holding at most 263 incoming edges.
    """
    edges = _build_flow_edges(trips).withColumn(
        "chance", damping * F.col("weight") / group_total("weight", "source")
    )
    inflows = F.expr(
        "collect_list(struct(source, chance)) FILTER (WHERE NOT leaves) AS inflows"
    )
    zones = checkpoint(_aggregate_flows_by_zone(edges, inflows))

    def build_update_expr(visits: np.ndarray) -> Column:
        return F.expr(
            f"aggregate(inflows, 1D, (sum, flow) -> sum + flow.chance * {vector_sql(visits)}[flow.source])"
        )

    def run_iteration(visits: np.ndarray) -> np.ndarray:
        return fetch_vector(
            zones.select("zone_id", build_update_expr(visits).alias("visits")),
            len(visits),
        )

    converged = solve_fixed_point(
        run_iteration, np.full(LAST_ZONE + 1, 1 / (1 - damping))
    )
    return zones.withColumn(
        "importance", build_update_expr(converged) / float(converged.sum())
    ).drop("inflows")


def travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest paths between zones, weighting edges by median duration and breaking ties by fewest hops."""
    durations = trips.filter("pickup_zone_id <> dropoff_zone_id").select(
        *ROUTE_KEY, minutes_to_seconds("trip_duration_min").alias("seconds")
    )
    medians = exact_quantiles(
        histogram(durations, ROUTE_KEY, "seconds"),
        ROUTE_KEY,
        "seconds",
        {"direct_seconds": MEDIAN},
    )
    edges = checkpoint(
        medians.filter(F.col("frequency") >= min_trips).selectExpr(
            "pickup_zone_id AS source", "dropoff_zone_id AS target", "direct_seconds"
        )
    )
    paths = shortest_paths(edges.withColumnRenamed("direct_seconds", "cost"))
    return paths.join(edges, ["source", "target"], "left").selectExpr(
        "source AS from_zone_id",
        "target AS to_zone_id",
        "cost AS travel_seconds",
        "hops AS leg_count",
        "direct_seconds",
    )


def catchments(trips: DataFrame) -> DataFrame:
    """Link each zone to its top destination other than itself, and label the connected components as catchments."""
    top_destination_sql = "max_by(target, struct(weight, -target)) FILTER (WHERE target <> zone_id) AS main_destination_id"
    zones = checkpoint(
        _aggregate_flows_by_zone(_build_flow_edges(trips), F.expr(top_destination_sql))
    )
    edges = zones.selectExpr(
        "bigint(zone_id) AS node",
        "bigint(coalesce(main_destination_id, zone_id)) AS other",
    )
    component_window = Window.partitionBy("component")
    return zones.join(connected_components(edges), F.expr("zone_id = node")).select(
        "zone_id",
        "main_destination_id",
        F.min("zone_id").over(component_window).alias("catchment_id"),
        F.count("*").over(component_window).cast("int").alias("catchment_zones"),
        F.sum("departures").over(component_window).alias("catchment_trips"),
    )


def _build_flow_edges(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*ROUTE_KEY).count().toDF("source", "target", "weight")


def _aggregate_flows_by_zone(edges: DataFrame, extra_agg: Column) -> DataFrame:
    """Aggregate each zone's outgoing and incoming edges into departures, arrivals and ``extra_agg``."""
    endpoints = edges.selectExpr(
        "*", "stack(2, source, true, target, false) AS (zone_id, leaves)"
    )
    return endpoints.groupBy("zone_id").agg(
        F.expr("sum(IF(leaves, weight, 0)) AS departures"),
        F.expr("sum(IF(leaves, 0, weight)) AS arrivals"),
        extra_agg,
    )
