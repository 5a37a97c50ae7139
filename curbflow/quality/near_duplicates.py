"""Near-duplicate detection for trips that were resubmitted with slightly different timestamps.

Two trips with the same cab type and route are linked if both their pickup and dropoff times are within a tolerance.
To avoid pairwise comparison, pickup times (``x``) and dropoff times (``y``) are binned into a grid of square
cells as wide as the tolerance. All trips in a cell are linked, and any other links must be to the eight
adjacent cells. So trips are aggregated per cell, and connected components are computed over the cells:
any number of exact duplicates adds no more to the graph than a single trip.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    from_epoch_micros,
)
from curbflow.layouts import ROUTE_KEY
from curbflow.operators.components import connected_components
from curbflow.operators.frames import broadcast_if_small
from curbflow.scratch import checkpoint, checkpoint_to_parquet

CAB_ROUTE = ("cab_type", *ROUTE_KEY)
CELL = ("cell_x", "cell_y", *CAB_ROUTE)

# (x, y) offsets to half of a cell's neighbours; the other half are covered by symmetry.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Limits on how much one task sorts: cells per side of a block, and positions per slice of a cell.
CELLS_PER_BLOCK = 240
SLICE_WIDTH = 8192


def find_near_duplicate_groups(
    trips: DataFrame, tolerance_seconds: int = 15
) -> DataFrame:
    """Return one row per group of two or more directly or transitively linked trips."""
    cell_width = tolerance_seconds * MICROS_PER_SECOND
    trip_times = checkpoint_to_parquet(
        trips.select(
            *CAB_ROUTE,
            to_epoch_micros("pickup_at").alias("x"),
            to_epoch_micros("dropoff_at").alias("y"),
        )
    )
    points = trip_times.selectExpr(
        "*", f"x DIV {cell_width} AS cell_x", f"y DIV {cell_width} AS cell_y"
    )
    cells = checkpoint_to_parquet(
        _drop_isolated_trips(_aggregate_cells(points, cell_width)).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    return (
        cells.join(
            connected_components(_find_cell_links(cells, points, cell_width)),
            "node",
            "left",
        )
        .groupBy("component", F.expr("IF(component IS NULL, node, NULL)"), *CAB_ROUTE)
        .agg(
            F.min(F.struct("min_x", "first_y")).alias("earliest"),
            F.max("max_x").alias("max_x"),
            F.sum("trip_count").alias("trip_count"),
        )
        .filter("trip_count > 1")
        .select(
            *CAB_ROUTE,
            from_epoch_micros("earliest.min_x").alias("first_pickup_at"),
            from_epoch_micros("earliest.first_y").alias("first_dropoff_at"),
            from_epoch_micros("max_x").alias("last_pickup_at"),
            "trip_count",
        )
    )


def _aggregate_cells(points: DataFrame, cell_width: int) -> DataFrame:
    """Compute each cell's trip count, bounding box and the ``y`` of its first trip in ``(x, y)`` order."""
    return points.groupBy(*CELL).agg(
        F.expr("count(*) AS trip_count"),
        *(
            F.expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
            for axis in "xy"
            for agg_func in ("min", "max")
        ),
        F.expr(
            f"cell_y * {cell_width} + min(x % {cell_width} * {cell_width} + y % {cell_width}) % {cell_width} AS first_y"
        ),
    )


def _drop_isolated_trips(cells: DataFrame) -> DataFrame:
    """Drop single-trip cells that cannot have a link, which is nearly all of them on a low-volume route.

    Cells are compared within square blocks. Cells on a block boundary are kept, since they may link to a cell
    in the adjacent block.
    """
    block_keys = [F.expr(f"cell_{axis} DIV {CELLS_PER_BLOCK}") for axis in "xy"]
    block_window = Window.partitionBy(*block_keys, *CAB_ROUTE).orderBy("cell_x")
    on_boundary = " OR ".join(
        f"(cell_{axis} + 1) % {CELLS_PER_BLOCK} < 2" for axis in "xy"
    )
    return (
        cells.withColumns(
            {
                "before": F.lag("cell_x").over(block_window),
                "after": F.lead("cell_x").over(block_window),
            }
        )
        .filter(
            f"trip_count > 1 OR cell_x - before <= 1 OR after - cell_x <= 1 OR {on_boundary}"
        )
        .drop("before", "after")
    )


def _find_cell_links(cells: DataFrame, points: DataFrame, cell_width: int) -> DataFrame:
    """Find the pairs of adjacent cells that have a link between their trips.

    For cells that share a side, comparing bounding boxes is enough. For diagonal neighbours, the trips
    closest in ``x`` may not be the closest in ``y``, so their individual trips are checked.
    """
    offset_structs = ", ".join(
        f"struct({dx} AS across, {dy} AS up)" for dx, dy in NEIGHBOUR_OFFSETS
    )
    shifted_cells = cells.selectExpr(
        "*", f"inline(array({offset_structs}))"
    ).withColumns(
        {"cell_x": F.expr("cell_x + across"), "cell_y": F.expr("cell_y + up")}
    )
    bbox_distance = "greatest(there.min_x - here.max_x, there.min_y - here.max_y, here.min_y - there.max_y)"
    candidate_pairs = checkpoint(
        shifted_cells.alias("here")
        .join(cells.alias("there"), list(CELL))
        .filter(f"{bbox_distance} <= {cell_width}")
        .selectExpr(
            *CELL,
            "up",
            "here.node",
            "there.node AS other",
            "across * up = 0 OR greatest(here.trip_count, there.trip_count) = 1 AS certain",
        )
    )
    corner_links = _filter_corner_links(
        candidate_pairs.filter("NOT certain"), points, cell_width
    )
    return candidate_pairs.filter("certain").select("node", "other").union(corner_links)


def _filter_corner_links(
    pairs: DataFrame, points: DataFrame, cell_width: int
) -> DataFrame:
    """Keep the diagonal cell pairs that have a link. Each pair holds the coordinates of its later cell in ``x``.

    Trips are compared in cell-relative coordinates, with ``y`` negated if the later cell is the lower one. A link
    exists if a trip in the later cell has ``x`` and ``y`` no greater than those of a trip in the earlier cell. A sweep
    line over ``x`` finds it by tracking the later cell's running minimum ``y``. The sweep runs within narrow slices
    first and then across slices, so no task processes an entire cell.
    """
    pair_cells = pairs.selectExpr(
        "node",
        "other",
        "up",
        *CAB_ROUTE,
        "stack(2, cell_x, cell_y, true, cell_x - 1, cell_y - up, false) AS (cell_x, cell_y, is_later)",
    )
    relative_y = f"up * (y % {cell_width})"
    sweep_events = points.join(
        broadcast_if_small(pair_cells, 2 * pairs.count()), list(CELL)
    ).selectExpr(
        "node",
        "other",
        f"2 * (x % {cell_width}) + IF(is_later, 0, 1) AS position",
        f"IF(is_later, {relative_y}, NULL) AS lowest",
        f"IF(is_later, NULL, {relative_y}) AS highest",
        "false AS linked",
    )
    for slice_width in (SLICE_WIDTH, 2 * cell_width):
        running_min = F.min("lowest").over(
            Window.partitionBy("node", "other", "slice").orderBy("position")
        )
        sweep_events = (
            sweep_events.groupBy("node", "other", "position")
            .agg(
                F.min("lowest").alias("lowest"),
                F.max("highest").alias("highest"),
                F.max("linked").alias("linked"),
            )
            .withColumn("slice", F.expr(f"position DIV {slice_width}"))
            .withColumns(
                {
                    "linked": F.col("linked") | (running_min <= F.col("highest")),
                    "position": F.col("slice"),
                }
            )
        )
    return sweep_events.filter("linked").select("node", "other").distinct()
