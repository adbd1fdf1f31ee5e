"""Long-run vehicle distribution without rebalancing, modelled as PageRank over grid cells.

At each step a vehicle follows a random ride out of its cell. With a small probability, or always if
the cell has no outgoing rides, it teleports to a random cell instead. The result is the stationary
distribution of this random walk.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, stack

from kerbside.operators import trips
from kerbside.session import cached, materialize

CELLS_PER_DEGREE = 128
DAMPING_FACTOR = 0.85

# Each iteration scales the error by at most DAMPING_FACTOR, so it converges within MAX_ITERATIONS.
TOLERANCE = 1e-13
MAX_ITERATIONS = 200

# A cell ID encodes the grid row and column, with the column offset to be positive.
_GRID_COLUMNS = 1024 * CELLS_PER_DEGREE


def _cell_id(position: Column) -> Column:
    row, column = (
        floor(position[name] * CELLS_PER_DEGREE) for name in ("latitude", "longitude")
    )
    return row * _GRID_COLUMNS + column + _GRID_COLUMNS // 2


def count_rides_by_route(events: DataFrame) -> DataFrame:
    """Count the `rides` from each `origin` cell to each `target` cell."""
    endpoints = trips.get_pickups_and_dropoffs(events, "latitude", "longitude")
    route_cols = _cell_id(col("pickup")).alias("origin"), _cell_id(
        col("dropoff")
    ).alias("target")
    return endpoints.groupBy(*route_cols).agg(count("*").alias("rides"))


def steady_state(events: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return each cell's pickup count, drop-off count and steady-state share of vehicles."""
    edges = materialize(count_rides_by_route(events))
    zero = lit(0).cast("bigint")
    cells = (
        edges.select(stack(lit(2), "origin", "rides", zero, "target", zero, "rides"))
        .toDF("cell", "pickups", "dropoffs")
        .groupBy("cell")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )
    return cells.join(_compute_pagerank(edges, cells, tolerance), "cell").select(
        floor(col("cell") / _GRID_COLUMNS).cast("int").alias("cell_y"),
        (pmod("cell", lit(_GRID_COLUMNS)) - _GRID_COLUMNS // 2)
        .cast("int")
        .alias("cell_x"),
        "pickups",
        "dropoffs",
        "steady_share",
    )


def _compute_pagerank(
    edges: DataFrame, cells: DataFrame, tolerance: float
) -> DataFrame:
    """Compute each cell's rank: its inflow (`arrived`) plus an equal share of the remaining mass."""
    transitions = edges.join(cells, col("origin") == col("cell")).select(
        "cell",
        "target",
        (DAMPING_FACTOR * col("rides") / col("pickups")).alias("chance"),
    )
    state = materialize(cells.select("cell", lit(0.0).alias("arrived")))
    cell_count, total_inflow = state.count(), 0.0
    if not cell_count:
        return state.withColumnRenamed("arrived", "steady_share")
    with cached(transitions):
        for _ in range(MAX_ITERATIONS):
            rank = col("arrived") + (1 - total_inflow) / cell_count
            contribs = transitions.join(state, "cell").select(
                "target", col("chance") * rank, lit(0.0)
            )
            state = materialize(
                contribs.union(state.select("cell", lit(0.0), "arrived"))
                .toDF("cell", "arrived", "earlier")
                .groupBy("cell")
                .agg(
                    F.sum("arrived").alias("arrived"), F.sum("earlier").alias("earlier")
                )
            )
            delta = F.abs(col("arrived") - col("earlier"))
            total_inflow, total_delta = state.agg(
                F.sum("arrived"), F.sum(delta)
            ).first()
            if total_delta < tolerance:
                break
    rank = col("arrived") + (1 - total_inflow) / cell_count
    return state.select("cell", rank.alias("steady_share"))
