"""Spatially thin the station network so that clusters of gauges do not dominate an analysis.

The result matches a sequential greedy algorithm that visits stations in rank order and selects each one
with no selected station within the radius. It is computed iteratively: each pass selects the stations
guaranteed to be in the result and removes their neighbours from the candidates. A pass takes time
linear in the number of stations, regardless of clustering.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.execution import materialize, materialize_joined
from gaugeflow.functions.geometry import distance
from gaugeflow.operators.neighbours import (
    CELL_KEY,
    XY_COLUMNS,
    explode_nearby_cells,
    with_tight_cell,
    is_own_cell,
    tight_cell_size,
)
from gaugeflow.operators.series import record_length_sort_key
from gaugeflow.relational.rows import union_all
from gaugeflow.relational.skew import HotKeys

# Candidates left after the join passes form chains of descending rank, which are resolved greedily per tile.
_JOIN_PASSES = 3
_TILE_SIZE_IN_RADII = 100

# Maximum stations per tile in one pass; the rest are deferred to the next. Up to this limit, Spark
# applies the top-k filter before the shuffle.
_MAX_GREEDY_CANDIDATES = 1000


def _join_nearby_centres(
    df: DataFrame,
    centres: DataFrame,
    radius: float,
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to the `centres` within `radius`, prefixing the centre columns with `near_`.

    Each grid cell contains at most one centre, which bounds the join fan-out to a few matches per row.
    """
    centre_cells = hot_keys.replicate(
        explode_nearby_cells(centres, radius, tight_cell_size(radius))
    )
    same_cell = F.expr(
        " AND ".join(f"{key} = near_{key}" for key in hot_keys.salted_keys)
    )
    join_condition = same_cell & (distance(XY_COLUMNS, ("near_x", "near_y")) <= radius)
    return hot_keys.scatter(df).join(
        centre_cells.toDF(*(f"near_{name}" for name in centre_cells.columns)),
        join_condition,
        how,
    )


def _select_local_best(
    candidates: DataFrame, radius: float, hot_keys: HotKeys
) -> DataFrame:
    """Return the candidates with no better-ranked candidate within `radius`. Only the best in each cell can qualify."""
    best_per_cell = candidates.groupBy(*CELL_KEY).agg(
        F.min("rank"), *(F.min_by(axis, "rank") for axis in XY_COLUMNS)
    )
    pairs = _join_nearby_centres(
        candidates,
        best_per_cell.drop(*CELL_KEY).toDF("rank", *XY_COLUMNS),
        radius,
        hot_keys,
    )
    min_ranks = pairs.groupBy("near_rank", "near_x", "near_y").agg(
        F.min("rank").alias("rank")
    )
    return min_ranks.filter("rank = near_rank").selectExpr(
        "rank", "near_x AS x", "near_y AS y"
    )


def _select_greedily_per_tile(candidates: DataFrame, radius: float) -> DataFrame:
    """Greedily process each tile's top candidates in rank order and return those guaranteed to be selected.

    Stations just outside the tile cannot be resolved locally, nor can any station whose result depends on them.
    """

    def select_in_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("place")
        x, y, is_inside = (tile[name].to_numpy() for name in (*XY_COLUMNS, "is_inside"))
        covered, unresolved, selected = (np.zeros(len(tile), bool) for _ in range(3))
        for i in range(len(tile)):
            if not covered[i]:
                selected[i] = is_inside[i] and not unresolved[i]
                target_mask = covered if selected[i] else unresolved
                target_mask |= np.sqrt((x - x[i]) ** 2 + (y - y[i]) ** 2) <= radius
        return tile.filter(selected).select(["rank", *XY_COLUMNS])

    stations = candidates.select("rank", *XY_COLUMNS)
    tile_size = _TILE_SIZE_IN_RADII * radius
    tiled = explode_nearby_cells(stations, radius, tile_size).withColumns(
        {
            "is_inside": is_own_cell(tile_size),
            "place": F.row_number().over(Window.partitionBy(*CELL_KEY).orderBy("rank")),
        }
    )
    return (
        tiled.filter(F.col("place") <= _MAX_GREEDY_CANDIDATES)
        .groupBy(*CELL_KEY)
        .applyInArrow(select_in_tile, stations.schema)
    )


def thin_station_network(points: DataFrame, radius: float = 2000.0) -> DataFrame:
    """Flag each station as `is_selected`, or set `covered_by` to the best-ranked selected station within `radius`.

    `points` must have `x`, `y` and `n_values`. Stations are ranked by `n_values` descending, then by
    `station_id` ascending.
    """
    stations = materialize_joined(
        with_tight_cell(points, radius).withColumn("rank", record_length_sort_key())
    )
    hot_keys = HotKeys.of(stations, CELL_KEY)
    candidates, selected_dfs = stations, []
    while not selected_dfs or not candidates.isEmpty():
        if len(selected_dfs) < _JOIN_PASSES:
            selected_dfs.append(
                materialize(_select_local_best(candidates, radius, hot_keys))
            )
        else:
            selected_dfs.append(
                materialize(_select_greedily_per_tile(candidates, radius))
            )
        remaining = _join_nearby_centres(
            candidates, selected_dfs[-1], radius, hot_keys, "left_anti"
        )
        candidates = materialize(remaining.select(*stations.columns))
    grouped = _join_nearby_centres(
        stations, union_all(*selected_dfs), radius, hot_keys
    ).groupBy("station_id", "n_values")
    return grouped.agg(F.expr("min(near_rank).station_id AS cover")).selectExpr(
        "station_id",
        "n_values",
        "cover = station_id AS is_selected",
        "nullif(cover, station_id) AS covered_by",
    )
