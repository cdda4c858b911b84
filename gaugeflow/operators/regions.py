"""Spatial joins between catalog entries and the polygons of the hydrological region layer.

Positions are planar points, `lon` and `lat`, in degrees. Polygon rings are split into *arcs* of a few edges,
every step is an equi-join on grid cells or arcs, and a position is only compared with nearby arcs.
Positions are deduplicated and partitioned by hash rather than by location, so dense areas do not
cause partition skew. If the layer passes the broadcast size check, a search does not shuffle the
positions again; a larger layer falls back to shuffle joins.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.execution import (
    materialize,
    materialize_joined,
    write_with_metrics,
    repartition_for_compute,
)
from gaugeflow.functions import geometry
from gaugeflow.functions.codes import region_code
from gaugeflow.functions.geometry import Point
from gaugeflow.functions.numbers import is_finite
from gaugeflow.relational.skew import (
    broadcast_if_small,
    lookup_join,
    get_max_rows_per_task,
)

# Polygons whose distances differ by at most this many degrees are treated as tied.
_TIE_TOLERANCE = 1e-9

# Cell size of each level of the hierarchical grid, in degrees. The coarsest level is a single cell.
_GRID_CELL_SIZES = (0.125, 0.5, 2.0, 8.0, 32.0, 128.0, math.inf)
_CELL_KEY = ["grid", "cell_x", "cell_y"]
_MAX_CELLS_PER_ARC = 4 * (len(_GRID_CELL_SIZES) + 1)

_EDGES_PER_ARC = 16
_RING_KEY = ["poly_id", "piece_no", "ring_no"]
_ARC_KEY = [*_RING_KEY, "arc_no"]

_POSITION = ("lon", "lat")
_LANDMARK = ("mark_lon", "mark_lat")
_SOUTH_WEST = ("min_lon", "min_lat")
_NORTH_EAST = ("max_lon", "max_lat")
_EDGE_ENDPOINTS = ("x1", "y1"), ("x2", "y2")

# A position and its hash. Spark reuses partitioning on an integer key, but not always on double keys.
_POINT_KEY = ["spot", *_POSITION]


@dataclass(frozen=True)
class RegionLayer:
    """The region layer as materialized `arcs`, each with its polygon's codes, bounding box and `edges`."""

    arcs: DataFrame
    n_arcs: int

    @property
    def polygons(self) -> DataFrame:
        """One row per polygon with its codes, boundary statistics and bounding box."""
        edges = self.arcs.selectExpr(
            "*", "posexplode(edges) AS (edge_no, edge)"
        ).select("*", "edge.*")
        length = F.when(
            F.col("ring_no") == 0, geometry.distance(*_EDGE_ENDPOINTS)
        ).otherwise(0.0)
        code = region_code(F.col("wmo_reg"), F.col("wmo_subreg")).alias("region_code")
        return edges.groupBy("poly_id", "wmo_reg", "wmo_subreg", code).agg(
            F.expr("int(count(DISTINCT piece_no)) AS n_pieces"),
            F.expr(
                "int(count_if(ring_no != 0 AND arc_no = 0 AND edge_no = 0)) AS n_holes"
            ),
            F.expr("int(count_if(x1 != x2 OR y1 != y2)) AS n_edges"),
            F.sum(length).alias("exterior_length"),
            *(F.min(name).alias(name) for name in _SOUTH_WEST),
            *(F.max(name).alias(name) for name in _NORTH_EAST),
        )

    def lookup(self, df: DataFrame) -> DataFrame:
        """Broadcast a lookup table with at most a few rows per arc, if the layer is small enough."""
        return broadcast_if_small(df, self.n_arcs * _MAX_CELLS_PER_ARC)

    def edges_of(self, points_with_arcs: DataFrame) -> DataFrame:
        """Explode (point, arc) pairs into one row per edge of the arc."""
        edges = broadcast_if_small(self.arcs.select(*_ARC_KEY, "edges"), self.n_arcs)
        return points_with_arcs.join(edges, _ARC_KEY).selectExpr(
            *_POINT_KEY, "poly_id", "inline(edges)"
        )


def prepare_regions(vertices: DataFrame) -> RegionLayer:
    """Connect consecutive vertices into edges, closing every ring, and group the edges into arcs.

    Edges are normalized to run from the lower endpoint (x1, y1) to the upper (x2, y2) regardless of
    ring orientation, so that two polygons get identical results for a shared border.
    """
    ring_window = f"OVER (PARTITION BY {', '.join(_RING_KEY)} ORDER BY seq)"
    vertex_pairs = repartition_for_compute(vertices, "poly_id").selectExpr(
        "*",
        f"(row_number() {ring_window} - 1) DIV {_EDGES_PER_ARC} AS arc_no",
        "struct(lat, lon) AS here",
        f"coalesce(lead(struct(lat, lon)) {ring_window}, first(struct(lat, lon)) {ring_window}) AS next",
    )
    edges = vertex_pairs.selectExpr(
        "*", "least(here, next) AS low", "greatest(here, next) AS high"
    )
    arcs = edges.groupBy(*_ARC_KEY).agg(
        F.expr("min_by(struct(wmo_reg, wmo_subreg, lon, lat), seq) AS start"),
        F.expr("min(least(low.lon, high.lon)) AS min_lon"),
        F.expr("min(low.lat) AS min_lat"),
        F.expr("max(greatest(low.lon, high.lon)) AS max_lon"),
        F.expr("max(high.lat) AS max_lat"),
        F.expr(
            "collect_list(struct(low.lon AS x1, low.lat AS y1, high.lon AS x2, high.lat AS y2)) AS edges"
        ),
    )
    polygon_window = "OVER (PARTITION BY poly_id ORDER BY piece_no, ring_no, arc_no)"
    enriched_arcs = arcs.selectExpr(
        *_ARC_KEY,
        f"first(start.wmo_reg) {polygon_window} AS wmo_reg",
        f"first(start.wmo_subreg) {polygon_window} AS wmo_subreg",
        f"row_number() {polygon_window} = 1 AS is_first_arc",
        f"min(min_lon) OVER (PARTITION BY {', '.join(_RING_KEY)}) AS ring_min_lon",
        "start.lon AS mark_lon",
        "start.lat AS mark_lat",
        *_SOUTH_WEST,
        *_NORTH_EAST,
        "edges",
    )
    return RegionLayer(
        *write_with_metrics(materialize, enriched_arcs.hint("rebalance"), "count(*)")
    )


def _explode_box_cells(
    df: DataFrame, min_corner: Point, max_corner: Point
) -> DataFrame:
    """Explode rows into the cells their bounding box intersects, at every grid level with cells larger than the box.

    `is_finest` flags the finest of these levels. A box intersects at most four cells per level.
    """
    extent = f"greatest(({max_corner[0]}) - ({min_corner[0]}), ({max_corner[1]}) - ({min_corner[1]}))"
    grids = ", ".join(
        f"(double('{size}'), double('{finer_size}'))"
        for finer_size, size in pairwise((-1, *_GRID_CELL_SIZES))
    )
    with_grids = df.selectExpr("*", f"inline(array({grids})) AS (grid, finer)").filter(
        f"grid > {extent}"
    )
    is_finest = F.expr(f"finer <= {extent} AS is_finest")
    return with_grids.select(
        "*", is_finest, *geometry.explode_box_cells(min_corner, max_corner, "grid")
    ).drop("finer")


def _build_box_index(boxes: DataFrame) -> DataFrame:
    """Index boxes by grid cell, with `all_finer` true at each level and an extra false row at their finest level."""
    cells = _explode_box_cells(boxes, _SOUTH_WEST, _NORTH_EAST).selectExpr(
        "*", "explode(array(true, false)) all_finer"
    )
    return cells.filter("all_finer OR is_finest")


def _join_nearby_boxes(points: DataFrame, index: DataFrame, radius: str) -> DataFrame:
    """Join points to the indexed boxes within `radius`. Duplicate matches are possible unless the radius is 0.

    The finest grid level that fits the radius returns all smaller boxes; each coarser level returns boxes of its size.
    """
    probes = _explode_box_cells(
        points, *geometry.bounding_box_around(_POSITION, radius)
    )
    box_distance = geometry.box_distance(_POSITION, _SOUTH_WEST, _NORTH_EAST)
    matches = probes.withColumnRenamed("is_finest", "all_finer").join(
        index, [*_CELL_KEY, "all_finer"]
    )
    return matches.filter(box_distance <= F.expr(radius))


def _distinct_positions(entries: DataFrame, at_most: int | None = None) -> DataFrame:
    """Return the distinct finite positions, deduplicating before repartitioning unless all entries fit in one task."""
    points = entries.filter(is_finite("lon") & is_finite("lat")).selectExpr(
        "lon + 0D AS lon", "lat + 0D AS lat"
    )
    hashed_points = points.withColumn("spot", F.hash(*_POSITION))
    if at_most is not None and at_most <= get_max_rows_per_task(entries.sparkSession):
        return repartition_for_compute(hashed_points, "spot").distinct()
    return repartition_for_compute(hashed_points.distinct(), "spot")


def _attach(
    entries: DataFrame,
    position_results: DataFrame,
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    result_columns = [
        name for name in position_results.columns if name not in _POINT_KEY
    ]
    return lookup_join(entries, position_results, list(_POSITION), how, at_most).select(
        *entries.columns, *result_columns
    )


def _find_containing_polygons(positions: DataFrame, layer: RegionLayer) -> DataFrame:
    """Return the `poly_id` of every polygon that contains each position.

    Uses ray casting: a point is inside if its eastward ray crosses an odd number of edges. An arc therefore
    only needs testing against points in its bounding box, extended west to the minimum longitude of its ring.
    """
    extended_box_index = _build_box_index(
        layer.arcs.selectExpr(
            *_ARC_KEY, "ring_min_lon AS min_lon", "min_lat", *_NORTH_EAST
        )
    )
    return (
        layer.edges_of(
            _join_nearby_boxes(positions, layer.lookup(extended_box_index), "0")
        )
        .groupBy(*_POINT_KEY, "poly_id")
        .agg(
            F.count_if(geometry.ray_crosses(_POSITION, *_EDGE_ENDPOINTS)).alias(
                "crossings"
            ),
            F.bool_or(geometry.is_on_segment(_POSITION, *_EDGE_ENDPOINTS)).alias(
                "on_border"
            ),
        )
        .filter("crossings % 2 = 1 AND NOT on_border")
        .select(*_POINT_KEY, "poly_id")
    )


def _find_nearest_polygon(positions: DataFrame, layer: RegionLayer) -> DataFrame:
    """Return the `poly_id` and `distance_deg` of the nearest exterior ring for each position.

    The distance to any vertex is an upper bound. One landmark vertex from each of the point's cells gives
    an initial search radius, and one from each arc within that radius tightens it. Exact distances are
    computed only for arcs within the tightened radius.
    """
    exterior_index = _build_box_index(layer.arcs.filter("ring_no = 0").drop("edges"))
    landmarks = exterior_index.groupBy(*_CELL_KEY).agg(
        F.min("mark_lon").alias("mark_lon"),
        F.min_by("mark_lat", "mark_lon").alias("mark_lat"),
    )
    radius = (
        F.min(geometry.distance(_POSITION, _LANDMARK)) * (1 + _TIE_TOLERANCE)
        + 2 * _TIE_TOLERANCE
    ).alias("reach")

    def find_candidate_arcs(with_landmarks: DataFrame) -> DataFrame:
        return _join_nearby_boxes(
            with_landmarks.groupBy(*_POINT_KEY).agg(radius),
            layer.lookup(exterior_index),
            "reach",
        )

    initial_landmarks = _explode_box_cells(positions, _POSITION, _POSITION).join(
        layer.lookup(landmarks), _CELL_KEY
    )
    return (
        layer.edges_of(find_candidate_arcs(find_candidate_arcs(initial_landmarks)))
        .groupBy(*_POINT_KEY, "poly_id")
        .agg(F.min(geometry.segment_distance(_POSITION, *_EDGE_ENDPOINTS)).alias("gap"))
        .withColumn("distance_deg", F.min("gap").over(Window.partitionBy(*_POINT_KEY)))
        .filter(f"gap <= distance_deg + {_TIE_TOLERANCE}")
        .groupBy(*_POINT_KEY)
        .agg(
            F.min("poly_id").alias("poly_id"),
            F.min("distance_deg").alias("distance_deg"),
        )
    )


def join_point_in_polygon(entries: DataFrame, layer: RegionLayer) -> DataFrame:
    """Return one row per entry and containing polygon. Points in holes or on borders do not match.

    Adds `poly_id`, `n_containing` (above 1 where polygons overlap) and `is_first` (true for the lowest `poly_id`).
    """
    position_window = Window.partitionBy(*_POINT_KEY)
    overlap_columns = {
        "n_containing": F.count("*").over(position_window).cast("int"),
        "is_first": F.col("poly_id") == F.min("poly_id").over(position_window),
    }
    return _attach(
        entries,
        _find_containing_polygons(_distinct_positions(entries), layer).withColumns(
            overlap_columns
        ),
    )


def join_nearest_polygon(entries: DataFrame, layer: RegionLayer) -> DataFrame:
    """Return the entries that have a position, with the `poly_id` and `distance_deg` of the nearest exterior ring.

    There is no maximum distance. Ties are broken by the lowest `poly_id`.
    """
    return _attach(entries, _find_nearest_polygon(_distinct_positions(entries), layer))


def assign_region(
    entries: DataFrame, layer: RegionLayer, at_most: int | None = None
) -> DataFrame:
    """Assign each entry the region of its containing polygon with the lowest id, falling back to the nearest polygon.

    `match_kind` is `inside`, `nearest`, or `none` for an entry without a position. `at_most` is an optional upper
    bound on the number of entries.
    """
    positions = _distinct_positions(entries, at_most)
    first_containing = (
        _find_containing_polygons(positions, layer)
        .groupBy(*_POINT_KEY)
        .agg(F.min("poly_id").alias("poly_id"))
    )
    with_polygon = materialize_joined(
        positions.join(first_containing, _POINT_KEY, "left")
    )
    inside = with_polygon.filter("poly_id IS NOT NULL").selectExpr(
        "*", "0D AS distance_deg", "'inside' AS match_kind"
    )
    outside = _find_nearest_polygon(
        repartition_for_compute(
            with_polygon.filter("poly_id IS NULL").drop("poly_id"), "spot"
        ),
        layer,
    )
    matches = inside.unionByName(outside.selectExpr("*", "'nearest' AS match_kind"))
    codes = layer.lookup(
        layer.arcs.filter("is_first_arc").select("poly_id", "wmo_reg", "wmo_subreg")
    )
    regions = matches.join(codes, "poly_id").select(
        *_POSITION, "match_kind", "poly_id", "wmo_reg", "wmo_subreg", "distance_deg"
    )
    return _attach(entries, regions, "left", at_most).fillna({"match_kind": "none"})
