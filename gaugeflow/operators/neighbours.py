"""Distance joins and nearest-neighbour searches in the x, y plane. All expect one row per station with finite `x` and `y`."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.execution import materialize, write_with_metrics
from gaugeflow.functions.geometry import (
    bounding_box_around,
    grid_cell_index,
    explode_box_cells,
    distance,
    z_order_key,
)
from gaugeflow.relational.skew import lookup_join, tiled_pair_join

XY_COLUMNS = ("x", "y")
CELL_KEY = ["cell_x", "cell_y"]

# Pads the bounding box so that floating-point error cannot exclude points on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-9

# Each block of periods (the `era` column) is encoded as a bitmask in one 64-bit long.
_PERIODS_PER_BLOCK = 64


def with_grid_cell(points: DataFrame, cell_size: str | float) -> DataFrame:
    return points.withColumns(
        {
            "cell_x": grid_cell_index("x", cell_size),
            "cell_y": grid_cell_index("y", cell_size),
        }
    )


def tight_cell_size(radius: float) -> float:
    """Return a cell size small enough that any two points in a cell are within `radius` of each other."""
    return 0.7 * radius


def with_tight_cell(points: DataFrame, radius: float) -> DataFrame:
    return with_grid_cell(points, tight_cell_size(radius))


def explode_nearby_cells(
    points: DataFrame, radius: str | float, cell_size: str | float
) -> DataFrame:
    """Explode each point into one row per grid cell that may contain a point within `radius` of it."""
    return points.select(
        "*",
        *explode_box_cells(
            *bounding_box_around(XY_COLUMNS, f"{radius} * {_TOLERANCE_FACTOR}D"),
            cell_size,
        ),
    )


def is_own_cell(cell_size: float) -> Column:
    """Check whether a row from `explode_nearby_cells` refers to the cell containing the point itself."""
    return (F.col("cell_x") == grid_cell_index("x", cell_size)) & (
        F.col("cell_y") == grid_cell_index("y", cell_size)
    )


def drop_isolated(points: DataFrame, radius: float) -> DataFrame:
    """Drop stations whose cell counts rule out any neighbour within `radius`, without generating pairs."""
    nearby_cells = explode_nearby_cells(points, radius, radius)
    cell_counts = nearby_cells.groupBy(*CELL_KEY).agg(
        F.count("*").alias("n_in_reach"),
        F.max(F.when(is_own_cell(radius), F.col("station_id"))).alias("station_id"),
    )
    return points.join(
        cell_counts.filter("n_in_reach = 1").select("station_id"),
        "station_id",
        "left_anti",
    )


def distance_join(
    points: DataFrame,
    other_points: DataFrame,
    radius: float,
    except_within: str | None = None,
) -> DataFrame:
    """Join points at most `radius` apart, returning the two rows as structs `a` and `b`, plus `distance_m`.

    Pairs that share a non-null value in the `except_within` column are excluded before pairs are generated.
    """
    # Rows may carry a whole series, so limit replication: at this size a row goes to two cells on average.
    cell_size, join_keys = 4 * radius, CELL_KEY
    left = with_grid_cell(points, cell_size).select(
        *CELL_KEY, F.struct(*points.columns).alias("a")
    )
    right = explode_nearby_cells(other_points, radius, cell_size).select(
        *CELL_KEY, F.struct(*other_points.columns).alias("b")
    )
    if except_within is not None:
        left = left.withColumn("part", F.struct(f"a.{except_within}"))
        join_keys = [*CELL_KEY, "part"]
        right = lookup_join(right, left.select(*join_keys).distinct(), CELL_KEY).filter(
            f"(part.{except_within} = b.{except_within}) IS NOT TRUE"
        )
    pairs = tiled_pair_join(left, right.hint("merge"), join_keys)
    return pairs.select(
        "a", "b", distance(("a.x", "a.y"), ("b.x", "b.y")).alias("distance_m")
    ).filter(F.col("distance_m") <= radius)


def close_pairs(
    points: DataFrame, radius: float, except_within: str | None = None
) -> DataFrame:
    """Self-join the points with `distance_join`, returning each pair once with the smaller station id in `a`."""
    return distance_join(points, points, radius, except_within).filter(
        "a.station_id < b.station_id"
    )


def _sites_with_search_radius(
    points: DataFrame, k: int, group_cols: tuple[str, ...]
) -> DataFrame:
    """Return each site (distinct position) with its k + 1 smallest `ids` and a search radius covering k other sites.

    Ties are broken by the smaller id, so no other co-located station can be a nearest neighbour. The radius
    (`reach`) is derived from adjacent sites on the Z-order curve, and is null if there are too few.
    """
    rank_in_site = F.row_number().over(
        Window.partitionBy(*group_cols, *XY_COLUMNS).orderBy("station_id")
    )
    top_stations = points.withColumn("in_pile", rank_in_site).filter(
        f"in_pile <= {k + 1}"
    )
    sites = top_stations.groupBy(*group_cols, *XY_COLUMNS).agg(
        F.collect_list("station_id").alias("ids")
    )
    z_partitioned = sites.withColumn("z", z_order_key(XY_COLUMNS)).repartitionByRange(
        *group_cols, "z"
    )
    z_order_window = (
        f"PARTITION BY {', '.join(['stretch', *group_cols])} ORDER BY z, x, y"
    )
    offsets = [offset for offset in range(-k, k + 1) if offset]
    adjacent_sites_sql = ", ".join(
        f"lead((x, y), {offset}) OVER ({z_order_window})" for offset in offsets
    )
    distances = F.array(
        *(
            distance(XY_COLUMNS, (f"nearby[{i}].x", f"nearby[{i}].y"))
            for i in range(len(offsets))
        )
    )
    return (
        z_partitioned.withColumn("stretch", F.spark_partition_id())
        .selectExpr("*", f"array({adjacent_sites_sql}) AS nearby")
        .select(
            *group_cols,
            *XY_COLUMNS,
            "ids",
            F.array_sort(distances)[k - 1].alias("reach"),
        )
    )


def _assign_site_grids(
    points: DataFrame, k: int, group_cols: tuple[str, ...]
) -> tuple[DataFrame, list[float]]:
    """Return the materialized `_sites_with_search_radius` with each site's cell size (`grid`), and the distinct sizes."""
    grid_sql = "if(reach < 1e300, pow(4, ceil(log(4, greatest(reach, 1e-9)))), double('inf')) AS grid"
    sites = materialize(
        _sites_with_search_radius(points, k, group_cols).selectExpr("*", grid_sql)
    )
    # Safe to collect: there are only about 500 possible powers of four in this range.
    return sites, [row.grid for row in sites.select("grid").distinct().collect()] or [
        math.inf
    ]


def _explode_search_cells(sites: DataFrame) -> DataFrame:
    return explode_nearby_cells(sites, "if(reach < 1e300, reach, 0)", "grid")


def _explode_grid_levels(points: DataFrame, cell_sizes: list[float]) -> DataFrame:
    return with_grid_cell(
        points.withColumn("grid", F.explode(F.lit(cell_sizes))), "grid"
    )


def nearest_stations(
    points: DataFrame, k: int = 3, group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Return each station's exact k nearest neighbours, with no distance limit. Ties are broken by the smaller id.

    Each site searches a grid whose cell size is its search radius rounded up to a power of four. Dense areas
    therefore use fine cells and isolated outliers use coarse ones, so few sites search any one cell.
    With `group_cols`, a station has one input row per group and its neighbours are found within each group.
    """
    points = materialize(points.select("station_id", *group_cols, *XY_COLUMNS))
    sites, cell_sizes = _assign_site_grids(points, k, group_cols)
    search_cells = _explode_search_cells(sites.drop("ids"))
    targets = _explode_grid_levels(sites, cell_sizes)
    target_cells = targets.selectExpr(
        *group_cols, "grid", *CELL_KEY, "x AS other_x", "y AS other_y", "ids"
    )
    distance_window = Window.partitionBy(*group_cols, *XY_COLUMNS).orderBy(
        "distance_m", "neighbour_id"
    )
    nearest = (
        tiled_pair_join(
            search_cells, target_cells.hint("merge"), [*group_cols, "grid", *CELL_KEY]
        )
        .withColumn("distance_m", distance(XY_COLUMNS, ("other_x", "other_y")))
        .filter("reach IS NULL OR distance_m <= reach")
        .withColumn("neighbour_id", F.explode("ids"))
        .withColumn("place", F.row_number().over(distance_window))
        .filter(f"place <= {k + 1}")
        .groupBy(*group_cols, *XY_COLUMNS)
        .agg(F.expr("sort_array(collect_list((distance_m, neighbour_id))) AS nearest"))
    )
    top_k_excluding_self = (
        f"slice(filter(nearest, other -> other.neighbour_id != station_id), 1, {k})"
    )
    return (
        lookup_join(points, nearest, [*group_cols, *XY_COLUMNS])
        .selectExpr(
            "station_id",
            *group_cols,
            f"posexplode({top_k_excluding_self}) AS (index, other)",
        )
        .selectExpr(
            "station_id",
            *group_cols,
            "index + 1 AS neighbour_rank",
            "other.neighbour_id",
            "other.distance_m",
        )
    )


def _filter_top_k_per_batch(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter each batch to candidates that are among the k nearest to their `site` in any of their `periods`."""
    for batch in batches:
        batch = batch.sort_by(
            [(name, "ascending") for name in ("site", "distance_m", "neighbour_id")]
        )
        period_bits = np.unpackbits(batch["periods"].to_numpy().view(np.uint8)).reshape(
            -1, _PERIODS_PER_BLOCK
        )
        n_preceding = np.cumsum(period_bits, axis=0, dtype=np.int32) - period_bits
        site_offsets = np.append(0, pc.run_end_encode(batch["site"]).run_ends)
        rank_in_site = n_preceding - np.repeat(
            n_preceding[site_offsets[:-1]], np.diff(site_offsets), axis=0
        )
        yield batch.filter((period_bits & (rank_in_site < k)).any(axis=1))


def nearest_in_any_period(points: DataFrame, k: int, period_col: str) -> DataFrame:
    """Return the distinct (station_id, neighbour_id) of `nearest_stations` grouped by an integer `period_col`, e.g. year.

    Neighbours rarely change between periods. Both sides of the join therefore encode their periods as a bitmask,
    so a pair is shuffled once for all the periods it shares.
    """
    points, max_period = write_with_metrics(
        materialize,
        points.select("station_id", period_col, *XY_COLUMNS),
        f"max({period_col})",
    )
    sites, cell_sizes = _assign_site_grids(points, k, (period_col,))
    period_offset = f"({max_period or 0} - {period_col})"
    period_block = F.expr(f"{period_offset} div {_PERIODS_PER_BLOCK} AS era")
    period_mask = F.expr(
        f"bit_or(shiftleft(1L, int({period_offset} % {_PERIODS_PER_BLOCK}))) AS periods"
    )
    # Use a string key, as Spark reshuffles for every step keyed by doubles. Adding zero normalizes -0.0 to 0.0.
    site_key = F.concat_ws(" ", "era", F.col("x") + 0.0, F.col("y") + 0.0).alias("site")

    max_radius = F.max(F.coalesce("reach", F.lit(math.inf))).alias("reach")
    search_sites = materialize(
        sites.groupBy(period_block, *XY_COLUMNS, "grid").agg(period_mask, max_radius)
    )
    targets = materialize(
        sites.withColumn("id", F.explode("ids"))
        .groupBy(period_block, *XY_COLUMNS, "id")
        .agg(period_mask)
    )
    target_cells = _explode_grid_levels(targets, cell_sizes).selectExpr(
        "era",
        "grid",
        *CELL_KEY,
        "x AS other_x",
        "y AS other_y",
        "id AS neighbour_id",
        "periods AS other_periods",
    )
    candidates = (
        tiled_pair_join(
            _explode_search_cells(search_sites),
            target_cells.hint("merge"),
            ["era", "grid", *CELL_KEY],
        )
        .withColumn("distance_m", distance(XY_COLUMNS, ("other_x", "other_y")))
        .withColumn("periods", F.expr("periods & other_periods"))
        .filter("periods != 0 AND distance_m <= reach")
        .select(site_key, "distance_m", "neighbour_id", "periods")
    )
    nearest = (
        candidates.mapInArrow(
            partial(_filter_top_k_per_batch, k + 1), candidates.schema
        )
        .groupBy("site")
        .agg(
            F.expr(
                "sort_array(collect_list((distance_m, neighbour_id, periods))) AS nearest"
            )
        )
    )
    stations = materialize(
        points.groupBy(period_block, *XY_COLUMNS, "station_id")
        .agg(period_mask)
        .select("station_id", site_key, "periods")
    )
    active_bits = f"filter(sequence(0, {_PERIODS_PER_BLOCK - 1}), bit -> getbit(periods, bit) = 1)"
    neighbours_in_period = "filter(nearest, other -> getbit(other.periods, bit) = 1 AND other.neighbour_id != station_id)"
    top_k_ids = f"flatten(transform({active_bits}, bit -> slice({neighbours_in_period}, 1, {k}).neighbour_id))"
    neighbour_pairs = lookup_join(stations, nearest.hint("merge"), ["site"]).selectExpr(
        "station_id", f"explode(array_distinct({top_k_ids})) AS neighbour_id"
    )
    return neighbour_pairs.distinct()
