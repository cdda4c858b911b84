"""Infer river network topology from the catalog and compute the water balance between gauges.

Water flows towards larger drainage areas. Every link points to a larger (area, station_id), so the
graph is acyclic and forms a forest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import DEFAULT_CONFIG, Bounds
from gaugeflow.execution import materialize, materialize_joined
from gaugeflow.functions.geometry import distance
from gaugeflow.functions.text import dataset_label, null_if_empty
from gaugeflow.operators.catalog import get_first_entries
from gaugeflow.operators.neighbours import (
    CELL_KEY,
    XY_COLUMNS,
    explode_nearby_cells,
    with_grid_cell,
)
from gaugeflow.operators.screening import filter_min_area, is_out_of_bounds
from gaugeflow.relational.graphs import compute_forest_stats
from gaugeflow.relational.ordering import with_adjacent_row
from gaugeflow.relational.skew import HotKeys, tiled_pair_join

_RIVER_KEY = ["basin_code", "river"]
_NEARBY_METRES = 2048.0


def _prepare_gauges(entries: DataFrame, bounds: Bounds) -> DataFrame:
    """Return stations with a drainage area, normalizing river names and nulling out-of-bounds coordinates."""
    stations = get_first_entries(
        entries, *_RIVER_KEY, "area", "altitude", "x", "y", "lon", "lat"
    )
    position = {
        axis: F.when(~is_out_of_bounds(bounds), F.col(axis)) for axis in ("x", "y")
    }
    cleaned = stations.withColumns(
        position | {"river": null_if_empty(dataset_label(F.col("river")))}
    )
    return filter_min_area(cleaned, 0.0).drop("lon", "lat")


def _max_upstream_distance(area_col: str) -> Column:
    """Return the maximum distance to an upstream gauge in metres: twice the Hack's law stream length, at least 20 km."""
    return 1000 * F.greatest(2 * 1.4 * F.pow(area_col, 0.6), F.lit(20.0))


def _build_same_river_links(gauges: DataFrame) -> DataFrame:
    """Link each gauge to the one with the next larger area in the same basin and river, unless it is too far away."""
    gauges_with_river = gauges.filter("river IS NOT NULL")
    sort_columns = ["area", "station_id"]
    with_next = with_adjacent_row(
        gauges_with_river,
        _RIVER_KEY,
        sort_columns,
        HotKeys.of(gauges_with_river, _RIVER_KEY),
        [*sort_columns, "x", "y"],
        step=1,
    )
    distance_m = distance(("x", "y"), ("adjacent.x", "adjacent.y"))
    is_valid_link = F.col("adjacent").isNotNull() & (
        distance_m.isNull() | (distance_m <= _max_upstream_distance("adjacent.area"))
    )
    return with_next.filter(is_valid_link).selectExpr(
        "station_id",
        "adjacent.station_id AS downstream_id",
        "'same_river' AS link_kind",
        "area",
    )


def _find_nearest_receivers(
    terminal_gauges: DataFrame, receivers: DataFrame
) -> DataFrame:
    """Find the nearest eligible receiver in the same basin for each terminal gauge.

    Each receiver is joined on a grid whose cell size is its search radius (`reach`) rounded up to a power of two.
    """
    receivers = receivers.withColumn("grid", F.pow(2.0, F.ceil(F.log2("reach"))))
    # Safe to collect: there are only about a thousand possible powers of two.
    cell_sizes = [
        row.grid for row in receivers.select("grid").distinct().collect()
    ] or [_NEARBY_METRES]
    join_keys = ["basin_code", "grid", *CELL_KEY]
    terminal_cells = with_grid_cell(
        terminal_gauges.withColumn("grid", F.explode(F.lit(cell_sizes))), "grid"
    )
    receiver_cells = explode_nearby_cells(receivers, "reach", "grid").select(
        *join_keys, F.struct(*receivers.columns).alias("main")
    )
    distance_m = distance(XY_COLUMNS, ("main.x", "main.y"))
    return (
        tiled_pair_join(terminal_cells, receiver_cells.hint("merge"), join_keys)
        .filter("main.room > area AND main.altitude <= altitude")
        .filter(distance_m <= F.col("main.reach"))
        .groupBy("station_id")
        .agg(
            F.min(F.struct(distance_m, "main.station_id"))["station_id"].alias(
                "downstream_id"
            )
        )
    )


def _build_confluence_links(
    gauges: DataFrame, same_river_links: DataFrame
) -> DataFrame:
    """Link the terminal gauge of each river to the nearest gauge in the basin that could receive its water.

    The receiver must be at the same or a lower altitude, have the terminal gauge within its maximum upstream
    distance, and have an incremental drainage area (beyond its own upstream gauge) larger than the tributary's.
    Where gauges are dense, an initial short-radius search resolves most rivers.
    """
    located_gauges = gauges.dropna(subset=[*XY_COLUMNS, "altitude"]).drop("river")
    upstream_areas = same_river_links.selectExpr(
        "downstream_id AS station_id", "area AS area_above"
    )
    receiver_limits = {
        "room": F.expr("area - coalesce(area_above, 0)"),
        "reach": _max_upstream_distance("area"),
    }
    receivers = materialize_joined(
        located_gauges.join(upstream_areas, "station_id", "left").withColumns(
            receiver_limits
        )
    )
    terminal_gauges = materialize(
        located_gauges.join(same_river_links, "station_id", "left_anti")
    )
    initial_radius = F.least("reach", F.lit(_NEARBY_METRES))
    nearby_links = materialize_joined(
        _find_nearest_receivers(
            terminal_gauges, receivers.withColumn("reach", initial_radius)
        )
    )
    distant_links = _find_nearest_receivers(
        materialize(terminal_gauges.join(nearby_links, "station_id", "left_anti")),
        receivers,
    )
    return nearby_links.union(distant_links).withColumn(
        "link_kind", F.lit("confluence")
    )


def compute_water_balance(links: DataFrame, years: DataFrame) -> DataFrame:
    """Compute mean outflow and inflow for each gauge with direct upstream gauges, over the months all of them reported."""
    monthly_totals = ", ".join(
        f"struct(sum(discharges[{i}]) AS inflow, count(discharges[{i}]) AS n)"
        for i in range(12)
    )
    inflows = (
        years.join(links, "station_id")
        .groupBy(F.col("downstream_id").alias("station_id"), "obs_year")
        .agg(F.expr(f"array({monthly_totals})").alias("inflows"))
    )
    months = inflows.join(years, ["station_id", "obs_year"]).selectExpr(
        "station_id", "inline(arrays_zip(inflows, discharges)) AS (above, outflow)"
    )
    fan_in = links.groupBy(F.col("downstream_id").alias("station_id")).agg(
        F.count("*").alias("n_inflows")
    )
    means_by_inflow_count = (
        months.filter("outflow IS NOT NULL")
        .groupBy("station_id", F.col("above.n").alias("n_inflows"))
        .agg(
            F.count("*").alias("n_months"),
            F.avg("above.inflow").alias("mean_inflow"),
            F.avg("outflow").alias("mean_outflow"),
        )
    )
    return fan_in.join(means_by_inflow_count, ["station_id", "n_inflows"], "left")


def infer_river_network(
    entries: DataFrame,
    years: DataFrame,
    bounds: Bounds = DEFAULT_CONFIG.bounds,
    loss_tolerance: float = 0.1,
    min_months: int = 12,
) -> DataFrame:
    """Return the downstream link, network statistics and water balance of each station with a drainage area.

    The catalog does not record where rivers meet, so a `confluence` link is a heuristic: it points to the
    nearest eligible receiver, no matter how many ineligible gauges are closer.

    `balance` is `headwater` if there is no upstream gauge, `unchecked` if there are too few common months,
    `losing` if outflow is below the direct inflow by more than `loss_tolerance`, and otherwise `consistent`. A
    losing gauge suggests a withdrawal, an incorrect rating curve or an incorrect area in the catalog.
    """
    gauges = materialize(_prepare_gauges(entries, bounds))
    same_river_links = materialize(_build_same_river_links(gauges))
    confluence_links = _build_confluence_links(gauges, same_river_links)
    links = materialize_joined(
        same_river_links.drop("area").unionByName(confluence_links)
    )
    linked_gauges = gauges.select("station_id", *_RIVER_KEY, "area").join(
        links, "station_id", "left"
    )
    network_stats = compute_forest_stats(
        linked_gauges.selectExpr("station_id AS node", "downstream_id AS parent")
    ).selectExpr(
        "node AS station_id",
        "root AS outlet_id",
        "depth AS n_downstream",
        "n_descendants AS n_upstream",
    )
    balance = (
        F.when(F.col("n_inflows") == 0, "headwater")
        .when(F.col("n_months") < min_months, "unchecked")
        .when(
            F.col("mean_outflow") < (1 - loss_tolerance) * F.col("mean_inflow"),
            "losing",
        )
        .otherwise("consistent")
    )
    return (
        linked_gauges.join(network_stats, "station_id")
        .join(compute_water_balance(links, years), "station_id", "left")
        .fillna(0, ["n_inflows", "n_months"])
        .withColumn("balance", balance)
    )
