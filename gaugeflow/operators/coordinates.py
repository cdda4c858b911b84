"""Detect invalid station coordinates, suggest fixes and apply the unambiguous ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.config import DEFAULT_CONFIG, Bounds
from gaugeflow.functions.geometry import distance, is_outside
from gaugeflow.functions.numbers import is_finite
from gaugeflow.functions.projection import LAMBERT_93, with_grid_position, with_lon_lat
from gaugeflow.operators.catalog import nullify_non_finite
from gaugeflow.operators.screening import is_out_of_bounds
from gaugeflow.relational.ordering import exact_median
from gaugeflow.relational.skew import HotKeys
from gaugeflow.schemas import ENTRY_KEY

# Bounding box of France in each projection, as (x range, y range) in metres.
_LAMBERT_II_FRANCE_BOUNDS = (0, 1_300_000), (1_600_000, 2_800_000)
_LAMBERT_93_FRANCE_BOUNDS = (0, 1_300_000), (6_000_000, 7_200_000)


def _is_within_ranges(
    ranges: tuple[tuple[int, int], ...], x: str = "x", y: str = "y"
) -> Column:
    return F.col(x).between(*ranges[0]) & F.col(y).between(*ranges[1])


def _unpivot_coordinates(entries: DataFrame) -> DataFrame:
    unpivoted = entries.unpivot(
        [*ENTRY_KEY, "station_id"], ["x", "y"], "axis", "coordinate"
    )
    return unpivoted.filter(is_finite("coordinate"))


def _compute_basin_centres(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute the exact medians of each basin's finite coordinates as `centre_x` and `centre_y`."""
    medians = exact_median(
        _unpivot_coordinates(entries),
        ["basin_code", "axis"],
        "coordinate",
        "row_pos",
        hot_keys,
    )
    pivoted = medians.groupBy("basin_code").pivot("axis", ["x", "y"]).max("median")
    return pivoted.toDF("basin_code", "centre_x", "centre_y")


def coordinate_outliers(entries: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Return the coordinates that differ from their basin's median by more than a factor of `ratio`."""
    hot_keys = HotKeys.of(entries, ["basin_code"])
    coordinates = _unpivot_coordinates(entries)
    coordinate = F.col("coordinate")
    median = F.expr("if(axis = 'x', centre_x, centre_y)")
    return (
        hot_keys.join(coordinates, _compute_basin_centres(entries, hot_keys))
        .filter(
            (median > 0)
            & ((coordinate > ratio * median) | (coordinate < median / ratio))
        )
        .select(
            *coordinates.columns,
            median.alias("basin_median"),
            (coordinate / median).alias("ratio"),
        )
    )


def _is_multi_digit_integer(col_name: str) -> Column:
    return F.col(col_name).between(10, 999_999_999) & (
        F.col(col_name) == F.rint(col_name)
    )


def _single_digit_deletions(col_name: str) -> Column:
    """Return an array of the distinct numbers obtained by deleting one digit from an integer value."""
    digits = F.col(col_name).try_cast("long").cast("string")
    candidates = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda pos: F.overlay(digits, F.lit(""), pos, 1).cast("double"),
    )
    return F.array_distinct(candidates)


def suggest_coordinate_fixes(
    entries: DataFrame, bounds: Bounds = DEFAULT_CONFIG.bounds
) -> DataFrame:
    """Suggest single-digit deletions from x or y that move out-of-bounds entries within bounds.

    An entry usually has several candidates, so they are ranked by distance to the basin centre.
    """

    def to_position_struct(x: Column, y: Column) -> Column:
        return F.struct(x.alias("new_x"), y.alias("new_y"))

    x_candidates = F.transform(
        _single_digit_deletions("x"), lambda x: to_position_struct(x, F.col("y"))
    )
    y_candidates = F.transform(
        _single_digit_deletions("y"), lambda y: to_position_struct(F.col("x"), y)
    )
    out_of_bounds = entries.filter(
        is_out_of_bounds(bounds)
        & _is_multi_digit_integer("x")
        & _is_multi_digit_integer("y")
    )
    candidates = out_of_bounds.select(
        *ENTRY_KEY, "station_id", F.inline(F.concat(x_candidates, y_candidates))
    )
    reprojected = with_lon_lat(
        candidates, source=("new_x", "new_y"), target=("new_lon", "new_lat")
    )
    valid_candidates = reprojected.filter(
        ~is_outside(F.col("new_lon"), F.col("new_lat"), bounds)
    )
    hot_keys = HotKeys.of(entries, ["basin_code"])
    fix_rank = F.row_number().over(
        Window.partitionBy(*ENTRY_KEY).orderBy("distance_m", "new_x", "new_y")
    )
    return (
        hot_keys.join(valid_candidates, _compute_basin_centres(entries, hot_keys))
        .withColumn(
            "distance_m", distance(("new_x", "new_y"), ("centre_x", "centre_y"))
        )
        .withColumn("fix_rank", fix_rank)
        .select(
            *ENTRY_KEY,
            "station_id",
            "fix_rank",
            "new_x",
            "new_y",
            "new_lon",
            "new_lat",
            "distance_m",
        )
    )


def relocate_other_projection(entries: DataFrame) -> DataFrame:
    """Compute `new_lon` and `new_lat` for entries whose x and y are only valid as Lambert-93 coordinates."""
    positions = entries.filter(_is_within_ranges(_LAMBERT_93_FRANCE_BOUNDS)).select(
        *ENTRY_KEY, "station_id", "x", "y"
    )
    return with_lon_lat(positions, LAMBERT_93, target=("new_lon", "new_lat"))


def repair_positions(
    entries: DataFrame, proposals: DataFrame, bounds: Bounds = DEFAULT_CONFIG.bounds
) -> DataFrame:
    """Reproject entries recorded in the wrong projection and return all entries with a `position_flag`.

    The flag is the first match among `relocated`, `proposal` (listed in `proposals`, which are never applied),
    `out_of_bounds`, `missing` and `unchanged`. Relocated entries keep their original values in the `old_*` columns.
    """
    reprojected = with_grid_position(
        relocate_other_projection(entries), ("new_lon", "new_lat"), ("new_x", "new_y")
    )
    proposal_keys = proposals.select(
        *ENTRY_KEY, F.lit(True).alias("is_proposed")
    ).distinct()
    coordinate_columns = ("lon", "lat", "x", "y")
    is_relocated = F.col("new_x").isNotNull()
    position_flag = (
        F.when(is_relocated, "relocated")
        .when(F.col("is_proposed"), "proposal")
        .when(is_out_of_bounds(bounds), "out_of_bounds")
        .when(F.col("lon").isNull() | F.col("lat").isNull(), "missing")
        .otherwise("unchanged")
    )
    audit_columns = {"position_flag": position_flag} | {
        f"old_{name}": F.when(is_relocated, F.col(name)) for name in coordinate_columns
    }
    return (
        nullify_non_finite(entries)
        .join(reprojected.drop("station_id", "x", "y"), ENTRY_KEY, "left")
        .join(proposal_keys, ENTRY_KEY, "left")
        .withColumns(
            audit_columns
            | {name: F.coalesce(f"new_{name}", name) for name in coordinate_columns}
        )
        .select(*entries.columns, *audit_columns)
    )


def diagnose_positions(
    entries: DataFrame,
    tolerance_deg: float = 1e-3,
    bounds: Bounds = DEFAULT_CONFIG.bounds,
) -> DataFrame:
    """Return the entries whose x/y and lon/lat are missing, implausible or inconsistent, with the cause in `fault`.

    The bounds are loose, so a faulty entry with `passes_screening` set may be published in the wrong region.
    """
    positions = nullify_non_finite(
        entries.select(*ENTRY_KEY, "station_id", "x", "y", "lon", "lat")
    )
    derived_lon_lat = ("grid_lon", "grid_lat")
    fault = (
        F.when(F.col("x").isNull() | F.col("y").isNull(), "x_y_missing")
        .when(_is_within_ranges(_LAMBERT_93_FRANCE_BOUNDS), "other_grid")
        .when(_is_within_ranges(_LAMBERT_II_FRANCE_BOUNDS, "y", "x"), "x_y_swapped")
        .when(~_is_within_ranges(_LAMBERT_II_FRANCE_BOUNDS), "off_grid")
        .when(F.col("lon").isNull() | F.col("lat").isNull(), "lon_lat_missing")
        .when(
            distance(("lat", "lon"), derived_lon_lat) <= tolerance_deg,
            "lon_lat_swapped",
        )
        .when(
            distance(("lon", "lat"), derived_lon_lat) > tolerance_deg,
            "lon_lat_elsewhere",
        )
    )
    diagnostics = {"fault": fault, "passes_screening": ~is_out_of_bounds(bounds)}
    return (
        with_lon_lat(positions, target=derived_lon_lat)
        .withColumns(diagnostics)
        .filter("fault IS NOT NULL")
        .drop(*derived_lon_lat)
    )
