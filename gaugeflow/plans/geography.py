"""Geospatial queries on station locations."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.execution import materialize, new_scratch_path
from gaugeflow.jobs import repairs
from gaugeflow.jobs.dataset import prepare_region_layer
from gaugeflow.operators import (
    coordinates,
    neighbours,
    regions,
    river_network,
    thinning,
)
from gaugeflow.operators.catalog import get_station_positions
from gaugeflow.plans.inputs import Inputs
from gaugeflow.schemas import ENTRY_KEY


def _matched(
    inputs: Inputs, spatial_join: Callable[[DataFrame, regions.RegionLayer], DataFrame]
) -> DataFrame:
    points = inputs.stations.select(*ENTRY_KEY, "station_id", "lon", "lat")
    return spatial_join(points, regions.prepare_regions(inputs.vertices)).drop(
        "lon", "lat"
    )


def prepare_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored region layer's polygons with their codes, boundary statistics and bounding boxes."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "regions")
    return prepare_region_layer(spark, inputs.regions_path, output_dir).read("polygons")


def stations_in_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catalog entry to every polygon that contains it."""
    return _matched(Inputs(spark, data_dir), regions.join_point_in_polygon)


def nearest_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest region boundary to each catalog entry and the distance to it."""
    return _matched(Inputs(spark, data_dir), regions.join_nearest_polygon)


def assign_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each entry to the first hydrological region that contains it, falling back to the nearest."""
    return _matched(Inputs(spark, data_dir), regions.assign_region)


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours."""
    return neighbours.nearest_stations(
        get_station_positions(Inputs(spark, data_dir).stations)
    )


def thin_station_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of the eligible stations spaced more than 2 km apart, preferring long records."""
    inputs = Inputs(spark, data_dir)
    record_lengths = inputs.records.filter("n_valid > 0").selectExpr(
        "station_id", "int(n_on_calendar) AS n_values"
    )
    return thinning.thin_station_network(
        get_station_positions(inputs.eligible).join(record_lengths, "station_id")
    )


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates that are far from those of the other stations in the same basin."""
    return coordinates.coordinate_outliers(Inputs(spark, data_dir).stations)


def suggest_coordinate_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the single-digit deletions that would bring out-of-bounds entries back in bounds, best first."""
    return coordinates.suggest_coordinate_fixes(Inputs(spark, data_dir).stations)


def relocate_other_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corrected positions for entries whose coordinates are in the newer national grid (Lambert-93)."""
    return coordinates.relocate_other_projection(Inputs(spark, data_dir).stations)


def infer_river_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each gauge's next downstream gauge, its upstream gauges and its water balance."""
    inputs = Inputs(spark, data_dir)
    return river_network.infer_river_network(inputs.stations, materialize(inputs.years))


def diagnose_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose projected or geographic coordinates are missing, swapped or inconsistent."""
    return coordinates.diagnose_positions(Inputs(spark, data_dir).stations)


def repair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and flag catalog positions in the wrong projection, with each entry's screening before and after."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "catalog")
    input_paths = inputs.stations_path, inputs.readings_path, inputs.denied_path
    return repairs.repair_catalog(spark, *input_paths, output_dir).read("catalog")
