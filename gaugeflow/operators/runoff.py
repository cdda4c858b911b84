"""Specific discharge (litres per second per square kilometre of drainage area) by region, grid cell and basin.

All operators take the output of `filter_calendar_years` and join station attributes before exploding it into months.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import DEFAULT_CONFIG
from gaugeflow.execution import materialize
from gaugeflow.functions.arrays import array_sum
from gaugeflow.operators.catalog import get_first_entries
from gaugeflow.operators.regions import RegionLayer, assign_region
from gaugeflow.operators.screening import filter_min_area
from gaugeflow.operators.series import explode_monthly_values
from gaugeflow.relational.ordering import exact_median
from gaugeflow.relational.skew import HotKeys
from gaugeflow.schemas import ENTRY_KEY

_LITRES_PER_M3 = 1000


def _monthly_specific_discharge(years_with_area: DataFrame) -> DataFrame:
    specific_discharge = _LITRES_PER_M3 * F.col("discharge") / F.col("area")
    return explode_monthly_values(years_with_area).withColumn(
        "specific", specific_discharge
    )


def regional_runoff(
    eligible_entries: DataFrame, years: DataFrame, layer: RegionLayer
) -> DataFrame:
    """Compute area-weighted runoff per subregion and year, using each station's first eligible entry."""
    stations = materialize(
        get_first_entries(eligible_entries, *ENTRY_KEY, "lon", "lat", "area")
    )
    station_regions = (
        assign_region(stations, layer)
        .select("station_id", "area", "wmo_reg", "wmo_subreg")
        .dropna()
    )
    n_values = F.size("present")
    return (
        years.join(station_regions, "station_id")
        .withColumn("present", F.array_compact("discharges"))
        .groupBy("wmo_reg", "wmo_subreg", "obs_year")
        .agg(
            F.count("*").alias("n_stations"),
            F.sum(n_values).alias("n_values"),
            (
                _LITRES_PER_M3
                * F.sum(array_sum("present"))
                / F.sum(n_values * F.col("area"))
            ).alias("specific_discharge"),
        )
    )


def gridded_runoff(
    eligible_entries: DataFrame, years: DataFrame, cells_per_degree: int = 2
) -> DataFrame:
    """Compute the exact median specific discharge per grid cell and month. Empty cells are omitted."""
    cell_key = ["cell_x", "cell_y"]
    cell_indices = [
        F.floor(cells_per_degree * F.col(axis)).cast("int") for axis in ("lon", "lat")
    ]
    positions = get_first_entries(eligible_entries, "lon", "lat", "area").dropna()
    stations = materialize(
        positions.select("station_id", "area", *cell_indices).toDF(
            "station_id", "area", *cell_key
        )
    )
    hot_cells = HotKeys.of(stations, cell_key)
    years_with_cell = years.join(stations, "station_id")
    if hot_cells.table is None:
        years_with_cell = years_with_cell.repartition(*cell_key, "obs_year")
    medians = exact_median(
        _monthly_specific_discharge(years_with_cell),
        [*cell_key, "obs_year", "obs_date"],
        "specific",
        "station_id",
        hot_cells,
    )
    return medians.selectExpr(
        *cell_key, "obs_date", "group_size AS n_stations", "median AS median_specific"
    )


def approx_basin_quantiles(
    entries: DataFrame,
    years: DataFrame,
    percentiles: tuple[int, ...] = (10, 50, 90),
    min_area: float = DEFAULT_CONFIG.min_area,
) -> DataFrame:
    """Estimate quantiles of each basin's monthly specific discharge using mergeable sketches.

    The rank error is at most 0.05 percent of the number of values in the basin.
    """
    stations = filter_min_area(
        get_first_entries(entries, "basin_code", "area"), min_area
    )
    values = _monthly_specific_discharge(years.join(stations, "station_id"))
    basin_quantiles = values.groupBy("basin_code").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx(
            "specific", [percentile / 100 for percentile in percentiles], 2000
        ).alias("estimates"),
    )
    per_percentile = basin_quantiles.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "pct")
    )
    return per_percentile.selectExpr(
        "basin_code", "pct", "n_values", "estimates[index] AS estimate"
    )
