"""Queries that compute flow statistics for stations, basins and regions."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import extremes, hydrology, reservoirs, runoff
from gaugeflow.operators.regions import prepare_regions
from gaugeflow.plans.inputs import Inputs


def annual_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discharge and water volume by station and calendar year."""
    return hydrology.annual_discharge(Inputs(spark, data_dir).years)


def seasonal_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean annual cycle and monthly flow coefficients."""
    return hydrology.seasonal_regime(Inputs(spark, data_dir).years)


def flow_duration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discharge that each station equals or exceeds in 5 to 95 percent of its months."""
    return hydrology.flow_duration_curves(Inputs(spark, data_dir).years)


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each value with its station's calendar-month normal and add a 12-month rolling mean."""
    return hydrology.monthly_anomalies(Inputs(spark, data_dir).years)


def low_flow_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's low-flow spells with their duration, minimum discharge and water deficit."""
    return hydrology.low_flow_spells(Inputs(spark, data_dir).years)


def discharge_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the direction and magnitude of the long-term trend in each station's annual flow."""
    return hydrology.discharge_trends(Inputs(spark, data_dir).years)


def regional_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual area-weighted runoff of the eligible stations in each hydrological subregion."""
    inputs = Inputs(spark, data_dir)
    return runoff.regional_runoff(
        inputs.eligible, inputs.years, prepare_regions(inputs.vertices)
    )


def gridded_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the eligible stations' monthly specific discharge onto a half-degree grid."""
    inputs = Inputs(spark, data_dir)
    return runoff.gridded_runoff(inputs.eligible, inputs.years)


def approx_basin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, middle and upper quantiles of specific discharge for each basin."""
    inputs = Inputs(spark, data_dir)
    return runoff.approx_basin_quantiles(inputs.stations, inputs.years)


def flow_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's low and high monthly flows for return periods of 2 to 50 years."""
    return extremes.flow_return_levels(Inputs(spark, data_dir).years)


def track_regional_droughts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify drought events on the half-degree grid, each with its start, end, extent and peak."""
    inputs = Inputs(spark, data_dir)
    return extremes.track_regional_droughts(inputs.eligible, inputs.years)


def reservoir_storage_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the storage needed to supply 30 to 90 percent of each station's mean flow, and the critical period."""
    return reservoirs.reservoir_storage_yield(Inputs(spark, data_dir).years)
