"""Queries that fit models to the discharge series."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.execution import new_scratch_path
from gaugeflow.jobs import models as model_jobs
from gaugeflow.models import modes, regimes
from gaugeflow.plans.inputs import Inputs


def cluster_flow_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four flow regimes by the shape of their annual cycle."""
    return regimes.cluster_flow_regimes(Inputs(spark, data_dir).years)


def dominant_flow_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three leading modes of flow variability across stations."""
    return modes.dominant_flow_modes(Inputs(spark, data_dir).years)


def estimate_ungauged_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's median discharge from its drainage area and altitude."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "model")
    release = model_jobs.estimate_ungauged_flow(
        spark, inputs.stations_path, inputs.readings_path, output_dir
    )
    return release.read("estimates")


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute gaps in the series, along with held-out values for measuring the imputation error."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "model")
    return model_jobs.fill_series_gaps(spark, inputs.readings_path, output_dir).read(
        "estimates"
    )


def forecast_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-month-ahead forecasts for the last five years (with observed values) and for the next month."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "model")
    return model_jobs.forecast_discharge(spark, inputs.readings_path, output_dir).read(
        "forecasts"
    )


def homogenize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value before and after adjusting for change points detected against neighbouring stations."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "model")
    release = model_jobs.homogenize_series(
        spark, inputs.stations_path, inputs.readings_path, output_dir
    )
    return release.read("series")
