"""Queries on the reading log and on data quality issues in the discharge series."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.execution import new_scratch_path
from gaugeflow.jobs import deliveries
from gaugeflow.jobs import readings as reading_jobs
from gaugeflow.operators import audit, log_checks, pages, readings, series_checks
from gaugeflow.plans.inputs import Inputs
from gaugeflow.sources import archive


def station_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's value counts and its first and last reporting dates."""
    return Inputs(spark, data_dir).records.drop("n_on_calendar")


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the monthly values that a later download changed, set to null or filled in."""
    return log_checks.reading_revisions(Inputs(spark, data_dir).readings)


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of reporting stations per year, per decade and overall."""
    return log_checks.approx_active_stations(Inputs(spark, data_dir).readings)


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows by station and validation result, covering valid, duplicate, superseded and invalid rows."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "validation")
    return reading_jobs.validate_readings(spark, inputs.readings_path, output_dir).read(
        "report"
    )


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into the current readings table in batches and return the resulting table."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "readings")
    reading_jobs.upsert_readings(spark, inputs.readings_path, output_dir)
    return reading_jobs.current_readings_table(spark, output_dir).read()


def merge_crawled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the grid pages into the stored readings and count inserted, updated and nulled values per station."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "readings")
    release = reading_jobs.merge_crawled_series(
        spark, inputs.pages_path, output_dir, inputs.readings_path
    )
    return release.read("report")


def reconcile_series_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reading log, the series files and the grid pages for each station."""
    inputs = Inputs(spark, data_dir)
    return audit.reconcile_series_sources(
        log=readings.explode_logged_readings(
            readings.get_current_years(inputs.readings)
        ),
        files=archive.select_valid_readings(archive.parse_series_lines(inputs.archive)),
        pages=pages.unpivot_months(
            pages.get_latest_pages(inputs.parsed("grid"), "grid")
        ),
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing months within each station's series."""
    return series_checks.series_gaps(Inputs(spark, data_dir).years)


def stuck_gauge_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months in which a gauge reported the same non-zero discharge."""
    return series_checks.stuck_gauge_runs(Inputs(spark, data_dir).years)


def discharge_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values far above the median for their station and calendar month."""
    return series_checks.discharge_spikes(Inputs(spark, data_dir).years)


def detect_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely change point in each station's annual flow, with its p-value."""
    return series_checks.detect_level_shifts(Inputs(spark, data_dir).years)


def publish_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign quality flags to the eligible stations' monthly values; regional floods do not count as spikes."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "flags")
    input_paths = inputs.stations_path, inputs.readings_path, inputs.denied_path
    return deliveries.publish_quality_flags(spark, *input_paths, output_dir).read(
        "flags"
    )
