"""Queries that backfill a streaming job from a stored table and return the job's output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.execution import new_scratch_path
from gaugeflow.plans.inputs import Inputs
from gaugeflow.sources.archive import unpack_files
from gaugeflow.streaming import pages, readings
from gaugeflow.streaming.runner import backfill, deliver_rows


def _run_backfill(
    history_df: DataFrame,
    start_stream: Callable[[SparkSession, str, str], StreamingQuery],
    time_column: str = "fetched_at",
    write_batch: Callable[[DataFrame, str], object] = deliver_rows,
) -> str:
    spark = history_df.sparkSession
    landing_dir = new_scratch_path(spark, "landing")
    output_dir = new_scratch_path(spark, "stream")
    backfill(
        history_df,
        time_column,
        lambda df: write_batch(df, landing_dir),
        partial(start_stream, spark, landing_dir, output_dir),
    )
    return output_dir


def stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog maintained incrementally from the stream of listing and sheet pages."""
    output_dir = _run_backfill(Inputs(spark, data_dir).pages, pages.stream_catalog)
    listing_cols = ["basin_code", "station_id", "row_pos", "name", "dispo"]
    return pages.read_catalog(spark, output_dir).select(
        *listing_cols, "lon", "lat", "x", "y", "river", "altitude", "area"
    )


def stream_discharge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings upserted from the stream of grid pages."""
    output_dir = _run_backfill(
        Inputs(spark, data_dir).pages, pages.stream_discharge_pages
    )
    return pages.series_table(spark, output_dir).read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of fetches and unreadable pages per hour and page kind, aggregated from the page stream."""
    output_dir = _run_backfill(Inputs(spark, data_dir).pages, pages.stream_fetch_health)
    return pages.health_table(spark, output_dir).read()


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's valid value count and last reported month, tracked from the readings stream."""
    output_dir = _run_backfill(
        Inputs(spark, data_dir).readings, readings.stream_station_status
    )
    return readings.status_table(spark, output_dir).read()


def stream_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings ingested from the stream of station files, with each file processed once."""
    files_df = Inputs(spark, data_dir).archive
    output_dir = _run_backfill(
        files_df, readings.stream_series_files, "modified_at", unpack_files
    )
    return readings.read_ingested_readings(spark, output_dir)
