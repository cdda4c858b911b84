"""Queries on the stored portal pages."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.execution import materialize, new_scratch_path
from gaugeflow.jobs import crawl as crawl_jobs
from gaugeflow.operators import crawl, pages
from gaugeflow.plans.inputs import Inputs
from gaugeflow.sources.archive import scan_discharge


def extract_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the basins and their labels from the search pages."""
    return pages.extract_basins(Inputs(spark, data_dir).parsed("search"))


def extract_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each basin's available stations, in the order of its latest listing."""
    return pages.extract_station_list(Inputs(spark, data_dir).parsed("listing"))


def extract_station_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract position, river, altitude and drainage area from each station's latest sheet."""
    return pages.extract_station_sheets(Inputs(spark, data_dir).parsed("sheet"))


def reproject_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position from each station's latest sheet in projected metres and WGS84 degrees."""
    return pages.reproject_stations(
        extract_station_sheets(spark, data_dir).select("station_id", "x", "y")
    )


def extract_discharge_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the yearly rows of each station's latest discharge grid, as displayed on the portal."""
    return pages.extract_discharge_grids(Inputs(spark, data_dir).parsed("grid"))


def station_sheet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each station's sheet, with validity intervals (SCD Type 2)."""
    return crawl.station_sheet_history(Inputs(spark, data_dir).parsed("sheet"))


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed stations in each basin that have a parseable sheet and grid."""
    parsed_pages = crawl.strip_page_content(
        Inputs(spark, data_dir).parsed(), "sheet", "grid"
    )
    return crawl.crawl_progress(materialize(parsed_pages))


def reject_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable fetches with the rejection reason and whether another fetch of the page is parseable."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "rejects")
    release = crawl_jobs.reject_pages(spark, inputs.pages_path, output_dir)
    return release.read("rejected").drop("fetched_at", "html")


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station catalog from the pages, write one file per basin and read it back."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "archive")
    crawl_jobs.build_catalog(spark, inputs.pages_path, output_dir)
    return crawl_jobs.read_labelled_catalog(spark, output_dir)


def build_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogued stations' series from the pages, write one file per station and read them back."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "archive")
    crawl_jobs.build_discharge(
        spark, inputs.stations_path, inputs.pages_path, output_dir
    )
    return scan_discharge(spark, output_dir)
