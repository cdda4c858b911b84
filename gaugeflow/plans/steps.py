"""Individual job steps exposed as standalone queries, so each transformation can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.jobs.crawl import parse_catalog_pages
from gaugeflow.operators import audit, catalog, pages, screening
from gaugeflow.plans.inputs import Inputs
from gaugeflow.schemas import ENTRY_KEY
from gaugeflow.sources import archive


def filter_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each basin's latest listing, excluding those the portal marks as having no discharge data."""
    listings_df = pages.get_latest_pages(
        Inputs(spark, data_dir).parsed("listing"), "listing"
    )
    return pages.filter_available(pages.explode_listing_rows(listings_df)).drop("name")


def filter_min_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries with a drainage area greater than 100 km²."""
    return screening.filter_min_area(Inputs(spark, data_dir).stations).select(
        *ENTRY_KEY, "station_id", "area"
    )


def stations_with_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries whose station has at least one current, non-null discharge value."""
    inputs = Inputs(spark, data_dir)
    return screening.filter_stations_with_data(
        inputs.stations.select("station_id", *ENTRY_KEY), inputs.records
    )


def exclude_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries whose station is not on the deny list."""
    inputs = Inputs(spark, data_dir)
    return screening.exclude_stations(
        inputs.stations.select("station_id", *ENTRY_KEY), inputs.denied
    )


def join_basin_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catalog entry to its basin name from the search pages."""
    inputs = Inputs(spark, data_dir)
    basins_df = pages.extract_basins(inputs.parsed("search"))
    return catalog.join_basin_name(
        inputs.stations.select(*ENTRY_KEY, "station_id"), basins_df
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate station codes in the loaded catalog and where they occur."""
    return audit.find_duplicate_keys(Inputs(spark, data_dir).stations)


def union_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the entries from the catalog table, basin files and portal pages, tagged by `source`."""
    inputs = Inputs(spark, data_dir)
    return catalog.union_catalogs(
        table=inputs.stations,
        files=archive.select_valid_entries(
            archive.parse_catalog_records(inputs.archive)
        ),
        pages=pages.extract_catalog(parse_catalog_pages(spark, inputs.pages_path)),
    )


def unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each station's latest grid page to one row per month, including stations not in the catalog."""
    return pages.unpivot_months(
        pages.get_latest_pages(Inputs(spark, data_dir).parsed("grid"), "grid")
    )
