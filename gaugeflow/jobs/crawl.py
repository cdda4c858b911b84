"""Jobs that build the CSV archive from stored portal pages.

A basin or station is complete once its file exists, and a file gets its final name only when fully written.
The same call therefore starts a new run or resumes an interrupted one, and never modifies an existing file.
Alongside the archive, the output folder holds two tables: `basins` (the basin labels) and `quarantine`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeflow.config import COUNTRY
from gaugeflow.execution import materialize, run_concurrently
from gaugeflow.functions.paths import CATALOG_FILES, SERIES_FILES
from gaugeflow.functions.projection import GRIDS_BY_EPSG
from gaugeflow.operators import crawl, pages
from gaugeflow.operators.catalog import join_basin_name
from gaugeflow.schemas import GAUGE_STATIONS_SCHEMA, PORTAL_PAGES_SCHEMA, TEXT, record
from gaugeflow.sources import archive, filesystem
from gaugeflow.sources.keyed_table import KeyedTable
from gaugeflow.sources.releases import Release, publishing
from gaugeflow.sources.tables import InputError, read_pages, read_table

_QUARANTINE_SCHEMA = StructType([*PORTAL_PAGES_SCHEMA, *record(reason=TEXT)])
_BASINS_SCHEMA = record(basin_code=TEXT, basin_name=TEXT)


def page_quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the folder's quarantine table: one row per unparseable page, with the rejection reason."""
    return KeyedTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, ["page_id"])


def quarantine_pages(parsed_df: DataFrame, folder: str) -> None:
    page_quarantine_table(parsed_df.sparkSession, folder).insert_new(
        pages.get_unreadable_pages(parsed_df)
    )


def _basin_labels_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/basins", _BASINS_SCHEMA, ["basin_code"])


def parse_catalog_pages(spark: SparkSession, pages_path: str) -> DataFrame:
    """Parse the search, listing and sheet pages, and materialize the result so they are parsed only once."""
    return materialize(
        pages.parse_pages(read_pages(spark, pages_path), "search", "listing", "sheet")
    )


def build_catalog(
    spark: SparkSession,
    pages_path: str,
    folder: str,
    epsg: int = 27572,
    country: str = COUNTRY,
) -> int:
    """Write a catalog file for each basin offered by the portal that has a parseable listing and no file yet.

    `epsg` identifies the coordinate reference system of the station sheets. A listing with no stations
    produces a file with no records. Returns the number of files written.
    """
    if epsg not in GRIDS_BY_EPSG:
        raise InputError(
            f"EPSG:{epsg} is not one of the known grids {sorted(GRIDS_BY_EPSG)}"
        )
    parsed_df = parse_catalog_pages(spark, pages_path)
    labels_df = pages.extract_basins(parsed_df).selectExpr(
        "basin_code", "nullif(basin_name, '') AS basin_name"
    )
    completed_df = archive.filter_codes_with_files(
        labels_df, folder, CATALOG_FILES
    ).toDF("page_key")
    listings_df, _, _ = run_concurrently(
        spark,
        lambda: materialize(
            pages.get_offered_listings(parsed_df).join(
                completed_df, "page_key", "left_anti"
            )
        ),
        lambda: _basin_labels_table(spark, folder).insert_new(labels_df),
        lambda: quarantine_pages(parsed_df, folder),
    )
    sheets_df = pages.extract_station_sheets(parsed_df)
    entries_df = pages.join_station_sheet(
        pages.get_listed_stations(listings_df), sheets_df, GRIDS_BY_EPSG[epsg], country
    )
    return archive.write_station_catalog(
        listings_df.selectExpr("page_key AS basin_code"), entries_df, folder
    )


def read_labelled_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries written by `build_catalog`, joined with their basin labels."""
    labels_df = _basin_labels_table(spark, folder).read()
    entries_df = join_basin_name(
        materialize(archive.scan_station_catalog(spark, folder)), labels_df
    )
    return entries_df.select(
        *GAUGE_STATIONS_SCHEMA.names[:3], "basin_name", *GAUGE_STATIONS_SCHEMA.names[3:]
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog from either an archive folder or a Parquet table."""
    if filesystem.exists(spark, f"{path}/{CATALOG_FILES.directory}"):
        return archive.scan_station_catalog(spark, path)
    return read_table(spark, path, GAUGE_STATIONS_SCHEMA)


def build_discharge(
    spark: SparkSession, catalog_path: str, pages_path: str, folder: str
) -> int:
    """Write a series file for each catalog station that has a parseable grid page and no file yet.

    Every unparseable grid is quarantined, even if its station is already complete. A grid with no rows
    produces a file with no readings. Returns the number of files written.
    """
    parsed_df, stations_df = run_concurrently(
        spark,
        lambda: materialize(pages.parse_pages(read_pages(spark, pages_path), "grid")),
        lambda: materialize(
            read_catalog(spark, catalog_path).select("station_id").distinct()
        ),
    )
    pending_df = stations_df.join(
        archive.filter_codes_with_files(stations_df, folder, SERIES_FILES),
        "station_id",
        "left_anti",
    )
    n_written, _ = run_concurrently(
        spark,
        lambda: write_station_series(pending_df, parsed_df, folder),
        lambda: quarantine_pages(parsed_df, folder),
    )
    return n_written


def write_station_series(
    stations_df: DataFrame, parsed_df: DataFrame, folder: str
) -> int:
    """Write a series file for each given station that has a parseable grid page in the materialized `parsed_df`."""
    grids_df = pages.get_latest_pages(parsed_df, "grid").withColumnRenamed(
        "page_key", "station_id"
    )
    latest_df = materialize(grids_df.join(stations_df, "station_id", "left_semi"))
    series_df = latest_df.select(
        "station_id", pages.grid_readings("grid").alias("readings")
    )
    return archive.write_discharge(series_df.select("station_id"), series_df, folder)


def reject_pages(spark: SparkSession, pages_path: str, folder: str) -> Release:
    """Validate every fetched page and reject those that cannot be parsed.

    Publishes `rejected`, with each page's markup and rejection reason, and `refetch`, the pages to fetch again.
    """
    parsed_df = pages.parse_pages(read_pages(spark, pages_path)).select(
        *_QUARANTINE_SCHEMA.names
    )
    with publishing(spark, folder) as release:
        rejected_df = release.write(
            "rejected", crawl.reject_pages(materialize(parsed_df))
        )
        release.write("refetch", crawl.pages_to_refetch(rejected_df))
    return release
