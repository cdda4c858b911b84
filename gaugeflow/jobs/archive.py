"""Jobs that load, audit and export the CSV archive. None of them modifies an existing file."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gaugeflow.execution import materialize, run_concurrently
from gaugeflow.functions.paths import CATALOG_FILES, SERIES_FILES
from gaugeflow.operators import audit, crawl
from gaugeflow.operators.pages import parse_pages
from gaugeflow.operators.readings import (
    get_current_years,
    to_reading_blocks,
    filter_years_by_stations,
)
from gaugeflow.schemas import (
    ARCHIVE_FILES_SCHEMA,
    ENTRY_KEY,
    GAUGE_READINGS_SCHEMA,
    GAUGE_STATIONS_SCHEMA,
)
from gaugeflow.sources import archive
from gaugeflow.sources.inventory import Inventory
from gaugeflow.sources.releases import Release, publish
from gaugeflow.sources.tables import read_pages, read_table, require_path


def unpack_archive(spark: SparkSession, packed_path: str, folder: str) -> int:
    """Restore an archive folder from a Parquet table with one row per file.

    Returns the number of files written.
    """
    return archive.unpack_files(
        read_table(spark, packed_path, ARCHIVE_FILES_SCHEMA), folder
    )


def take_stock(spark: SparkSession, archive_folder: str) -> None:
    """Write the file inventory of an externally created or modified archive, so later jobs can skip listing it."""
    require_path(spark, archive_folder)
    for directory in archive.DIRECTORIES:
        Inventory(spark, archive_folder, directory).take_stock()


def load_catalog_files(
    spark: SparkSession, archive_folder: str, folder: str
) -> Release:
    """Load the basin files of an archive into one typed table.

    Publishes `catalog` and `quarantine`, which holds the rejected records with their file and position.
    """
    require_path(spark, archive_folder)
    records_df = materialize(archive.read_catalog_records(spark, archive_folder))
    valid_df = archive.select_valid_entries(records_df)
    rejected_df = archive.rejected_records(records_df)
    return publish(spark, folder, catalog=valid_df, quarantine=rejected_df)


def load_series_files(spark: SparkSession, archive_folder: str, folder: str) -> Release:
    """Load the many small station files of an archive into one typed table, compacted into a few large files.

    Publishes `readings` and `quarantine`, which holds the rejected lines with their file and line number.
    """
    require_path(spark, archive_folder)
    file_listing = archive.list_family_files(spark, archive_folder, SERIES_FILES)
    lines_df = materialize(archive.read_series_lines(file_listing, archive_folder))
    valid_df = archive.select_valid_readings(lines_df)
    rejected_df = archive.rejected_lines(lines_df)
    return publish(spark, folder, readings=valid_df, quarantine=rejected_df)


def audit_catalog_files(
    spark: SparkSession, archive_folder: str, folder: str, locate: str | None = None
) -> Release:
    """Report duplicate station codes across the basin files.

    Publishes `duplicates` and `multiplicities`, a histogram of occurrence counts. If `locate` is set to
    a station code, also publishes the locations of its records as `located`.
    """
    require_path(spark, archive_folder)
    entries_df = materialize(
        archive.scan_station_catalog(spark, archive_folder).select(
            *ENTRY_KEY, "station_id"
        )
    )
    reports = {
        "duplicates": audit.find_duplicate_keys(entries_df),
        "multiplicities": audit.key_multiplicity_histogram(entries_df),
    }
    if locate is not None:
        reports["located"] = entries_df.filter(F.col("station_id") == locate)
    return publish(spark, folder, **reports)


def find_damaged_files(
    spark: SparkSession, archive_path: str, folder: str, packed: bool = False
) -> Release:
    """List the empty, truncated and malformed files in an archive folder or a `packed` archive.

    Publishes them as `redo`.
    """
    require_path(spark, archive_path)
    if packed:
        parts_df = archive.as_single_part_files(
            read_table(spark, archive_path, ARCHIVE_FILES_SCHEMA)
        )
    else:
        parts_df = archive.read_archive(spark, archive_path)
    return publish(spark, folder, redo=crawl.damaged_files(parts_df))


def find_pending_work(
    spark: SparkSession, archive_folder: str, pages_path: str, folder: str
) -> Release:
    """List the basins and stations that a rerun still has to build, and whether each one's page is available.

    Series files are matched by name and never opened. Publishes the result as `pending`.
    """
    require_path(spark, archive_folder)
    parsed_df = materialize(
        crawl.strip_page_content(
            parse_pages(read_pages(spark, pages_path)), "listing", "sheet", "grid"
        )
    )
    stations_df = materialize(
        archive.scan_station_catalog(spark, archive_folder)
        .select("station_id")
        .distinct()
    )
    basin_files_df = archive.list_family_files(
        spark, archive_folder, CATALOG_FILES
    ).files
    station_files_df = archive.locate_files(
        stations_df, archive_folder, SERIES_FILES
    ).files
    return publish(
        spark,
        folder,
        pending=crawl.unfinished_work(
            parsed_df, stations_df, basin_files_df.union(station_files_df)
        ),
    )


def export_archive(
    spark: SparkSession, stations_path: str, readings_path: str, folder: str
) -> int:
    """Write the catalog and the current readings of its stations as an archive.

    A rerun resumes an interrupted export and leaves existing files unchanged. It fails without overwriting
    anything if the folder contains an export of different data. Returns the number of files written.
    """
    entries_df = read_table(spark, stations_path, GAUGE_STATIONS_SCHEMA)
    basins_df, stations_df = (
        entries_df.select(key).distinct() for key in ("basin_code", "station_id")
    )
    years_df = get_current_years(
        read_table(spark, readings_path, GAUGE_READINGS_SCHEMA)
    )
    blocks_df = to_reading_blocks(filter_years_by_stations(years_df, stations_df))
    file_counts = run_concurrently(
        spark,
        lambda: archive.write_station_catalog(basins_df, entries_df, folder),
        lambda: archive.write_discharge(stations_df, blocks_df, folder),
    )
    return sum(file_counts)
