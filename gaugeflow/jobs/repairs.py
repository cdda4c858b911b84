"""Jobs that fix issues found by the audits. Each writes a repaired copy without modifying its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.config import DEFAULT_CONFIG, DatasetConfig
from gaugeflow.execution import materialize, materialize_joined, run_concurrently
from gaugeflow.functions.paths import CATALOG_FILES, SERIES_FILES, CsvFileSpec
from gaugeflow.jobs.crawl import quarantine_pages, write_station_series
from gaugeflow.operators import coordinates, pages
from gaugeflow.operators.crawl import damaged_files
from gaugeflow.operators.readings import get_current_years, station_record_summary
from gaugeflow.operators.screening import classify_stations
from gaugeflow.schemas import (
    DENIED_STATIONS_SCHEMA,
    ENTRY_KEY,
    GAUGE_READINGS_SCHEMA,
    GAUGE_STATIONS_SCHEMA,
)
from gaugeflow.sources import archive, filesystem, text_files
from gaugeflow.sources.releases import Release, publishing
from gaugeflow.sources.tables import (
    InputError,
    read_pages,
    require_path,
    read_validated_table,
)


def repair_catalog(
    spark: SparkSession,
    stations_path: str,
    readings_path: str,
    denied_path: str,
    folder: str,
    config: DatasetConfig = DEFAULT_CONFIG,
) -> Release:
    """Reproject entries recorded in the wrong coordinate system, and report which of them now pass screening.

    Publishes `catalog` (the full flagged catalog, usable as the stations input of `build_dataset`), `repairs`
    (a change log) and `proposals` (digit-deletion fixes, which are ambiguous and need manual review).
    """
    entries = read_validated_table(spark, stations_path, GAUGE_STATIONS_SCHEMA)
    denied = read_validated_table(spark, denied_path, DENIED_STATIONS_SCHEMA)
    summaries = materialize(
        station_record_summary(
            get_current_years(
                read_validated_table(spark, readings_path, GAUGE_READINGS_SCHEMA)
            )
        )
    )

    def get_statuses(catalog: DataFrame, output_col: str) -> DataFrame:
        return classify_stations(catalog, summaries, denied, config).select(
            *ENTRY_KEY, F.col("status").alias(output_col)
        )

    coordinate_cols = [
        prefix + name for prefix in ("old_", "") for name in ("x", "y", "lon", "lat")
    ]
    with publishing(spark, folder) as release:
        proposals = release.write(
            "proposals", coordinates.suggest_coordinate_fixes(entries, config.bounds)
        )
        repaired = materialize_joined(
            coordinates.repair_positions(entries, proposals, config.bounds)
        )
        statuses = get_statuses(entries, "old_status").join(
            get_statuses(repaired, "new_status"), ENTRY_KEY
        )
        release.write_all(
            catalog=repaired.drop("old_lon", "old_lat").join(statuses, ENTRY_KEY),
            repairs=repaired.filter("position_flag = 'relocated'").select(
                *ENTRY_KEY, "station_id", *coordinate_cols
            ),
        )
    return release


def _compute_file_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of valid rows in each file and the sum of their area or discharge values."""
    records = archive.read_catalog_records(spark, folder).select(
        "file_path", "reason", F.col("area").alias("number")
    )
    lines = archive.read_series_lines(
        archive.list_family_files(spark, folder, SERIES_FILES), folder
    )
    valid_rows = records.union(lines.select("file_path", "reason", "discharge")).filter(
        "reason IS NULL"
    )
    return valid_rows.groupBy("file_path").agg(
        F.count("*").alias("n_rows"), F.sum("number").alias("number_sum")
    )


def _plan_repair(file_splits: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each file's `damage`, its `outcome` and the source page to rebuild it from."""

    def map_files_to_pages(
        latest_pages: DataFrame, file_spec: CsvFileSpec
    ) -> DataFrame:
        return latest_pages.select(
            file_spec.path_of(F.col("page_key")).alias("file_path"), "page_id"
        )

    listings = map_files_to_pages(pages.get_offered_listings(parsed), CATALOG_FILES)
    grids = map_files_to_pages(pages.get_latest_pages(parsed, "grid"), SERIES_FILES)
    damaged = damaged_files(file_splits).join(
        listings.union(grids), "file_path", "left"
    )
    outcome = (
        F.when(F.isnull("damage"), "copied")
        .when(F.isnull("page_id"), "pending")
        .otherwise("rebuilt")
    )
    plan = (
        file_splits.filter("start = 0")
        .select("file_path")
        .join(damaged, "file_path", "left")
    )
    return plan.select("file_path", "damage", outcome.alias("outcome"), "page_id")


def redo_damaged_files(
    spark: SparkSession, archive_folder: str, pages_path: str, folder: str
) -> Release:
    """Copy an archive to a new folder, rebuilding empty, truncated and malformed files from the stored pages.

    A damaged file with no parseable page is omitted so that a restart will rebuild it. Publishes a per-file
    `report` and `refetch` (the omitted files) to `<folder>/repair`. Reruns produce the same files.
    """
    require_path(spark, archive_folder)
    if filesystem.qualify(spark, folder) == filesystem.qualify(spark, archive_folder):
        raise InputError("The repaired archive needs a folder of its own")
    parsed = materialize(pages.parse_pages(read_pages(spark, pages_path)))
    plan = materialize_joined(
        _plan_repair(archive.read_archive(spark, archive_folder), parsed)
    )
    basins, stations = (
        archive.filter_family_files(
            plan.filter("outcome = 'rebuilt'"), file_spec
        ).select(file_spec.key)
        for file_spec in (CATALOG_FILES, SERIES_FILES)
    )
    listings = pages.get_latest_pages(parsed, "listing").join(
        basins.toDF("page_key"), "page_key", "left_semi"
    )
    entries = pages.join_station_sheet(
        pages.get_listed_stations(listings), pages.extract_station_sheets(parsed)
    )
    text_files.copy_files(
        plan.filter("outcome = 'copied'"), archive_folder, folder, archive.DIRECTORIES
    )
    run_concurrently(
        spark,
        lambda: archive.write_station_catalog(basins, entries, folder),
        lambda: write_station_series(stations, parsed, folder),
        lambda: quarantine_pages(parsed, folder),
    )
    totals_before = _compute_file_totals(spark, archive_folder).selectExpr(
        "file_path", "n_rows AS n_before"
    )
    totals_after = _compute_file_totals(spark, folder).withColumnRenamed(
        "n_rows", "n_after"
    )
    plan_with_totals = plan.join(totals_before, "file_path", "left").join(
        totals_after, "file_path", "left"
    )
    with publishing(spark, f"{folder}/repair") as release:
        report = release.write(
            "report", plan_with_totals.fillna(0, ["n_before", "n_after"])
        )
        release.write(
            "refetch",
            report.filter("outcome = 'pending'").select("file_path", "damage"),
        )
    return release
