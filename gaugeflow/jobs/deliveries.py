"""Jobs that export series for downstream users: extracts of selected stations and quality-flagged values."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gaugeflow.config import DEFAULT_CONFIG, DatasetConfig
from gaugeflow.execution import materialize
from gaugeflow.functions.paths import SERIES_FILES
from gaugeflow.operators.catalog import get_first_entries
from gaugeflow.operators.quality_flags import FlagRules, flag_values
from gaugeflow.operators.readings import filter_calendar_years, get_current_years
from gaugeflow.operators.screening import filter_eligible_entries, filter_min_area
from gaugeflow.schemas import (
    DENIED_STATIONS_SCHEMA,
    DISCHARGE_SCHEMA,
    GAUGE_READINGS_SCHEMA,
    GAUGE_STATIONS_SCHEMA,
)
from gaugeflow.sources import archive
from gaugeflow.sources.releases import Release, publishing
from gaugeflow.sources.tables import require_path, read_validated_table


def extract_wanted_series(
    spark: SparkSession,
    archive_folder: str,
    folder: str,
    min_area: float = DEFAULT_CONFIG.min_area,
    codes: Sequence[str] = (),
) -> Release:
    """Extract the series of catalog stations with a drainage area above `min_area`, reading only their series files.

    `codes`, if given, further restricts the selection. Publishes `series`, `quarantine` (rejected lines),
    `stations` (the selected stations and their outcome) and `undelivered` (those with no file or no values).
    """
    require_path(spark, archive_folder)
    entries = filter_min_area(
        archive.scan_station_catalog(spark, archive_folder), min_area
    )
    if codes:
        entries = entries.filter(F.col("station_id").isin(*codes))
    selected = materialize(get_first_entries(entries, "basin_code", "area"))
    listing = archive.locate_files(selected, archive_folder, SERIES_FILES)
    lines = materialize(archive.read_series_lines(listing, archive_folder))
    station_files = archive.filter_family_files(listing.files, SERIES_FILES).select(
        "station_id", "file_path"
    )
    counts = lines.groupBy("station_id").agg(F.count("discharge").alias("n_values"))
    outcome = (
        F.when(F.isnull("file_path"), "no_file")
        .when(F.col("n_values") > 0, "delivered")
        .otherwise("no_data")
    )
    station_report = selected.join(station_files, "station_id", "left").join(
        counts, "station_id", "left"
    )
    with publishing(spark, folder) as release:
        release.write_all(
            series=archive.select_valid_readings(lines),
            quarantine=archive.rejected_lines(lines),
            stations=station_report.select(*selected.columns, outcome.alias("outcome")),
        )
        release.write(
            "undelivered", release.read("stations").filter("outcome != 'delivered'")
        )
    return release


def publish_quality_flags(
    spark: SparkSession,
    stations_path: str,
    readings_path: str,
    denied_path: str,
    folder: str,
    config: DatasetConfig = DEFAULT_CONFIG,
    rules: FlagRules = FlagRules(),
) -> Release:
    """Assign a quality flag to every monthly value of the stations eligible for the dataset.

    Publishes `flags` (all values, unmodified) and `cleaned` (the values that passed).
    """
    entries = read_validated_table(spark, stations_path, GAUGE_STATIONS_SCHEMA)
    eligible = filter_eligible_entries(
        entries,
        read_validated_table(spark, denied_path, DENIED_STATIONS_SCHEMA),
        config,
    )
    reading_log = read_validated_table(spark, readings_path, GAUGE_READINGS_SCHEMA)
    years = materialize(
        filter_calendar_years(get_current_years(reading_log), config.calendar)
    )
    with publishing(spark, folder) as release:
        flags = release.write("flags", flag_values(eligible, years, rules))
        release.write(
            "cleaned", flags.filter("flag = 'passed'").select(*DISCHARGE_SCHEMA.names)
        )
    return release
