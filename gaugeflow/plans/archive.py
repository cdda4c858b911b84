"""Queries on the CSV archive of an interrupted run, stored in packed form in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.execution import materialize, new_scratch_path
from gaugeflow.functions.paths import CATALOG_FILES, SERIES_FILES, CsvFileSpec
from gaugeflow.jobs import archive as archive_jobs
from gaugeflow.jobs import crawl as crawl_jobs
from gaugeflow.jobs import deliveries, repairs
from gaugeflow.operators import crawl
from gaugeflow.plans.inputs import Inputs
from gaugeflow.sources import archive


def unpack_archive_to_new_dir(spark: SparkSession, inputs: Inputs) -> str:
    """Unpack the archive into a new scratch directory and return its path."""
    archive_dir = new_scratch_path(spark, "archive")
    archive_jobs.unpack_archive(spark, inputs.archive_path, archive_dir)
    return archive_dir


def _get_existing_file_keys(inputs: Inputs, file_spec: CsvFileSpec) -> DataFrame:
    return archive.filter_family_files(inputs.archive, file_spec).select(
        file_spec.key, F.lit(True).alias("was_there")
    )


def load_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all basin files into one typed table, recording each record's file and row position."""
    archive_dir = unpack_archive_to_new_dir(spark, Inputs(spark, data_dir))
    return archive_jobs.load_catalog_files(
        spark, archive_dir, new_scratch_path(spark, "catalog")
    ).read("catalog")


def load_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings from all station files into one typed table."""
    archive_dir = unpack_archive_to_new_dir(spark, Inputs(spark, data_dir))
    return archive_jobs.load_series_files(
        spark, archive_dir, new_scratch_path(spark, "readings")
    ).read("readings")


def audit_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate station IDs across the basin files, with the basins they appear in."""
    archive_dir = unpack_archive_to_new_dir(spark, Inputs(spark, data_dir))
    return archive_jobs.audit_catalog_files(
        spark, archive_dir, new_scratch_path(spark, "audit")
    ).read("duplicates")


def damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empty, truncated or malformed files that a restart would skip."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "damage")
    return archive_jobs.find_damaged_files(
        spark, inputs.archive_path, output_dir, packed=True
    ).read("redo")


def pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basins and stations with no output file yet, and whether their source page is available."""
    inputs = Inputs(spark, data_dir)
    parsed = crawl.strip_page_content(
        inputs.parsed("search", "listing", "grid"), "listing", "grid"
    )
    return crawl.pending_work(materialize(parsed), inputs.archive)


def resume_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted run and return the catalog, with each entry labelled as kept or built."""
    inputs = Inputs(spark, data_dir)
    archive_dir = unpack_archive_to_new_dir(spark, inputs)
    crawl_jobs.build_catalog(spark, inputs.pages_path, archive_dir)
    entries = archive.scan_station_catalog(spark, archive_dir)
    origin = F.when(F.col("was_there"), "kept").otherwise("built").alias("origin")
    flagged_entries = entries.join(
        _get_existing_file_keys(inputs, CATALOG_FILES), "basin_code", "left"
    )
    return flagged_entries.select(*entries.columns[:3], origin, *entries.columns[3:])


def resume_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted run and summarize each catalog station's series and outcome: skipped, built or pending."""
    inputs = Inputs(spark, data_dir)
    archive_dir = unpack_archive_to_new_dir(spark, inputs)
    crawl_jobs.build_discharge(spark, archive_dir, inputs.pages_path, archive_dir)
    stations = materialize(
        archive.scan_station_catalog(spark, archive_dir).select("station_id").distinct()
    )
    stations_with_files = archive.filter_codes_with_files(
        stations, archive_dir, SERIES_FILES
    ).withColumn("is_there", F.lit(True))
    readings = archive.scan_discharge(spark, archive_dir)
    totals = readings.groupBy("station_id").agg(
        F.count("*").cast("int").alias("n_dates"),
        F.count("discharge").cast("int").alias("n_values"),
        F.max(F.when(F.col("discharge").isNotNull(), F.col("obs_date"))).alias(
            "last_valid"
        ),
        F.sum("discharge").alias("discharge_sum"),
    )
    outcome = (
        F.when(F.col("was_there"), "skipped")
        .when(F.col("is_there"), "built")
        .otherwise("pending")
    )
    return (
        stations.join(
            _get_existing_file_keys(inputs, SERIES_FILES), "station_id", "left"
        )
        .join(stations_with_files, "station_id", "left")
        .select("station_id", outcome.alias("outcome"))
        .join(totals, "station_id", "left")
        .fillna(0, ["n_dates", "n_values"])
    )


def export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog and current readings to an archive and return its file inventory."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "export")
    archive_jobs.export_archive(
        spark, inputs.stations_path, inputs.readings_path, output_dir
    )
    return crawl.file_inventory(archive.read_archive(spark, output_dir))


def redo_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the archive into a new directory and return each file's outcome: copied, rebuilt or pending."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "repaired")
    return repairs.redo_damaged_files(
        spark, unpack_archive_to_new_dir(spark, inputs), inputs.pages_path, output_dir
    ).read("report")


def extract_wanted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog stations with a drainage area over 100 square kilometres, with their extracted readings."""
    archive_dir = unpack_archive_to_new_dir(spark, Inputs(spark, data_dir))
    release = deliveries.extract_wanted_series(
        spark, archive_dir, new_scratch_path(spark, "extract")
    )
    sorted_readings = F.sort_array(
        F.collect_list(F.struct("obs_date", "discharge"))
    ).alias("readings")
    series = (
        release.read("series")
        .filter("discharge IS NOT NULL")
        .groupBy("station_id")
        .agg(sorted_readings)
    )
    array_columns = {
        f"{name}s": F.coalesce(F.col("readings")[name], F.array())
        for name in ("obs_date", "discharge")
    }
    return (
        release.read("stations")
        .join(series.hint("merge"), "station_id", "left")
        .withColumns(array_columns)
        .drop("readings")
    )
