"""Queries on the time-by-station dataset and its components."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.execution import (
    materialize,
    materialize_joined,
    new_scratch_path,
    run_concurrently,
)
from gaugeflow.jobs import dataset, full_run, merging
from gaugeflow.jobs.release_changes import compare_releases
from gaugeflow.operators import screening, series
from gaugeflow.operators.numbering import index_stations
from gaugeflow.operators.readings import (
    filter_calendar_years,
    get_current_years,
    station_record_summary,
    filter_years_by_stations,
)
from gaugeflow.plans.archive import unpack_archive_to_new_dir
from gaugeflow.plans.inputs import Inputs
from gaugeflow.schemas import ENTRY_KEY
from gaugeflow.sources.releases import Release

# The first release of `extend_dataset` only includes readings fetched before this timestamp.
FIRST_RELEASE_CUTOFF = datetime(2021, 3, 22, tzinfo=UTC)


def _table_paths(inputs: Inputs) -> tuple[str, str, str, str]:
    return (
        inputs.stations_path,
        inputs.readings_path,
        inputs.denied_path,
        inputs.regions_path,
    )


def _lookup_paths(inputs: Inputs) -> tuple[str, str, str]:
    return inputs.denied_path, inputs.regions_path, inputs.template_path


def _publish(spark: SparkSession, data_dir: str) -> Release:
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "dataset")
    return dataset.build_dataset(
        spark, *_table_paths(inputs), inputs.template_path, output_dir
    )


def _summarize_release(release: Release) -> DataFrame:
    stations = dataset.read_station_overview(release)
    return stations.select(*dataset.STATION_COLUMNS, "n_months", "discharge_sum")


def _load_kept_entries_and_years(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    years = materialize(get_current_years(inputs.readings))
    kept_entries = screening.filter_stations_with_data(
        inputs.eligible, station_record_summary(years)
    )
    return kept_entries.select(*ENTRY_KEY, "station_id"), filter_calendar_years(years)


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset from the catalog and readings tables and return its station summary."""
    return _summarize_release(_publish(spark, data_dir))


def _publish_from_files(spark: SparkSession, data_dir: str) -> Release:
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "dataset")
    return dataset.build_dataset_from_files(
        spark,
        unpack_archive_to_new_dir(spark, inputs),
        *_lookup_paths(inputs),
        output_dir
    )


def _publish_from_pages(spark: SparkSession, data_dir: str) -> Release:
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "full-run")
    return full_run.build_dataset_from_pages(
        spark, inputs.pages_path, *_lookup_paths(inputs), output_dir
    )


def build_dataset_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset directly from the CSV archive and return its station summary."""
    return _summarize_release(_publish_from_files(spark, data_dir))


def build_dataset_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset from the raw pages, running all three stages, and return its station summary."""
    return _summarize_release(_publish_from_pages(spark, data_dir))


def merge_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the datasets built from the tables, pages and files, in that priority order, and return the stations."""
    tasks = (
        partial(publish, spark, data_dir)
        for publish in (_publish, _publish_from_pages, _publish_from_files)
    )
    release_dirs = [release.folder for release in run_concurrently(spark, *tasks)]
    merged = merging.read_merge_overview(
        merging.merge_datasets(spark, release_dirs, new_scratch_path(spark, "merged"))
    )
    station_columns = [
        "station_index",
        "station_id",
        "source_no",
        "number",
        "name",
        "area",
        "last_update",
    ]
    return merged.select(
        *station_columns, "n_own", "n_merged", "n_conflicts", "merged_sum"
    )


def conform_to_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published dataset's variables with their stored types, attributes and non-null counts."""
    return dataset.describe_dataset(_publish(spark, data_dir))


def _publish_second_release(spark: SparkSession, data_dir: str) -> Release:
    paths = _table_paths(Inputs(spark, data_dir))
    output_dir = new_scratch_path(spark, "dataset")
    dataset.extend_dataset(
        spark, *paths, output_dir, release_no=1, fetched_before=FIRST_RELEASE_CUTOFF
    )
    return dataset.extend_dataset(spark, *paths, output_dir, release_no=2)


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second release's changes: added stations, and months that were added, revised or set to null."""
    releases_dir = _publish_second_release(spark, data_dir).folder
    return compare_releases(
        spark, releases_dir, 1, 2, new_scratch_path(spark, "changes")
    ).read("changes")


def extend_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations after an incremental second release, which preserves existing station numbers."""
    stations = dataset.read_station_overview(_publish_second_release(spark, data_dir))
    return stations.select(
        *ENTRY_KEY, "station_id", "first_release", "station_index", "number", "n_months"
    )


def number_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kept entries with their station index and station number."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "numbers")
    return dataset.number_stations(spark, *_table_paths(inputs), output_dir).read(
        "numbers"
    )


def export_with_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all entries for consumers that need sentinel values instead of nulls, and return an overview."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "export")
    release = dataset.export_with_sentinels(
        spark, inputs.stations_path, inputs.readings_path, output_dir
    )
    return dataset.read_sentinel_overview(release)


def hydrograph_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-by-station matrix as one dense vector per station index."""
    kept_entries, years = _load_kept_entries_and_years(Inputs(spark, data_dir))
    indexed = materialize_joined(index_stations(kept_entries))
    matrix = series.hydrograph_matrix(indexed, years, at_most=indexed.count())
    return matrix.select("station_index", "station_id", "hydrograph")


def align_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each kept station's series to the common calendar, in long format with nulls for missing months."""
    kept_entries, years = _load_kept_entries_and_years(Inputs(spark, data_dir))
    return series.reindex_monthly(
        materialize(kept_entries.select("station_id").distinct()), years
    )


def time_axis_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time axis with the number of kept stations reporting in each month."""
    inputs = Inputs(spark, data_dir)
    return series.time_axis_coverage(
        filter_years_by_stations(inputs.years, inputs.eligible)
    )
