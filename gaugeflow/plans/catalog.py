"""Queries that screen, audit and maintain the catalog."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.execution import new_scratch_path
from gaugeflow.jobs import catalog as catalog_jobs
from gaugeflow.operators import audit, catalog, screening
from gaugeflow.operators.pages import extract_basins
from gaugeflow.plans.inputs import Inputs
from gaugeflow.schemas import ENTRY_KEY


def classify_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog entry with its status: kept, or the first matching rejection reason."""
    return Inputs(spark, data_dir).classified.select(
        *ENTRY_KEY, "station_id", "n_valid", "status"
    )


def screening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept and rejected entries by reason, per basin and in total."""
    inputs = Inputs(spark, data_dir)
    return screening.count_entries_by_status(
        inputs.classified, extract_basins(inputs.parsed("search"))
    )


def out_of_bounds_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that pass the minimum area filter but lie outside the expected bounding box."""
    return screening.flag_out_of_bounds(
        screening.filter_min_area(Inputs(spark, data_dir).stations)
    )


def normalize_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's normalized place and river names, as used in the dataset."""
    names = Inputs(spark, data_dir).stations.select(
        *ENTRY_KEY, "station_id", "name", "river"
    )
    return catalog.normalize_station_names(names)


def key_multiplicities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the number of occurrences per station ID."""
    return audit.key_multiplicity_histogram(Inputs(spark, data_dir).stations)


def locate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the basins for each station ID on the deny list, keeping unmatched IDs so they can be spotted."""
    inputs = Inputs(spark, data_dir)
    return audit.locate_stations(inputs.denied, inputs.stations)


def conflicting_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations whose entries differ across basin files, with the conflicting fields."""
    return audit.conflicting_entries(Inputs(spark, data_dir).stations)


def identical_basin_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of basins that list exactly the same stations."""
    return audit.identical_basin_files(Inputs(spark, data_dir).stations)


def overlapping_basin_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of basins that share stations, with the size and type of the overlap."""
    return audit.overlapping_basin_files(Inputs(spark, data_dir).stations)


def reconcile_catalog_and_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stations have data, which have none, and which series have no catalog entry."""
    inputs = Inputs(spark, data_dir)
    return audit.reconcile_catalog_and_series(inputs.stations, inputs.records)


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the crawled pages into the stored catalog and return the change type of each entry."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "catalog")
    release = catalog_jobs.refresh_catalog(
        spark, inputs.pages_path, output_dir, inputs.stations_path
    )
    return release.read("changes")
