"""Queries that detect and resolve duplicate stations and series."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.execution import new_scratch_path
from gaugeflow.jobs.catalog import deny_duplicates
from gaugeflow.operators import copies, duplicates
from gaugeflow.plans.inputs import Inputs


def near_duplicate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of stations within 500 metres of each other, with the similarity of their series."""
    inputs = Inputs(spark, data_dir)
    return duplicates.near_duplicate_stations(inputs.stations, inputs.years)


def keep_longest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations added to the deny list because a duplicate has a longer record."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "denied")
    release = deny_duplicates(
        spark,
        inputs.stations_path,
        inputs.readings_path,
        inputs.denied_path,
        output_dir,
    )
    return release.read("losers")


def duplicate_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stations that measure the same site and identify each group's canonical station."""
    inputs = Inputs(spark, data_dir)
    return duplicates.duplicate_station_groups(inputs.stations, inputs.years)


def splice_duplicate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series of each group's canonical station, with missing months filled from its duplicates."""
    inputs = Inputs(spark, data_dir)
    return duplicates.splice_duplicate_series(inputs.stations, inputs.years)


def identical_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station IDs whose series are exact duplicates."""
    return copies.identical_series(Inputs(spark, data_dir).years)


def similar_series_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of near-duplicate series, regardless of station location."""
    return copies.similar_series_search(Inputs(spark, data_dir).years)
