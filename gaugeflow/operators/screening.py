"""Filter and classify catalog entries for inclusion in the dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import DEFAULT_CONFIG, Bounds, DatasetConfig
from gaugeflow.functions.geometry import is_outside
from gaugeflow.functions.numbers import finite_or_null, is_finite
from gaugeflow.operators.catalog import nullify_non_finite
from gaugeflow.relational.skew import HotKeys, lookup_join
from gaugeflow.schemas import ENTRY_KEY

STATUSES = ("small_area", "no_data", "bad_location", "denied", "kept")


def _area_exceeds(min_area_km2: float) -> Column:
    return (F.col("area") > min_area_km2) & is_finite("area")


def is_out_of_bounds(bounds: Bounds) -> Column:
    return is_outside(finite_or_null("lon"), finite_or_null("lat"), bounds)


def filter_min_area(
    entries: DataFrame, min_area_km2: float = DEFAULT_CONFIG.min_area
) -> DataFrame:
    """Return the entries whose drainage area is finite and strictly greater than `min_area_km2`."""
    return entries.filter(_area_exceeds(min_area_km2))


def flag_out_of_bounds(
    entries: DataFrame, bounds: Bounds = DEFAULT_CONFIG.bounds
) -> DataFrame:
    """Return an error report of the entries located outside the bounding box."""
    out_of_bounds = nullify_non_finite(entries.filter(is_out_of_bounds(bounds)))
    return out_of_bounds.select(
        *ENTRY_KEY, "station_id", "name", "x", "y", "lon", "lat"
    )


def exclude_stations(entries: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the entries whose station_id has an exact match in `exclusions`."""
    return lookup_join(
        entries, exclusions.select("station_id").distinct(), ["station_id"], "left_anti"
    )


def filter_eligible_entries(
    entries: DataFrame, denylist: DataFrame, config: DatasetConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the entries that pass the area, location and denylist checks, without checking for data.

    Operators that join entries to their values anyway start from this result, so they scan the log only once.
    """
    return exclude_stations(
        filter_min_area(entries, config.min_area).filter(
            ~is_out_of_bounds(config.bounds)
        ),
        denylist,
    )


def filter_stations_with_data(
    entries: DataFrame, record_summary: DataFrame
) -> DataFrame:
    """Return the entries whose station has a valid value on any date, according to `station_record_summary`."""
    stations_with_data = record_summary.filter("n_valid > 0").select("station_id")
    return lookup_join(entries, stations_with_data, ["station_id"], "left_semi")


def classify_stations(
    entries: DataFrame,
    record_summary: DataFrame,
    denylist: DataFrame,
    config: DatasetConfig = DEFAULT_CONFIG,
    max_entries: int | None = None,
) -> DataFrame:
    """Add `status` (the first of STATUSES that applies), `n_valid` and `last_update` to every entry.

    `record_summary` is the output of `station_record_summary`. `max_entries` is an optional upper bound on their count.
    """
    denied_flags = denylist.select(
        "station_id", F.lit(True).alias("is_denied")
    ).distinct()
    hot_keys = HotKeys.of(entries, ["station_id"], max_entries)
    with_summary = hot_keys.join(
        entries, record_summary.select("station_id", "n_valid", "last_update"), "left"
    )
    status = (
        F.when(~F.coalesce(_area_exceeds(config.min_area), F.lit(False)), "small_area")
        .when(F.col("n_valid") == 0, "no_data")
        .when(is_out_of_bounds(config.bounds), "bad_location")
        .when(F.col("is_denied"), "denied")
        .otherwise("kept")
    )
    enriched = hot_keys.join(with_summary, denied_flags, "left").fillna({"n_valid": 0})
    return enriched.withColumn("status", status).drop("is_denied")


def filter_kept_entries(classified: DataFrame) -> DataFrame:
    return classified.filter("status = 'kept'").drop("status")


def filter_excluded_entries(classified: DataFrame) -> DataFrame:
    """Return the excluded entries with the exclusion `reason` and the columns used to determine it."""
    excluded = nullify_non_finite(
        classified.filter("status != 'kept'")
    ).withColumnRenamed("status", "reason")
    return excluded.select(
        *ENTRY_KEY,
        "station_id",
        "reason",
        "name",
        "area",
        "n_valid",
        "x",
        "y",
        "lon",
        "lat",
    )


def count_entries_by_status(classified: DataFrame, basins: DataFrame) -> DataFrame:
    """Count entries by status for each basin, with its name from `basins`, plus a grand total row."""
    status = F.col("status")
    # Add an uncounted placeholder row so that the rollup emits a total even for an empty catalog.
    with_placeholder = classified.unionByName(
        classified.sparkSession.range(1), allowMissingColumns=True
    )
    counts = with_placeholder.rollup("basin_code").agg(
        (F.grouping("basin_code") == 1).alias("is_total"),
        F.count(status).alias("n_entries"),
        *(F.count_if(status == name).alias(f"n_{name}") for name in STATUSES),
        F.count_distinct(F.when(status == "kept", F.col("station_id"))).alias(
            "n_kept_stations"
        ),
    )
    basin_code = F.coalesce("basin_code", F.lit("ALL")).alias("basin_code")
    basin_names = basins.select("basin_code", "basin_name")
    counts_with_names = counts.filter("is_total OR n_entries > 0").join(
        basin_names, "basin_code", "left"
    )
    return counts_with_names.select(
        "is_total", basin_code, "basin_name", *counts.columns[2:]
    )
