"""Catalog audits: duplicate station IDs, duplicate basin files, and conflicts between sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import materialize, materialize_joined
from gaugeflow.operators.catalog import nullify_non_finite
from gaugeflow.operators.readings import group_by_year, aggregate_per_month
from gaugeflow.relational.ordering import assign_range_slices, with_global_position
from gaugeflow.relational.rows import set_fingerprint, union_all
from gaugeflow.relational.skew import lookup_join, tiled_pair_join
from gaugeflow.schemas import CATALOG_RECORD_SCHEMA, DISCHARGE_SCHEMA


def _collect_basin_codes() -> Column:
    return F.sort_array(F.collect_set("basin_code")).alias("basin_codes")


def count_key_occurrences(entries: DataFrame) -> DataFrame:
    """Count the `occurrences` of each station ID and collect the `basin_codes` it appears in."""
    return entries.groupBy("station_id").agg(
        F.count("*").alias("occurrences"), _collect_basin_codes()
    )


def key_multiplicity_histogram(entries: DataFrame) -> DataFrame:
    """Count station IDs by number of occurrences. The IDs are unique if the only row has `occurrences` = 1."""
    return (
        count_key_occurrences(entries)
        .groupBy("occurrences")
        .agg(F.count("*").alias("n_stations"), F.min("station_id").alias("example_id"))
    )


def find_duplicate_keys(entries: DataFrame) -> DataFrame:
    """Return the duplicate station IDs with their `sorted_pos` among all distinct IDs."""
    sort_cols = ["station_id"]
    ranked_df = with_global_position(
        assign_range_slices(count_key_occurrences(entries), sort_cols),
        sort_cols,
        "sorted_pos",
    )
    return ranked_df.filter("occurrences > 1").select(
        "station_id", "occurrences", "sorted_pos", "basin_codes"
    )


def locate_stations(requested_stations: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the number of catalog entries and the basin codes for each distinct requested station ID."""
    ids_df = requested_stations.select("station_id").distinct()
    counts_df = ids_df.join(
        count_key_occurrences(
            lookup_join(entries, ids_df, ["station_id"], "left_semi")
        ),
        "station_id",
        "left",
    )
    return counts_df.selectExpr(
        "station_id",
        "coalesce(occurrences, 0) AS n_entries",
        "coalesce(basin_codes, array()) AS basin_codes",
    )


def conflicting_entries(entries: DataFrame) -> DataFrame:
    """Return the stations whose entries conflict, with the `conflicting_fields`. Null differs from any non-null value."""
    fields = CATALOG_RECORD_SCHEMA.names[1:]
    conflict_checks_sql = ", ".join(
        f"if(min(struct({f})) != max(struct({f})), '{f}', NULL)" for f in fields
    )
    by_station = nullify_non_finite(entries).groupBy("station_id")
    conflicts = F.expr(f"array_compact(array({conflict_checks_sql}))").alias(
        "conflicting_fields"
    )
    return by_station.agg(F.count("*").alias("n_entries"), conflicts).filter(
        "size(conflicting_fields) > 0"
    )


def _distinct_basin_stations(entries: DataFrame) -> DataFrame:
    return entries.select("basin_code", "station_id").distinct()


def identical_basin_files(entries: DataFrame) -> DataFrame:
    """Return the basins that list exactly the same stations as another basin, which indicates a stale listing page."""
    fingerprints_df = materialize(
        _distinct_basin_stations(entries)
        .groupBy("basin_code")
        .agg(set_fingerprint("station_id").alias("content"))
    )
    groups_df = fingerprints_df.groupBy("content").agg(
        F.min("basin_code").alias("group_code"), F.count("*").alias("n_basins")
    )
    duplicates_df = lookup_join(
        fingerprints_df, groups_df.filter("n_basins > 1"), ["content"]
    )
    return duplicates_df.selectExpr(
        "basin_code", "group_code", "n_basins", "content.size AS n_stations"
    )


def overlapping_basin_files(entries: DataFrame) -> DataFrame:
    """Return the pairs of basins that share stations, and whether one is a subset of the other.

    Stations that belong to the same set of basins are collapsed into one weighted representative, so
    the self-join pairs duplicate basins once rather than once per station.
    """
    memberships_df = materialize(_distinct_basin_stations(entries))
    representatives_df = (
        memberships_df.groupBy("station_id")
        .agg(set_fingerprint("basin_code").alias("basins"))
        .filter("basins.size > 1")
        .groupBy("basins")
        .agg(F.min("station_id").alias("station_id"), F.count("*").alias("weight"))
    )
    basin_sizes_df = memberships_df.groupBy("basin_code").count()
    shared_df = materialize_joined(
        memberships_df.join(representatives_df, "station_id").join(
            basin_sizes_df, "basin_code"
        )
    )
    left_df = shared_df.selectExpr(
        "station_id", "basin_code AS basin_a", "count AS n_a", "weight"
    )
    right_df = shared_df.selectExpr(
        "station_id", "basin_code AS basin_b", "count AS n_b"
    )
    a_is_subset = F.col("n_shared") == F.col("n_a")
    b_is_subset = F.col("n_shared") == F.col("n_b")
    overlap_kind = (
        F.when(a_is_subset & b_is_subset, "identical")
        .when(a_is_subset, "a_in_b")
        .when(b_is_subset, "b_in_a")
        .otherwise("partial")
    )
    return (
        tiled_pair_join(left_df, right_df, ["station_id"])
        .filter("basin_a < basin_b")
        .groupBy("basin_a", "basin_b", "n_a", "n_b")
        .agg(F.sum("weight").alias("n_shared"))
        .withColumn("overlap_kind", overlap_kind)
    )


def reconcile_catalog_and_series(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Full outer join the catalog with `station_record_summary`, adding a `status` that flags any missing side."""
    entry_counts_df = entries.groupBy("station_id").agg(F.count("*").alias("n_entries"))
    status = (
        F.when(F.col("n_entries") == 0, "not_catalogued")
        .when(F.col("n_dates") == 0, "no_series")
        .when(F.col("n_valid") == 0, "empty_series")
        .otherwise("has_data")
    )
    joined_df = entry_counts_df.join(
        records.select("station_id", "n_dates", "n_valid"), "station_id", "full"
    )
    return joined_df.fillna(0).withColumn("status", status)


def reconcile_series_sources(**sources: DataFrame) -> DataFrame:
    """Reconcile multiple sources of the same readings, each with one row per station and date.

    For each station, count the dates in each source, the dates in multiple sources, and the dates that conflict.
    A null conflicts with any non-null value, but a date that is absent from a source is not a conflict.
    """
    combined_df = union_all(
        *(
            df.select(*DISCHARGE_SCHEMA.names, F.lit(name).alias("source"))
            for name, df in sources.items()
        )
    )
    count_cols = [f"n_in_{name}" for name in sources]
    yearly_df = group_by_year(combined_df).agg(
        *(
            F.count_if(F.col("source") == name).alias(count_col)
            for name, count_col in zip(sources, count_cols)
        ),
        aggregate_per_month("count(*)").alias("n_rows"),
        aggregate_per_month("min(discharge)").alias("lowest"),
        aggregate_per_month("max(discharge)").alias("highest"),
        F.expr("bit_or(shiftleft(int(discharge IS NULL), obs_month - 1)) AS blanks"),
    )
    conflict_template = "lowest[{0}] < highest[{0}] OR lowest[{0}] IS NOT NULL AND getbit(blanks, {0}) = 1"
    conflict_months = [
        F.when(F.expr(conflict_template.format(index)), index + 1)
        for index in range(12)
    ]
    return yearly_df.groupBy("station_id").agg(
        *(F.sum(count_col).alias(count_col) for count_col in count_cols),
        F.sum(
            sum((F.get("n_rows", index) > 1).cast("int") for index in range(12))
        ).alias("n_compared"),
        F.sum(sum(month.isNotNull().cast("int") for month in conflict_months)).alias(
            "n_conflicts"
        ),
        F.min(F.make_date("obs_year", F.coalesce(*conflict_months), "obs_day")).alias(
            "first_conflict"
        ),
    )
