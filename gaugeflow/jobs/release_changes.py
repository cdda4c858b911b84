"""Report the changes between two releases of the dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import widen
from gaugeflow.sources.releases import Release, open_release, publish
from gaugeflow.sources.tables import InputError

_BLOCK_MONTHS = 120
_BLOCK_KEY = ["station_index", "block_start"]


def _read_non_empty_blocks(release: Release, name: str, n_months: int) -> DataFrame:
    """Split the hydrographs into blocks of months starting at `block_start`, dropping the many all-null blocks."""
    variables = release.read("variables")
    with_block_start = variables.withColumn(
        "block_start", F.explode(F.lit(list(range(0, n_months, _BLOCK_MONTHS))))
    )
    blocks = with_block_start.select(
        *_BLOCK_KEY,
        F.slice("hydrographs", F.col("block_start") + 1, _BLOCK_MONTHS).alias(name),
    )
    is_single_precision = dict(variables.dtypes)["hydrographs"] == "array<float>"
    values = (
        F.transform(name, widen)
        if is_single_precision
        else F.col(name).cast("array<double>")
    )
    return blocks.filter(F.array_max(name).isNotNull()).withColumn(name, values)


def _explode_changed_months(blocks: DataFrame) -> DataFrame:
    """Return one row per month in which the `old` and `new` blocks differ. Either block may be null.

    Uses explode and filter because Spark codegen fuses them into one loop, while higher-order functions are interpreted.
    """
    old = F.get("old", "offset")
    new = F.get("new", "offset")
    change_kind = (
        F.when(old.isNull(), "month_added")
        .when(new.isNull(), "month_blanked")
        .otherwise("month_revised")
    )
    months = blocks.withColumn(
        "offset", F.explode(F.lit(list(range(_BLOCK_MONTHS))))
    ).filter(~old.eqNullSafe(new))
    return months.withColumns(
        {
            "time_index": F.expr("block_start + offset"),
            "change_kind": change_kind,
            "old_discharge": old,
            "new_discharge": new,
        }
    )


def compare_releases(
    spark: SparkSession,
    dataset_folder: str,
    old_release: int,
    new_release: int,
    folder: str,
) -> Release:
    """Diff two `extend_dataset` releases, reporting added stations and added, revised or nulled monthly values.

    Publishes `changes`, where an added station has time_index -1. Neither release is modified. Both must use the
    same calendar, and the new release must contain every station of the old one with the same index and number.
    """
    old, new = (
        open_release(spark, dataset_folder, number)
        for number in (old_release, new_release)
    )
    calendars = {
        release.read("time_axis").agg(F.min("obs_date"), F.count("*")).first()
        for release in (old, new)
    }
    old_stations, new_stations = (
        release.read("stations").select("station_index", "station_id", "number")
        for release in (old, new)
    )
    if len(calendars) > 1 or not old_stations.subtract(new_stations).isEmpty():
        raise InputError(f"Release {new_release} does not extend release {old_release}")
    [(first_month, n_months)] = calendars
    # Spark estimates arrays at a few bytes each, so hint sort-merge joins to avoid oversized broadcasts.
    old_blocks = _read_non_empty_blocks(old, "old", n_months).hint("merge")
    changed_blocks = (
        _read_non_empty_blocks(new, "new", n_months)
        .join(old_blocks, _BLOCK_KEY, "full")
        .filter("NOT old <=> new")
    )
    changed_months = _explode_changed_months(
        new_stations.join(changed_blocks.hint("merge"), "station_index")
    ).select(
        "station_index",
        "time_index",
        "station_id",
        "number",
        "change_kind",
        F.add_months(F.lit(first_month), F.col("time_index")).alias("obs_date"),
        "old_discharge",
        "new_discharge",
    )
    added_stations = new_stations.join(
        old_stations, "station_index", "left_anti"
    ).selectExpr("*", "-1 AS time_index", "'station_added' AS change_kind")
    return publish(
        spark,
        folder,
        changes=changed_months.unionByName(added_stations, allowMissingColumns=True),
    )
