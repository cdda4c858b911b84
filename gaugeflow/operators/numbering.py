"""Assign sequential station indexes and region-based station numbers, both in (basin_code, row_pos) order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.execution import materialize_joined
from gaugeflow.functions.codes import (
    region_code,
    split_region_code,
    compute_station_number,
)
from gaugeflow.relational.ordering import (
    SLICE_COL,
    assign_range_slices,
    with_group_position,
    with_global_position,
)
from gaugeflow.relational.skew import lookup_join, get_max_rows_per_task
from gaugeflow.schemas import ENTRY_KEY

_NUMBERING_PARTITION_KEYS = [SLICE_COL], [SLICE_COL, "region_code"]


def index_stations(entries: DataFrame) -> DataFrame:
    """Add `station_index`, a contiguous zero-based index over the entries."""
    return with_global_position(
        assign_range_slices(entries, ENTRY_KEY), ENTRY_KEY, "station_index"
    ).drop(SLICE_COL)


def _with_positions(
    entries: DataFrame, order_by: list[str], first_index: int, at_most: int | None
) -> DataFrame:
    """Add `station_index` and the `position` within each region code, using range slices unless the rows fit one task."""
    if at_most is not None and at_most <= get_max_rows_per_task(entries.sparkSession):
        global_rank, region_rank = (
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
            for keys in _NUMBERING_PARTITION_KEYS
        )
        positions = {
            "station_index": global_rank.cast("long") + (first_index - 1),
            "position": region_rank.cast("long") - 1,
        }
        return entries.withColumn(
            SLICE_COL, F.pmod(F.hash(*order_by), F.lit(1))
        ).withColumns(positions)
    sliced = assign_range_slices(materialize_joined(entries), order_by)
    indexed = with_global_position(sliced, order_by, "station_index", first_index)
    return with_group_position(indexed, ["region_code"], order_by)


def number_stations(
    entries: DataFrame,
    published: DataFrame | None = None,
    at_most: int | None = None,
    order_by: list[str] = ENTRY_KEY,
) -> DataFrame:
    """Add `station_index`, `region_code` and `number` to the entries returned by `assign_region`.

    An entry without a region gets an index but no number. If `published` (the station table of an earlier
    release) is given, the index and each region's descending number sequence continue from that release.
    `at_most` is an upper bound on the number of entries, if known.
    """
    with_region_code = entries.withColumn(
        "region_code", region_code(F.col("wmo_reg"), F.col("wmo_subreg"))
    )
    first_index, position = 0, F.col("position")
    if published is not None:
        published_counts = published.groupBy("region_code").agg(
            F.count("*").alias("used")
        )
        with_region_code = lookup_join(
            with_region_code, published_counts, ["region_code"], "left", at_most
        )
        first_index = published.count()
        position = position + F.coalesce("used", F.lit(0))
    ranked = _with_positions(with_region_code, order_by, first_index, at_most)
    region, subregion = split_region_code(F.col("region_code"))
    numbered = ranked.withColumns(
        {
            "wmo_reg": region,
            "wmo_subreg": subregion,
            "number": compute_station_number(F.col("region_code"), position),
        }
    )
    return numbered.select(*entries.columns, "station_index", "region_code", "number")


def exhausted_regions(numbered: DataFrame) -> DataFrame:
    """Return the region codes that ran out of numbers, with their count of unnumbered stations."""
    unnumbered = numbered.filter("region_code IS NOT NULL AND number IS NULL")
    return unnumbered.groupBy("region_code").agg(F.count("*").alias("n_unnumbered"))
