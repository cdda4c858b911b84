"""Row numbering, lag/lead and exact medians for groups of any size.

A window function processes each group in a single task. Here, large groups are range-partitioned into
slices instead: each slice numbers its own rows and adds the total size of the preceding slices as an offset.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.execution import materialize
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.relational.skew import HotKeys, broadcast_if_small
from gaugeflow.schemas import INT, LONG, record

SLICE_COL = "_slice"


def assign_range_slices(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Range-partition by `order_cols` and add each row's partition ID as its slice.

    The result is checkpointed so that the sampled range bounds stay fixed.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(SLICE_COL, F.spark_partition_id())
    )


def _add_row_numbers(
    sliced_df: DataFrame,
    offsets_df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    output_col: str,
) -> DataFrame:
    slice_row_number = F.row_number().over(
        Window.partitionBy(SLICE_COL, *keys).orderBy(*order_cols)
    )
    joined_df = sliced_df.withColumn(output_col, slice_row_number).join(
        offsets_df, [SLICE_COL, *keys], "left"
    )
    return joined_df.withColumn(
        output_col, F.col("_before") + F.col(output_col) - 1
    ).drop("_before")


def with_global_position(
    sliced_df: DataFrame, order_cols: list[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers, beginning at `start`, to the output of `assign_range_slices`.

    Collects one row count per slice to the driver.
    """
    slice_sizes = sorted(sliced_df.groupBy(SLICE_COL).count().collect())
    offsets = zip(
        (slice_id for slice_id, _ in slice_sizes),
        accumulate((size for _, size in slice_sizes), initial=start),
    )
    offsets_df = create_literal_df(
        sliced_df.sparkSession, offsets, record(_slice=INT, _before=LONG)
    )
    return _add_row_numbers(
        sliced_df,
        broadcast_if_small(offsets_df, len(slice_sizes)),
        [],
        order_cols,
        output_col,
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the row offset (`_before`) and `group_size` for each group and slice.

    The windows run on aggregated counts, so they process only one row per slice of a group.
    """
    group_window = Window.partitionBy(*keys)
    sizes_df = sliced_df.groupBy(SLICE_COL, *keys).agg(
        F.count("*").alias("_size"), *extra_aggs
    )
    offset = F.sum("_size").over(group_window.orderBy(SLICE_COL)) - F.col("_size")
    return sizes_df.withColumns(
        {"_before": offset, "group_size": F.sum("_size").over(group_window)}
    ).drop("_size")


def with_group_position(
    sliced_df: DataFrame, keys: list[str], order_cols: list[str]
) -> DataFrame:
    """Add a zero-based `position` and `group_size` to sliced rows. Both are null if any key is null."""
    return _add_row_numbers(
        sliced_df, _compute_slice_offsets(sliced_df, keys), keys, order_cols, "position"
    )


def _rank_by_window(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order_cols)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(ordered_window).cast("long") - 1
    return df.withColumns(
        {"position": position, "group_size": F.count("*").over(unbounded_window)}
    )


def rank_in_groups(
    df: DataFrame, keys: list[str], order_cols: list[str], hot_keys: HotKeys
) -> DataFrame:
    """Add `position` and `group_size`, using a window for regular groups and range slices for hot keys.

    `order_cols` must uniquely identify rows within a group. `hot_keys` may be keyed by a subset of `keys`.
    """
    regular_df, hot_df = hot_keys.split(df)
    ranked_df = _rank_by_window(regular_df, keys, order_cols)
    if hot_df is None:
        return ranked_df
    sliced_df = assign_range_slices(hot_df, [*keys, *order_cols])
    return ranked_df.unionByName(
        with_group_position(sliced_df, keys, order_cols).drop(SLICE_COL)
    )


def with_adjacent_row(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    hot_keys: HotKeys,
    columns: list[str],
    step: int,
) -> DataFrame:
    """Rank rows as in `rank_in_groups` and add an `adjacent` struct with the neighbouring row's `columns`.

    `step` is -1 for the previous row (lag) or +1 for the next (lead); `adjacent` is null if there is none.
    Range partitioning cannot separate exact duplicates, so rows are deduplicated in all groups.
    """
    regular_df, hot_df = hot_keys.split(df)
    payload = F.struct(*columns)
    group_window = Window.partitionBy(*keys)
    regular_result_df = _rank_by_window(
        regular_df.repartition(*keys).distinct(), keys, order_cols
    ).withColumn(
        "adjacent", F.lead(payload, step).over(group_window.orderBy(*order_cols))
    )
    if hot_df is None:
        return regular_result_df
    sliced_df = assign_range_slices(hot_df.distinct(), [*keys, *order_cols])
    boundary_row = (F.max_by if step < 0 else F.min_by)(
        payload, F.struct(*order_cols)
    ).alias("_facing")
    offsets_df = _compute_slice_offsets(sliced_df, keys, boundary_row).withColumn(
        "_facing", F.lead("_facing", step).over(group_window.orderBy(SLICE_COL))
    )
    adjacent_in_slice = F.lead(payload, step).over(
        Window.partitionBy(SLICE_COL, *keys).orderBy(*order_cols)
    )
    numbered_df = _add_row_numbers(
        sliced_df.withColumn("adjacent", adjacent_in_slice),
        offsets_df,
        keys,
        order_cols,
        "position",
    )
    hot_result_df = numbered_df.withColumn(
        "adjacent", F.coalesce("adjacent", "_facing")
    )
    return regular_result_df.unionByName(hot_result_df.drop("_facing", SLICE_COL))


def exact_median(
    df: DataFrame, keys: list[str], value_col: str, row_id_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Return each group's `group_size` and the exact `median` of `value_col`, which must be non-null.

    For even-sized groups, the median is the mean of the two middle values.
    """
    ranked_df = rank_in_groups(
        df.select(*keys, value_col, row_id_col), keys, [value_col, row_id_col], hot_keys
    )
    middle_df = ranked_df.filter(
        F.abs(2 * F.col("position") + 1 - F.col("group_size")) <= 1
    )
    return middle_df.groupBy(*keys).agg(
        F.max("group_size").alias("group_size"), F.avg(value_col).alias("median")
    )
