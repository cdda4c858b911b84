"""Assign a quality flag to each monthly value, based on the station's history and its neighbours in the same month.

The operator expects the output of `filter_calendar_years`, so each station's series is bounded by the calendar.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import materialize, materialize_joined, write_with_metrics
from gaugeflow.operators.catalog import get_first_entries
from gaugeflow.operators.copies import identical_series
from gaugeflow.operators.series import (
    explode_seasonal_values,
    build_station_series,
    seasonal_median,
    value_at_offset,
)
from gaugeflow.relational.ordering import rank_in_groups
from gaugeflow.relational.skew import HotKeys

_CELL_KEY = ["cell_x", "cell_y"]
_CELL_MONTH_KEY = [*_CELL_KEY, "obs_date"]


@dataclass(frozen=True)
class FlagRules:
    """Thresholds for the quality flags.

    A non-zero value is `stuck` if it repeats for at least `stuck_months` consecutive months. A value is a `spike`
    if it exceeds `spike_factor` times its seasonal median. Medians require at least `min_values` values.
    Stations are neighbours if they share a cell in a grid with a resolution of `cells_per_degree`.
    """

    stuck_months: int = 4
    spike_factor: float = 8.0
    min_values: int = 5
    cells_per_degree: int = 2


def _count_consecutive_repeats(direction: int, max_months: int) -> Column:
    """Count the consecutive preceding (-1) or following (+1) months with the row's discharge, up to `max_months`."""
    run_ends = (
        F.when(~value_at_offset(direction * (n + 1)).eqNullSafe(F.col("discharge")), n)
        for n in range(max_months)
    )
    return F.coalesce(*run_ends, F.lit(max_months))


def _compare_to_station_history(series: DataFrame, rules: FlagRules) -> DataFrame:
    """Explode `build_station_series` output, adding `is_stuck` and the `ratio` to the seasonal lower median, if positive."""
    values = explode_seasonal_values(series, usual=seasonal_median(rules.min_values))
    run_length = (
        _count_consecutive_repeats(-1, rules.stuck_months)
        + 1
        + _count_consecutive_repeats(1, rules.stuck_months)
    )
    is_stuck = (run_length >= rules.stuck_months) & (F.col("discharge") != 0)
    return values.withColumns(
        {"ratio": F.col("discharge") / F.col("usual"), "is_stuck": is_stuck}
    )


def flag_values(
    eligible_entries: DataFrame, years: DataFrame, rules: FlagRules = FlagRules()
) -> DataFrame:
    """Return each monthly value of the eligible stations with its `ratio`, `regional_ratio` and `flag`.

    Flags in order of precedence: negative, copied (the whole series duplicates another station's), stuck, spike
    and passed. The spike threshold scales up with the lower median of the ratios in the station's cell, so a
    regional flood is not flagged. `years` is read twice and should be materialized.
    """
    cell_indexes = (
        F.floor(rules.cells_per_degree * F.col(coord_col))
        for coord_col in ("lon", "lat")
    )
    station_cells = (
        get_first_entries(eligible_entries, "lon", "lat")
        .select("station_id", *cell_indexes)
        .toDF("station_id", *_CELL_KEY)
    )
    copied_stations = identical_series(years).select(
        "station_id", F.lit(True).alias("is_copied")
    )
    stations, n_stations = write_with_metrics(
        materialize_joined,
        station_cells.join(copied_stations, "station_id", "left"),
        "count(*)",
    )
    with_history_checks = _compare_to_station_history(
        build_station_series(years).hint("merge").join(stations, "station_id"), rules
    )
    values = materialize(
        with_history_checks.select(
            "station_id",
            *_CELL_MONTH_KEY,
            "discharge",
            "ratio",
            "is_stuck",
            "is_copied",
        )
    )

    hot_keys = HotKeys.of(values, _CELL_MONTH_KEY, n_stations)
    ratios = values.select(*_CELL_MONTH_KEY, "ratio", "station_id").dropna()
    ranked = rank_in_groups(ratios, _CELL_MONTH_KEY, ["ratio", "station_id"], hot_keys)
    median_rows = ranked.filter(
        f"group_size >= {rules.min_values} AND position = (group_size - 1) div 2"
    )
    regional_ratios = median_rows.select(
        *_CELL_MONTH_KEY, F.col("ratio").alias("regional_ratio")
    )
    flag = (
        F.when(F.col("discharge") < 0, "negative")
        .when(F.col("is_copied"), "copied")
        .when(F.col("is_stuck"), "stuck")
        .when(
            F.col("ratio")
            > rules.spike_factor * F.greatest(F.lit(1.0), "regional_ratio"),
            "spike",
        )
        .otherwise("passed")
    )
    joined = hot_keys.join(values, regional_ratios, "left", by=["station_id"])
    return joined.select(
        "station_id",
        "obs_date",
        "discharge",
        "ratio",
        "regional_ratio",
        flag.alias("flag"),
    )
