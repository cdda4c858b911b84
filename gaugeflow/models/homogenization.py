"""Detection and correction of artificial breaks in series by pairwise comparison with neighbouring stations.

Neighbouring rivers share a weather signal, which cancels in the log ratio of two stations, so a step change
in that ratio indicates a fault at one of them. A step is attributed to a station if it appears against most
of its neighbours. This is the pairwise approach of Menne and Williams (2009), applied to yearly means.

Records cover different periods, so neighbours are selected per station and year: the nearest stations
whose own record allows a step to be detected in that year.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.execution import (
    with_columns_no_pushdown,
    materialize,
    materialize_joined,
    repartition_for_compute,
)
from gaugeflow.functions.arrays import array_median, array_sum, bind
from gaugeflow.models.anomalies import bounded
from gaugeflow.operators.catalog import get_station_positions
from gaugeflow.operators.neighbours import nearest_in_any_period
from gaugeflow.operators.series import explode_monthly_values
from gaugeflow.relational.skew import lookup_join


@dataclass(frozen=True)
class BreakRule:
    """Thresholds for break detection."""

    n_neighbours: int = 8
    min_months_per_year: int = 8
    min_segment_years: int = 3
    min_t_statistic: float = 4.0
    min_witnesses: int = 3


def _compute_yearly_anomalies(years: DataFrame, rule: BreakRule) -> DataFrame:
    """Map each year to its mean log deviation from the monthly normals, for every station with enough years.

    Outliers are clipped relative to the median of their own year, so a shift of the whole year is never clipped.
    """
    logs = [F.ln(F.get("discharges", index)) for index in range(12)]
    n_months = F.size("departures")
    departures = F.array(
        *(log - F.avg(log).over(Window.partitionBy("station_id")) for log in logs)
    )
    departures_df = years.repartition("station_id").withColumn("by_month", departures)
    sorted_anomalies = F.sort_array(F.collect_list(F.struct("obs_year", "anomaly")))
    clipped_mean = bind(
        array_median("departures"),
        lambda median: median
        + array_sum(F.transform("departures", lambda x: bounded(x - median)))
        / n_months,
    )
    return (
        with_columns_no_pushdown(departures_df, departures=F.array_compact("by_month"))
        .filter(n_months >= rule.min_months_per_year)
        .withColumn("anomaly", clipped_mean)
        .groupBy("station_id")
        .agg(F.map_from_entries(sorted_anomalies).alias("yearly"))
        .filter(F.size("yearly") >= 3 * rule.min_segment_years)
    )


def _find_change_points(values: np.ndarray, min_size: int, min_t: float) -> list[int]:
    """Run binary segmentation: split at the strongest mean shift, recursing while its t-statistic reaches `min_t`."""
    n = len(values)
    if n < max(2 * min_size, 3):
        return []
    centred = values - values.mean()
    candidates = np.arange(min_size, n - min_size + 1)
    explained_ss = (
        np.cumsum(centred)[candidates - 1] ** 2 * n / (candidates * (n - candidates))
    )
    split = int(candidates[explained_ss.argmax()])
    # Estimate the noise from clipped year-to-year differences, so that other steps cannot mask this one.
    abs_diffs = np.abs(np.delete(np.diff(values), split - 1))
    noise_variance = max(
        np.mean(np.minimum(abs_diffs, 6 * np.median(abs_diffs)) ** 2) / 2, 1e-6
    )
    if explained_ss.max() < min_t**2 * noise_variance:
        return []
    right_splits = _find_change_points(values[split:], min_size, min_t)
    return [
        *_find_change_points(values[:split], min_size, min_t),
        split,
        *(split + index for index in right_splits),
    ]


def _detect_steps(ratios: Column, rule: BreakRule) -> Column:
    """Detect step changes in an array of log ratios, returning the first index after each step and its height."""
    min_size = rule.min_segment_years
    min_t = rule.min_t_statistic

    def find_steps(values: np.ndarray) -> list[tuple[int, float]]:
        splits = _find_change_points(values, min_size, min_t)
        if not splits:
            return []
        return list(
            zip(
                splits,
                np.diff([np.median(segment) for segment in np.split(values, splits)]),
            )
        )

    @F.arrow_udf("array<struct<index: int, height: double>>")
    def find_steps_udf(series: pa.Array) -> pa.Array:
        step_type = pa.struct([("index", pa.int32()), ("height", pa.float64())])
        return pa.array(
            [find_steps(values) for values in series.to_numpy(zero_copy_only=False)],
            pa.list_(step_type),
        )

    return find_steps_udf(ratios)


def _find_yearly_neighbour_pairs(
    entries: DataFrame, yearly_df: DataFrame, rule: BreakRule
) -> DataFrame:
    """Return the distinct (station, neighbour) pairs where the neighbour is among the nearest in at least one year."""
    min_size = rule.min_segment_years
    inner_years = F.slice(
        F.map_keys("yearly"), min_size + 1, F.size("yearly") - 2 * min_size + 1
    )
    candidates_df = yearly_df.select("station_id", inner_years.alias("years")).join(
        get_station_positions(entries), "station_id"
    )
    return nearest_in_any_period(
        candidates_df.withColumn("year", F.explode("years")), rule.n_neighbours, "year"
    )


def compare_with_neighbours(
    entries: DataFrame, years: DataFrame, rule: BreakRule = BreakRule()
) -> DataFrame:
    """Return each station's `steps` against all neighbours, and per neighbour the year `spans` tested for steps."""
    yearly_df = materialize(_compute_yearly_anomalies(years, rule))
    neighbours_df = materialize_joined(
        _find_yearly_neighbour_pairs(entries, yearly_df, rule)
    )
    neighbour_series_df = lookup_join(
        neighbours_df,
        yearly_df.toDF("neighbour_id", "other").hint("merge"),
        ["neighbour_id"],
    )
    pairs_df = repartition_for_compute(neighbour_series_df, "station_id").join(
        yearly_df.hint("merge"), "station_id"
    )
    ratios = F.transform_values(
        "yearly", lambda year, anomaly: anomaly - F.try_element_at("other", year)
    )
    ratios_df = pairs_df.withColumn(
        "ratios", F.map_filter(ratios, lambda _, ratio: ratio.isNotNull())
    )
    shared_years = F.map_keys("ratios")
    min_size = rule.min_segment_years

    def resolve_step_year(step: Column) -> Column:
        return F.struct(
            F.get(shared_years, step["index"]).alias("year"),
            step["height"].alias("height"),
        )

    first_year = F.get(shared_years, min_size)
    last_year = F.try_element_at(shared_years, F.lit(-min_size))
    return (
        ratios_df.filter(F.size("ratios") >= 2 * min_size)
        .withColumn("steps", _detect_steps(F.map_values("ratios"), rule))
        .groupBy("station_id")
        .agg(
            F.flatten(F.collect_list(F.transform("steps", resolve_step_year))).alias(
                "steps"
            ),
            F.collect_list(
                F.struct(first_year.alias("first"), last_year.alias("last"))
            ).alias("spans"),
        )
    )


def _count_comparable_neighbours(year: Column) -> Column:
    """Count the neighbours against which a step could be detected within one year of `year`."""
    spans = F.coalesce("spans", F.array())
    return F.size(
        F.filter(spans, lambda span: year.between(span["first"] - 1, span["last"] + 1))
    )


def detect_breaks(comparisons: DataFrame, rule: BreakRule = BreakRule()) -> DataFrame:
    """Return each station's breaks with the first year after the break, the after/before `ratio` and support counts.

    `n_witnesses` counts the supporting neighbours: those against which the station has a step in the same
    direction within one year. At least half of the comparable neighbours must support a break.
    """
    year, height = F.col("year"), F.col("height")
    matching_steps = F.filter(
        "steps",
        lambda step: (F.abs(step["year"] - year) <= 1) & (step["height"] * height > 0),
    )
    steps_df = comparisons.select("*", F.inline("steps"))
    candidates_df = steps_df.select(
        "station_id",
        year.alias("break_year"),
        F.exp(array_median(matching_steps["height"])).alias("ratio"),
        F.size(matching_steps).alias("n_witnesses"),
        F.size(F.filter(matching_steps, lambda step: step["year"] == year)).alias(
            "n_exact"
        ),
        _count_comparable_neighbours(year).alias("n_compared"),
    )
    min_support = F.greatest(F.lit(rule.min_witnesses), F.col("n_compared") / 2)
    rank_key = F.struct("n_witnesses", "n_exact", "break_year", "ratio")
    event_window = (
        Window.partitionBy("station_id").orderBy("break_year").rangeBetween(-2, 2)
    )
    return (
        candidates_df.filter(F.col("n_witnesses") >= min_support)
        .distinct()
        .withColumn("is_strongest", rank_key == F.max(rank_key).over(event_window))
        .filter("is_strongest")
        .drop("is_strongest", "n_exact")
    )


def homogenize_series(
    years: DataFrame,
    comparisons: DataFrame,
    breaks: DataFrame,
    rule: BreakRule = BreakRule(),
) -> DataFrame:
    """Rescale every value by the `factor` that adjusts it to the level of its station's latest segment.

    `n_compared` counts the neighbours that could reveal a break in the value's year. A station's `status` is
    `corrected` if it has breaks, `unchecked` if no year had enough comparable neighbours, and `clean` otherwise.
    """
    station_breaks_df = breaks.groupBy("station_id").agg(
        F.sort_array(
            F.collect_list(F.struct("break_year", F.ln("ratio").alias("height")))
        ).alias("breaks")
    )
    later_breaks = F.filter(
        F.coalesce("breaks", F.array()),
        lambda brk: brk["break_year"] > F.col("obs_year"),
    )
    has_enough_neighbours = F.exists(
        "spans",
        lambda span: _count_comparable_neighbours(span["first"] - 1)
        >= rule.min_witnesses,
    )
    status = F.when(F.col("breaks").isNotNull(), "corrected").when(
        has_enough_neighbours, "clean"
    )
    status_df = (
        comparisons.drop("steps")
        .join(station_breaks_df, "station_id", "left")
        .withColumn("status", status)
    )
    factors_df = years.join(status_df.hint("merge"), "station_id", "left").withColumns(
        {
            "n_later_breaks": F.size(later_breaks),
            "factor": F.exp(array_sum(later_breaks["height"])),
            "n_compared": _count_comparable_neighbours(F.col("obs_year")),
            "status": F.coalesce("status", F.lit("unchecked")),
        }
    )
    correction_exprs = [
        "n_later_breaks",
        "factor",
        "discharge * factor AS homogenized",
        "n_compared",
        "status",
    ]
    return explode_monthly_values(factors_df).selectExpr(
        "station_id", "obs_date", "discharge", *correction_exprs
    )
