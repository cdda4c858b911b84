"""Anomaly series: deviations of ln(1 + discharge) from the station's normal for each month of the year.

The log transform makes anomalies comparable between small and large rivers, so one model fits all stations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import with_columns_no_pushdown
from gaugeflow.functions.arrays import array_sum
from gaugeflow.functions.dates import month_number_to_date
from gaugeflow.operators.series import build_station_series

MonthPredicate = Callable[[Column], Column]

# Larger anomalies are more likely unit errors than weather, so they are clipped before modelling.
MAX_ANOMALY = 1.5

# The monthly decay factor of an anomaly, and the maximum lag beyond which it is ignored.
_ANOMALY_DECAY = 0.7
_MAX_LAG_MONTHS = 6


def non_negative_series(years: DataFrame) -> DataFrame:
    """Run `build_station_series` with negative discharges, which are physically invalid, set to null."""
    discharges = F.transform("discharges", lambda value: F.when(value >= 0, value))
    return build_station_series(years.withColumn("discharges", discharges)).drop(
        "content"
    )


def group_by_month_of_year(series: str) -> Column:
    """Group the non-null values of a series that starts in January into twelve arrays, January first."""

    def get_month_values(month_index: Column) -> Column:
        offsets = F.sequence(month_index, F.size(series) - 1, F.lit(12))
        return F.array_compact(
            F.transform(offsets, lambda offset: F.get(series, offset))
        )

    return F.transform(F.sequence(F.lit(0), F.lit(11)), get_month_values)


def _mask_series(series: Column, predicate: MonthPredicate | None) -> Column:
    if predicate is None:
        return series
    return F.transform(
        series,
        lambda value, offset: F.when(predicate(F.col("first_month") + offset), value),
    )


def with_anomalies(
    series: DataFrame,
    visible: MonthPredicate | None = None,
    training: MonthPredicate | None = None,
) -> DataFrame:
    """Add twelve monthly `normals`, the `anomalies` series, and `fewest_values`, the minimum sample size of a normal.

    Both predicates take a month number. Values that are not `visible` are ignored entirely, and only
    `training` values contribute to the normals.
    """
    logs_df = with_columns_no_pushdown(
        series, logs=_mask_series(F.transform("series", F.log1p), visible)
    )
    training_df = with_columns_no_pushdown(
        logs_df, learned=_mask_series(F.col("logs"), training)
    )
    normals_df = with_columns_no_pushdown(
        training_df.withColumn("seasons", group_by_month_of_year("learned")),
        normals=F.transform(
            "seasons", lambda values: F.try_divide(array_sum(values), F.size(values))
        ),
        fewest_values=F.array_min(F.transform("seasons", F.size)),
    )
    anomalies = F.transform(
        "logs", lambda value, offset: value - F.get("normals", offset % 12)
    )
    return normals_df.select(
        *series.columns, "normals", "fewest_values", anomalies.alias("anomalies")
    )


def bounded(anomaly: Column) -> Column:
    """Clip the anomaly to [-MAX_ANOMALY, MAX_ANOMALY], preserving nulls."""
    return F.signum(anomaly) * F.least(F.abs(anomaly), F.lit(MAX_ANOMALY))


def explode_month_range(
    stations: DataFrame, first_offset: Column, last_offset: Column
) -> DataFrame:
    """Explode materialized `with_anomalies` output to one row per `offset`, with its date, value and normal."""
    offset = F.col("offset")
    month_no = F.col("first_month") + offset
    months_df = stations.withColumn(
        "offset", F.explode(F.sequence(first_offset, last_offset))
    )
    return months_df.withColumns(
        {
            "month_no": month_no,
            "obs_date": month_number_to_date(month_no),
            "observed": F.get("series", offset),
            "normal": F.get("normals", offset % 12),
        }
    )


def anomaly_at(months_ahead: int) -> Column:
    """Return the anomaly `months_ahead` months after an `explode_month_range` row, or null if it is missing."""
    return F.get("anomalies", F.col("offset") + months_ahead)


def decayed_nearest_anomaly(direction: int) -> Column:
    """Return the nearest non-null anomaly before (-1) or after (+1) the month, decayed by the gap in between."""
    decayed_anomalies = (
        _ANOMALY_DECAY**gap * anomaly_at(direction * (gap + 1))
        for gap in range(_MAX_LAG_MONTHS)
    )
    return F.coalesce(*decayed_anomalies, F.lit(0.0))


def mean_anomaly(months_ahead: list[int]) -> Column:
    """Average the anomalies at the given month offsets, treating missing values as zero."""
    return sum(
        F.coalesce(anomaly_at(offset), F.lit(0.0)) for offset in months_ahead
    ) / len(months_ahead)


def anomaly_to_discharge(anomaly: Column) -> Column:
    """Convert an anomaly back to a non-negative discharge, using the normal of an `explode_month_range` row."""
    return F.greatest(F.expm1(F.col("normal") + anomaly), F.lit(0.0))
