"""Data quality checks on station time series: gaps, stuck values, spikes and level shifts.

All operators take the output of `filter_calendar_years`, so each station's group size is bounded by the calendar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import with_columns_no_pushdown
from gaugeflow.functions.arrays import array_sum, array_drop_first
from gaugeflow.functions.dates import month_number_to_date
from gaugeflow.operators.hydrology import difference_of_means, compute_yearly_means
from gaugeflow.operators.series import (
    explode_seasonal_values,
    explode_series_months,
    build_station_series,
    seasonal_median,
    value_at_offset,
)


def _run_length_encode(months: DataFrame) -> DataFrame:
    """Keep the `explode_series_months` rows that start a run of equal values, adding the run length as `n_months`."""
    discharge = F.col("discharge")
    remaining_values = array_drop_first(
        F.col("series"), F.col("month_no") - F.col("first_month")
    )
    is_same = F.array_append(
        F.transform(remaining_values, lambda value: value.eqNullSafe(discharge)), False
    )
    run_starts = months.filter(~value_at_offset(-1).eqNullSafe(discharge))
    return with_columns_no_pushdown(
        run_starts, n_months=F.array_position(is_same, False).cast("int") - 1
    )


def series_gaps(years: DataFrame) -> DataFrame:
    """Find every run of missing months between two values of a station."""
    start_month = F.col("month_no")
    n_months = F.col("n_months")
    gaps = _run_length_encode(
        explode_series_months(build_station_series(years)).filter("discharge IS NULL")
    )
    return gaps.filter(
        start_month + n_months < F.col("first_month") + F.size("series")
    ).select(
        "station_id",
        month_number_to_date(start_month).alias("gap_start"),
        month_number_to_date(start_month + n_months - 1).alias("gap_end"),
        n_months,
    )


def stuck_gauge_runs(years: DataFrame, min_months: int = 4) -> DataFrame:
    """Find runs of at least `min_months` identical discharges. Zeros are ignored because a dry river is not a fault."""
    start_month = F.col("month_no")
    n_months = F.col("n_months")
    discharge = F.col("discharge")
    runs = _run_length_encode(
        explode_series_months(build_station_series(years)).filter(
            (discharge == value_at_offset(1)) & (discharge != 0)
        )
    )
    return runs.filter(n_months >= min_months).select(
        "station_id",
        month_number_to_date(start_month).alias("run_start"),
        month_number_to_date(start_month + n_months - 1).alias("run_end"),
        n_months,
        discharge,
    )


def discharge_spikes(
    years: DataFrame, factor: float = 8.0, min_values: int = 5
) -> DataFrame:
    """Find values above `factor` times the lower median for their station and month of the year."""
    discharge = F.col("discharge")
    baseline = F.col("usual")
    return (
        explode_seasonal_values(
            build_station_series(years), usual=seasonal_median(min_values)
        )
        .filter(discharge > factor * baseline)
        .select(
            "station_id",
            "obs_date",
            "discharge",
            "usual",
            (discharge / baseline).alias("ratio"),
        )
    )


def detect_level_shifts(years: DataFrame, min_years: int = 10) -> DataFrame:
    """Detect the most likely change point in each station's yearly means using Pettitt's test (1979).

    Pairs on the same side of a split cancel out, so the statistic is a cumulative sum of one score per year.
    """

    def sign_score(mean: Column) -> Column:
        return array_sum(
            F.transform(
                "means", lambda other: F.signum(difference_of_means(mean, other))
            )
        )

    def pettitt_statistic(n_before: Column) -> Column:
        return F.abs(array_sum(F.slice("scores", 1, n_before)))

    n = F.size("means")
    with_scores = with_columns_no_pushdown(
        compute_yearly_means(years, min_years), scores=F.transform("means", sign_score)
    )
    with_statistics = with_columns_no_pushdown(
        with_scores,
        statistics=F.transform(F.sequence(F.lit(1), n - 1), pettitt_statistic),
    )
    k_stat = F.array_max("statistics")
    n_before = F.expr("int(array_position(statistics, array_max(statistics)))")
    return with_statistics.select(
        "station_id",
        n.alias("n_years"),
        F.element_at("obs_years", n_before).alias("break_year"),
        k_stat.cast("int").alias("k_stat"),
        F.least(
            F.lit(1.0), 2 * F.exp(-6 * k_stat * k_stat / (F.pow(n, 3) + F.pow(n, 2)))
        ).alias("p_value"),
        (array_sum(F.slice("means", 1, n_before)) / n_before).alias("mean_before"),
        (array_sum(array_drop_first(F.col("means"), n_before)) / (n - n_before)).alias(
            "mean_after"
        ),
    )
