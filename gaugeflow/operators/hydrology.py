"""Standard hydrological statistics per station, in m³/s unless the column name indicates otherwise.

All operators take the output of `filter_calendar_years`, so each station's group size is bounded by the calendar range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.execution import with_columns_no_pushdown, repartition_for_compute
from gaugeflow.functions.arrays import (
    array_median,
    array_sum,
    array_drop_first,
    sort_non_null,
)
from gaugeflow.functions.dates import month_number_to_date, seconds_in_month
from gaugeflow.operators.series import (
    explode_seasonal_values,
    build_station_series,
    value_at_offset,
    monthly_values_by_station,
)

# Differences and seasonal normals below this tolerance are treated as floating-point rounding error.
_NOISE_TOLERANCE = 1e-9


def annual_discharge(years: DataFrame) -> DataFrame:
    """Compute the mean, extremes and peak month per station and year, plus the water volume for complete years."""

    def monthly_volume(discharge: Column, month_index: Column) -> Column:
        return discharge * seconds_in_month(
            month_number_to_date(12 * F.col("obs_year") + month_index)
        )

    return years.withColumn("present", F.array_compact("discharges")).select(
        "station_id",
        "obs_year",
        F.size("present").alias("n_months"),
        (array_sum("present") / F.size("present")).alias("mean_discharge"),
        F.array_min("present").alias("min_discharge"),
        F.array_max("present").alias("max_discharge"),
        F.expr("int(array_position(discharges, array_max(present)))").alias(
            "peak_month"
        ),
        array_sum(F.transform("discharges", monthly_volume)).alias("volume_m3"),
    )


def seasonal_regime(years: DataFrame) -> DataFrame:
    """Compute each station's mean discharge per calendar month and its ratio to the mean of all twelve months."""
    monthly_stats = (
        monthly_values_by_station(years)
        .groupBy("station_id", "month_of_year")
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.avg("discharge").alias("mean_discharge"),
            F.stddev_samp("discharge").alias("sd_discharge"),
        )
    )
    station_window = Window.partitionBy("station_id")
    overall_mean = F.avg("mean_discharge").over(station_window)
    has_coefficient = (F.count("*").over(station_window) == 12) & (overall_mean > 0)
    return monthly_stats.withColumn(
        "coefficient", F.when(has_coefficient, F.col("mean_discharge") / overall_mean)
    )


def collect_sorted_values(years: DataFrame) -> DataFrame:
    """Collect each station's non-null values into the array column `ordered`, sorted in ascending order."""
    sorted_values = sort_non_null(F.flatten(F.collect_list("discharges")))
    return (
        years.repartition("station_id")
        .groupBy("station_id")
        .agg(sorted_values.alias("ordered"))
    )


def flow_duration_curves(
    years: DataFrame,
    percents: tuple[int, ...] = (5, 10, 25, 50, 75, 90, 95),
    min_values: int = 12,
) -> DataFrame:
    """Compute the discharge that each station equals or exceeds in the given percentages of its months."""
    n_values = F.size("ordered")
    descending_rank = F.ceil(F.col("exceed_pct") * n_values / 100).cast("int")
    return (
        collect_sorted_values(years)
        .filter(n_values >= min_values)
        .withColumn("exceed_pct", F.explode(F.lit(list(percents))))
        .select(
            "station_id",
            "exceed_pct",
            n_values.alias("n_values"),
            F.element_at("ordered", -descending_rank).alias("discharge"),
        )
    )


def monthly_anomalies(years: DataFrame) -> DataFrame:
    """Compare each value with its station's seasonal normal and add a trailing twelve-month mean."""
    with_normals = explode_seasonal_values(
        build_station_series(years), normal=array_sum("season") / F.size("season")
    ).withColumns(
        {
            "dry_rank": F.expr("int(array_position(season, discharge))"),
            "mean_12": sum(value_at_offset(offset) for offset in range(-11, 1)) / 12,
        }
    )
    pct_of_normal = F.when(
        F.col("normal") > _NOISE_TOLERANCE, 100 * F.col("discharge") / F.col("normal")
    )
    return with_normals.select(
        "station_id",
        "obs_date",
        "discharge",
        "normal",
        pct_of_normal.alias("pct_of_normal"),
        "dry_rank",
        "mean_12",
    )


def consecutive_run_id() -> Column:
    """Return an id shared by a station's rows in the same run of consecutive months (gaps and islands)."""
    return F.col("month_no") - F.row_number().over(
        Window.partitionBy("station_id").orderBy("month_no")
    )


def low_flow_spells(
    years: DataFrame, low_percent: int = 20, min_values: int = 60
) -> DataFrame:
    """Find droughts: runs of consecutive months at or below the station's `low_percent` percentile."""
    threshold_rank = F.ceil(F.col("n_values") * low_percent / 100).cast("int")
    eligible_series = build_station_series(years).filter(
        F.col("n_values") >= min_values
    )
    low_months = (
        with_columns_no_pushdown(
            eligible_series,
            threshold=F.element_at(sort_non_null("series"), threshold_rank),
        )
        .select(
            "station_id",
            "threshold",
            "first_month",
            F.posexplode("series").alias("offset", "discharge"),
        )
        .filter("discharge <= threshold")
        .withColumn("month_no", F.col("first_month") + F.col("offset"))
        .withColumns(
            {
                "obs_date": month_number_to_date(F.col("month_no")),
                "run": consecutive_run_id(),
            }
        )
    )
    deficit = (F.col("threshold") - F.col("discharge")) * seconds_in_month("obs_date")
    spells = low_months.groupBy("station_id", "run").agg(
        F.min("obs_date").alias("spell_start"),
        F.max("obs_date").alias("spell_end"),
        F.count("*").cast("int").alias("n_months"),
        F.min("threshold").alias("threshold"),
        F.min("discharge").alias("min_discharge"),
        F.sum(deficit).alias("deficit_m3"),
    )
    return spells.drop("run")


def compute_yearly_means(years: DataFrame, min_years: int) -> DataFrame:
    """Return the sorted complete `obs_years` and their `means` for each station with at least `min_years` of them."""
    yearly_mean = F.expr(
        f"({' + '.join(f'discharges[{index}]' for index in range(12))}) / 12"
    )
    complete_years = years.select(
        "station_id", "obs_year", yearly_mean.alias("mean")
    ).filter("mean IS NOT NULL")
    by_station = (
        repartition_for_compute(complete_years, "station_id")
        .groupBy("station_id")
        .agg(F.sort_array(F.collect_list(F.struct("obs_year", "mean"))).alias("years"))
    )
    return by_station.filter(F.size("years") >= min_years).selectExpr(
        "station_id", "years.obs_year AS obs_years", "years.mean AS means"
    )


def difference_of_means(earlier: Column, later: Column) -> Column:
    """Return `later - earlier`, or 0 if the difference is within the floating-point tolerance."""
    return F.when(
        F.abs(later - earlier) >= _NOISE_TOLERANCE, later - earlier
    ).otherwise(0.0)


def discharge_trends(years: DataFrame, min_years: int = 10) -> DataFrame:
    """Compute the Mann-Kendall S statistic and Sen's slope (per year) of each station's yearly means.

    Both statistics compare all pairs of years, which is done on arrays within a single row per station.
    """

    def slopes_to_later_years(earlier: Column, i: Column) -> Column:
        def slope(later: Column, offset: Column) -> Column:
            years_apart = F.col("obs_years")[i + 1 + offset] - F.col("obs_years")[i]
            return difference_of_means(earlier, later) / years_apart

        return F.transform(array_drop_first(F.col("means"), i + 1), slope)

    stations = with_columns_no_pushdown(
        compute_yearly_means(years, min_years),
        slopes=F.flatten(F.transform("means", slopes_to_later_years)),
    )
    return stations.select(
        "station_id",
        F.size("means").alias("n_years"),
        F.array_min("obs_years").alias("first_year"),
        F.array_max("obs_years").alias("last_year"),
        array_sum(F.transform("slopes", F.signum)).cast("int").alias("kendall_s"),
        array_median("slopes").alias("sen_slope"),
    )
