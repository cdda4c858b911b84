"""Reshape the output of `filter_calendar_years` into long, compact and dense monthly time series.

Series stay sparse until the last step. They are aligned to the calendar by padding arrays, never by
cross-joining stations with months.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.config import DEFAULT_CONFIG, Calendar
from gaugeflow.execution import with_columns_no_pushdown
from gaugeflow.functions.arrays import sort_non_null
from gaugeflow.functions.dates import month_number_to_date, seconds_since_epoch
from gaugeflow.operators.readings import filter_years_by_stations
from gaugeflow.relational.rows import set_fingerprint
from gaugeflow.relational.skew import HotKeys


def explode_monthly_values(years: DataFrame) -> DataFrame:
    """Return one row per non-null value, with `month_no`, `month_of_year` and `obs_date`. Other columns are kept."""
    index = F.col("_index")
    months = years.select("*", F.posexplode("discharges").alias("_index", "discharge"))
    month_no = 12 * F.col("obs_year") + index
    return (
        months.filter("discharge IS NOT NULL")
        .withColumns(
            {
                "month_no": month_no,
                "month_of_year": index + 1,
                "obs_date": month_number_to_date(month_no),
            }
        )
        .drop("discharges", "_index")
    )


def monthly_values_by_station(years: DataFrame) -> DataFrame:
    """Repartition by station before `explode_monthly_values`, so that per-station steps need no further shuffle."""
    return explode_monthly_values(years.repartition("station_id"))


def _padding_array(n_months: Column, fill_value: float | None = None) -> Column:
    return F.array_repeat(F.lit(fill_value).cast("double"), n_months)


def build_station_series(years: DataFrame) -> DataFrame:
    """Return one row per station: (station_id, first_month, series, n_values, content).

    `series` has one element per month from the station's first year with data to its last, with null
    for missing values. It starts in January, at month number `first_month`. `content` is a fingerprint
    that is equal for stations with the same values in the same months.
    """

    def pad_missing_years(year: Column, index: Column) -> Column:
        n_missing_years = year["obs_year"] - F.get("years", index - 1)["obs_year"] - 1
        return F.when(
            n_missing_years > 0,
            F.concat(_padding_array(12 * n_missing_years), year["discharges"]),
        ).otherwise(year["discharges"])

    hash_fields = ", ".join(
        f"coalesce(discharges[{index}], double('inf'))" for index in range(12)
    )
    aggregated = (
        years.repartition("station_id")
        .groupBy("station_id")
        .agg(
            (12 * F.min("obs_year")).alias("first_month"),
            F.sort_array(F.collect_list(F.struct("obs_year", "discharges"))).alias(
                "years"
            ),
            F.sum(F.size(F.array_compact("discharges"))).cast("int").alias("n_values"),
            # Hashing skips nulls, so use infinity (never a valid value) as a sentinel to preserve gap positions.
            set_fingerprint("obs_year", F.expr(f"struct({hash_fields})")).alias(
                "content"
            ),
        )
    )
    series = F.flatten(F.transform("years", pad_missing_years))
    return aggregated.select(
        "station_id", "first_month", series.alias("series"), "n_values", "content"
    )


def explode_series_months(stations: DataFrame) -> DataFrame:
    """Explode `build_station_series` output into one row per month, with `month_no` and a nullable `discharge`."""
    months = stations.select("*", F.posexplode("series").alias("_index", "discharge"))
    return months.withColumn("month_no", F.col("first_month") + F.col("_index")).drop(
        "_index"
    )


def value_at_offset(n_months: int) -> Column:
    """Return the `series` element `n_months` after the row's `month_no` (before if negative), or null if out of range."""
    return F.get("series", F.col("month_no") - F.col("first_month") + n_months)


def explode_seasonal_values(stations: DataFrame, **season_columns: Column) -> DataFrame:
    """Explode `build_station_series` output into one row per value, with `month_no`, `obs_date`, `discharge` and `season`.

    `season` holds the station's values for that month of the year, sorted ascending. `season_columns` are computed
    once per season. A window function would sort all values in a task; this holds only one station at a time.
    """
    indices = F.sequence("_month", F.size("series") - 1, F.lit(12))
    months = stations.withColumn("_month", F.explode(F.lit(list(range(12)))))
    seasons = with_columns_no_pushdown(
        months, _by_year=F.transform(indices, lambda index: F.get("series", index))
    )
    seasons = with_columns_no_pushdown(
        seasons, season=sort_non_null("_by_year")
    ).filter(F.size("season") > 0)
    values = with_columns_no_pushdown(seasons, **season_columns).select(
        "*", F.posexplode("_by_year").alias("_year", "discharge")
    )
    month_no = F.col("first_month") + 12 * F.col("_year") + F.col("_month")
    with_dates = values.filter("discharge IS NOT NULL").withColumns(
        {"month_no": month_no, "obs_date": month_number_to_date(month_no)}
    )
    return with_dates.drop("_month", "_by_year", "_year")


def seasonal_median(min_values: int) -> Column:
    """Return the lower median of `season`, or null unless it is positive and based on at least `min_values` values."""
    median = F.get("season", F.shiftright(F.size("season") - 1, 1))
    return F.when((F.size("season") >= min_values) & (median > 0), median)


def record_length_sort_key() -> Column:
    """Return a sort key that orders by `n_values` descending, then by `station_id` ascending."""
    return F.struct((-F.col("n_values")).alias("shortness"), "station_id")


def explode_shared_months(pairs: DataFrame) -> DataFrame:
    """Explode pairs of `build_station_series` structs `a` and `b` into `value_a` and `value_b` for each shared month.

    Every pair yields at least one row, in which both values may be null. A pair's rows are contiguous,
    so aggregating them shuffles very little data.
    """
    months = pairs.select(
        "*", F.posexplode_outer("a.series").alias("offset", "value_a")
    )
    value_a = F.col("value_a")
    value_b = F.get(
        "b.series", F.col("offset") + F.col("a.first_month") - F.col("b.first_month")
    )
    both_present = value_a.isNotNull() & value_b.isNotNull()
    filtered_months = months.filter(both_present | F.expr("coalesce(offset, 0) = 0"))
    return filtered_months.withColumns(
        {
            "value_a": F.when(both_present, value_a),
            "value_b": F.when(both_present, value_b),
        }
    )


def hydrograph(
    calendar: Calendar = DEFAULT_CONFIG.calendar, fill_value: float | None = None
) -> Column:
    """Build a dense array with one element per calendar month from the nullable `build_station_series` columns."""
    series = F.col("series")
    if fill_value is not None:
        series = F.transform(
            series, lambda discharge: F.coalesce(discharge, F.lit(fill_value))
        )
    n_leading = F.col("first_month") - calendar.first_month
    n_trailing = calendar.n_months - n_leading - F.size("series")
    return F.coalesce(
        F.concat(
            _padding_array(n_leading, fill_value),
            series,
            _padding_array(n_trailing, fill_value),
        ),
        _padding_array(F.lit(calendar.n_months), fill_value),
    )


def join_series(
    entries: DataFrame, years: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Left join the `build_station_series` columns to materialized entries; they are null for stations without values.

    Series are built only for stations in `entries`. If the row count bound `at_most` is small, those stations are
    filtered before any shuffle.
    """
    filtered_years = filter_years_by_stations(years, entries, at_most)
    # Spark estimates an array at only a few bytes, so without the hint it would broadcast far too many series.
    return HotKeys.of(entries, ["station_id"], at_most).join(
        entries, build_station_series(filtered_years).hint("merge"), "left"
    )


def hydrograph_matrix(
    entries: DataFrame,
    years: DataFrame,
    calendar: Calendar = DEFAULT_CONFIG.calendar,
    fill_value: float | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Add the station's dense `hydrograph` to each entry, using `fill_value` for missing months."""
    return join_series(entries, years, at_most).select(
        *entries.columns, hydrograph(calendar, fill_value).alias("hydrograph")
    )


def reindex_monthly(
    stations: DataFrame, years: DataFrame, calendar: Calendar = DEFAULT_CONFIG.calendar
) -> DataFrame:
    """Return one row per station and calendar month, leaving gaps null. `stations` must be materialized and distinct."""
    with_series = join_series(stations, years, stations.count())
    months = with_series.select(
        "station_id",
        F.posexplode(hydrograph(calendar)).alias("time_index", "discharge"),
    )
    obs_date = month_number_to_date(F.col("time_index") + calendar.first_month)
    return months.select(
        "station_id", "time_index", obs_date.alias("obs_date"), "discharge"
    )


def build_month_spine(
    spark: SparkSession, calendar: Calendar = DEFAULT_CONFIG.calendar
) -> DataFrame:
    """Build the date spine: (time_index, obs_date, time_seconds) for every month of the calendar."""
    time_index = F.col("id").cast("int")
    obs_date = month_number_to_date(time_index + calendar.first_month)
    return spark.range(0, calendar.n_months, numPartitions=1).select(
        time_index.alias("time_index"),
        obs_date.alias("obs_date"),
        seconds_since_epoch(obs_date, calendar.epoch).alias("time_seconds"),
    )


def time_axis_coverage(
    years: DataFrame, calendar: Calendar = DEFAULT_CONFIG.calendar
) -> DataFrame:
    """For each calendar month, count the stations that report a value and those whose record spans the month."""
    reported_months = F.transform(
        "series",
        lambda discharge, index: F.when(
            discharge.isNotNull(), F.col("first_month") + index
        ),
    )
    record_spans = with_columns_no_pushdown(
        build_station_series(years),
        opened=F.array_min(reported_months),
        closed=F.array_max(reported_months),
    )
    counts = (
        explode_series_months(record_spans)
        .filter("month_no BETWEEN opened AND closed")
        .groupBy((F.col("month_no") - calendar.first_month).alias("time_index"))
        .agg(F.count("discharge").alias("n_reporting"), F.count("*").alias("n_open"))
    )
    return (
        build_month_spine(years.sparkSession, calendar)
        .join(counts, "time_index", "left")
        .fillna(0)
    )
