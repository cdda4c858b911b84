"""Operators on the log of downloaded readings, where the highest reading_id per station and date is current.

Most operators start from *year rows*: one row per station, year and day of the month, with the twelve
current discharges in an array. Each task partially aggregates its partition of the log into year rows
before the shuffle. A download's months are stored together, so this shuffles a twelfth of the rows. It also
limits skew: a repeatedly downloaded station is reduced map-side and distributed across its years.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gaugeflow.config import DEFAULT_CONFIG, MID_MONTH_DAY, Calendar
from gaugeflow.functions.dates import format_day
from gaugeflow.functions.numbers import finite_or_null
from gaugeflow.relational.skew import fits_broadcast

READING_KEY = ["station_id", "obs_date"]


def group_by_year(rows: DataFrame) -> GroupedData:
    """Group by the year row key, adding `obs_month` for aggregates to use. Null dates map to month 1 of a null year."""
    date_parts = {
        "obs_year": F.year("obs_date"),
        "obs_month": F.coalesce(F.month("obs_date"), F.lit(1)),
        "obs_day": F.dayofmonth("obs_date"),
    }
    return rows.withColumns(date_parts).groupBy("station_id", "obs_year", "obs_day")


def aggregate_per_month(aggregate_sql: str) -> Column:
    """Apply a SQL aggregate to each of the twelve months of a year row and return the results as an array."""
    return F.expr(
        f"array({', '.join(f'{aggregate_sql} FILTER (WHERE obs_month = {month})' for month in range(1, 13))})"
    )


def last_readings(rows: DataFrame, order: str) -> DataFrame:
    """Keep the latest row per station and date, like `keep_latest_by_key`, but aggregate and shuffle as year rows."""
    value_cols = [name for name in rows.columns if name not in (*READING_KEY, order)]
    years = group_by_year(rows).agg(
        F.expr("bit_or(shiftleft(1, obs_month - 1))").alias("logged"),
        aggregate_per_month(f"max({order})").alias(order),
        *(
            aggregate_per_month(f"max_by({name}, {order})").alias(name)
            for name in value_cols
        ),
    )
    month_values = {name: F.get(name, "_index") for name in (order, *value_cols)}
    return _explode_logged_dates(years).withColumns(month_values).select(*rows.columns)


def get_current_readings(log: DataFrame) -> DataFrame:
    """Return the current row for each station and date, with missing discharges normalized to null."""
    return last_readings(
        log.withColumn("discharge", finite_or_null("discharge")), "reading_id"
    )


def get_current_years(
    log: DataFrame, *extra_aggs: Column, order: str = "reading_id"
) -> DataFrame:
    """Return the current readings as year rows: (station_id, obs_year, obs_day, discharges, logged).

    A month that is missing or was never logged is null in `discharges`; bit `month - 1` of `logged`
    distinguishes the two cases. `extra_aggs` are additional aggregates over the log rows of each year.
    """
    with_date_parts = log.withColumns(
        {
            "discharge": finite_or_null("discharge"),
            "obs_year": F.year("obs_date"),
            "obs_month": F.month("obs_date"),
            "obs_day": F.dayofmonth("obs_date"),
        }
    )
    monthly_aggs_sql = ", ".join(
        f"max_by(discharge, {order}) FILTER (WHERE obs_month = {month})"
        for month in range(1, 13)
    )
    return with_date_parts.groupBy("station_id", "obs_year", "obs_day").agg(
        F.expr(f"array({monthly_aggs_sql})").alias("discharges"),
        F.expr("bit_or(shiftleft(1, obs_month - 1))").alias("logged"),
        *extra_aggs,
    )


def _is_on_calendar(calendar: Calendar) -> Column:
    in_range = F.col("obs_year").between(calendar.first_year, calendar.last_year)
    return in_range & (F.col("obs_day") == MID_MONTH_DAY)


def filter_calendar_years(
    years: DataFrame, calendar: Calendar = DEFAULT_CONFIG.calendar
) -> DataFrame:
    """Keep year rows that are on the calendar and have a non-null value: (station_id, obs_year, discharges).

    A station has at most one row per year of the calendar, regardless of how often it was downloaded. This
    bound makes per-station windows and arrays over these rows safe.
    """
    # Unlike a filter, a generator lets Spark push a later station filter down to the log scan.
    non_empty_discharges = "explode(if(array_max(discharges) IS NULL, NULL, array(discharges))) AS discharges"
    return years.filter(_is_on_calendar(calendar)).selectExpr(
        "station_id", "obs_year", non_empty_discharges
    )


def filter_years_by_stations(
    years: DataFrame, stations: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Keep the year rows of the given stations, which may contain duplicates.

    If the row count bound `at_most` is small enough, a broadcast semi join filters at the scan. Otherwise an
    inner join is used, because Spark may push a semi join below the aggregation and run it as a shuffle join,
    which sends all of a station's log rows to one task.
    """
    station_ids = stations.select("station_id")
    if at_most is not None and fits_broadcast(station_ids, at_most):
        return years.join(F.broadcast(station_ids), "station_id", "left_semi")
    return years.join(station_ids.distinct().hint("merge"), "station_id")


def _date_at(month_index: Column) -> Column:
    return F.make_date("obs_year", month_index + 1, "obs_day")


def _explode_logged_dates(years: DataFrame) -> DataFrame:
    """Explode year rows into one row per logged `obs_date`, with its array position as `_index`."""
    months = years.withColumn("_index", F.explode(F.lit(list(range(12))))).filter(
        "getbit(logged, _index) = 1"
    )
    return months.withColumn("obs_date", _date_at(F.col("_index")))


def _logged_readings_array() -> Column:
    def to_reading(discharge: Column, month_index: Column) -> Column:
        fields = F.struct(
            _date_at(month_index).alias("obs_date"), discharge.alias("discharge")
        )
        return F.when(F.getbit("logged", month_index) == 1, fields)

    return F.array_compact(F.transform("discharges", to_reading))


def explode_logged_readings(years: DataFrame) -> DataFrame:
    """Explode year rows into one row per logged date, including missing values: (station_id, obs_date, discharge)."""
    return _explode_logged_dates(years).select(
        *READING_KEY, F.get("discharges", "_index").alias("discharge")
    )


def to_reading_blocks(years: DataFrame) -> DataFrame:
    """Collect year rows into `readings`, a sorted array of (obs_date, discharge) per station and year."""
    readings = F.sort_array(F.flatten(F.collect_list(_logged_readings_array())))
    return years.groupBy("station_id", "obs_year").agg(readings.alias("readings"))


def with_year_summary(years: DataFrame) -> DataFrame:
    """Add `n_valid`, `first_valid`, `last_valid` and `last_discharge` to year rows."""
    valid_indexes = [
        f"if(discharges[{index}] IS NULL, NULL, {index})" for index in range(12)
    ]
    first_index = F.expr(f"least({', '.join(valid_indexes)})")
    last_index = F.expr(f"greatest({', '.join(valid_indexes)})")
    return years.withColumns(
        {
            "n_valid": F.expr(
                " + ".join(
                    f"int(discharges[{index}] IS NOT NULL)" for index in range(12)
                )
            ),
            "first_valid": _date_at(first_index),
            "last_valid": _date_at(last_index),
            "last_discharge": F.get("discharges", last_index),
        }
    )


def station_record_summary(
    years: DataFrame, calendar: Calendar = DEFAULT_CONFIG.calendar
) -> DataFrame:
    """Return per-station counts of logged dates, valid values and on-calendar values, and the first and last valid dates."""
    summary = (
        with_year_summary(years)
        .groupBy("station_id")
        .agg(
            F.sum(F.bit_count("logged")).alias("n_dates"),
            F.sum("n_valid").alias("n_valid"),
            F.sum(
                F.when(_is_on_calendar(calendar), F.col("n_valid")).otherwise(0)
            ).alias("n_on_calendar"),
            F.min("first_valid").alias("first_valid"),
            F.max("last_valid").alias("last_valid"),
        )
    )
    return summary.withColumn("last_update", format_day("last_valid", "-"))


def compare_readings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each incoming reading with its `change` from the stored one: inserted, same, blanked or revised."""
    before = stored.select(*READING_KEY, F.struct("discharge").alias("before"))
    change = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("discharge").eqNullSafe(F.col("before.discharge")), "same")
        .when(F.col("discharge").isNull(), "blanked")
        .otherwise("revised")
    )
    joined = incoming.join(before.hint("merge"), READING_KEY, "left")
    return joined.select(*READING_KEY, "discharge", change.alias("change"))


def count_changes(merged: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the number of dates per change type and the total discharge for each station in a merged table."""
    change_types = ("inserted", "same", "blanked", "revised")
    rows = merged.select("station_id", "discharge").unionByName(
        changes.select("station_id", "change"), allowMissingColumns=True
    )
    n_inserted, *other_counts = (
        F.count_if(F.col("change") == change_type).cast("int").alias(f"n_{change_type}")
        for change_type in change_types
    )
    n_untouched = (
        (F.count_if(F.col("change").isNull()) - F.count("change"))
        .cast("int")
        .alias("n_untouched")
    )
    return rows.groupBy("station_id").agg(
        n_inserted,
        n_untouched,
        *other_counts,
        F.sum("discharge").alias("discharge_sum"),
    )
