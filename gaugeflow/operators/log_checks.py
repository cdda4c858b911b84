"""Audits of the full reading log, including superseded rows: revisions, data quality and station coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.config import DEFAULT_CONFIG, MID_MONTH_DAY, Calendar
from gaugeflow.execution import materialize
from gaugeflow.functions.numbers import finite_or_null, is_finite
from gaugeflow.operators.readings import READING_KEY
from gaugeflow.relational.ordering import with_adjacent_row
from gaugeflow.relational.skew import HotKeys, lookup_join


def reading_revisions(log: DataFrame) -> DataFrame:
    """Return readings whose discharge differs from the previous log entry for the same station and date.

    Exact duplicates sort next to each other and compare equal, so no deduplication is needed.
    """
    cleaned = log.withColumn("discharge", finite_or_null("discharge"))
    hot_keys = HotKeys.of(log, ["station_id"])
    with_previous = with_adjacent_row(
        cleaned,
        READING_KEY,
        ["reading_id"],
        hot_keys,
        ["reading_id", "discharge"],
        step=-1,
    )
    old = F.col("adjacent.discharge")
    new = F.col("discharge")
    return with_previous.filter(
        F.col("adjacent").isNotNull() & ~new.eqNullSafe(old)
    ).select(
        "reading_id",
        *READING_KEY,
        F.col("adjacent.reading_id").alias("previous_id"),
        old.alias("old_discharge"),
        new.alias("new_discharge"),
        F.when(old.isNull(), "filled")
        .when(new.isNull(), "blanked")
        .otherwise("revised")
        .alias("change_kind"),
        "fetched_at",
    )


def classify_readings(
    log: DataFrame, calendar: Calendar = DEFAULT_CONFIG.calendar
) -> DataFrame:
    """Label each log row with a `verdict`. Each output row represents `n_rows` identical input rows."""
    hot_keys = HotKeys.of(log, ["station_id"])
    non_skewed, skewed = hot_keys.split(
        log.select(
            *READING_KEY, finite_or_null("discharge").alias("discharge"), "reading_id"
        )
    )
    history_window = Window.partitionBy(*READING_KEY).orderBy("reading_id")
    rows = non_skewed.repartition("station_id").withColumns(
        {
            "n_rows": F.lit(1).cast("long"),
            "next_id": F.lead("reading_id").over(history_window),
        }
    )
    if skewed is not None:
        rows = rows.unionByName(_with_next_id_for_skewed_stations(skewed))
    verdict = (
        F.when(F.col("next_id") == F.col("reading_id"), "repeat")
        .when(F.col("next_id") > F.col("reading_id"), "superseded")
        .when(F.dayofmonth("obs_date") != MID_MONTH_DAY, "off_day")
        .when(
            ~F.year("obs_date").between(calendar.first_year, calendar.last_year),
            "off_calendar",
        )
        .when(F.col("discharge").isNull(), "missing")
        .when(F.col("discharge") < 0, "negative")
        .otherwise("good")
    )
    return rows.withColumn("verdict", verdict).drop("next_id")


def _with_next_id_for_skewed_stations(log: DataFrame) -> DataFrame:
    """Add `n_rows` and `next_id` using aggregations.

    This costs more than a window but avoids sending a key's entire history to one task.
    """
    duplicate_counts = materialize(log.groupBy(*log.columns).count())
    current_ids = duplicate_counts.groupBy(*READING_KEY).agg(
        F.max("reading_id").alias("current_id")
    )
    original_and_duplicates = (
        "stack(2, 1L, nullif(current_id, reading_id), count - 1, reading_id)"
    )
    rows = lookup_join(duplicate_counts, current_ids, READING_KEY)
    return rows.selectExpr(
        *log.columns, f"{original_and_duplicates} AS (n_rows, next_id)"
    ).filter("n_rows > 0")


def count_verdicts(classified: DataFrame) -> DataFrame:
    """Return the log row count and date range per station and verdict. Each log row is counted once."""
    return classified.groupBy("station_id", "verdict").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )


def approx_active_stations(log: DataFrame) -> DataFrame:
    """Count rows with a finite discharge and estimate their distinct stations per year, per decade and overall.

    HyperLogLog sketches are built once per year and merged for the longer periods. Their
    standard error is below one percent.
    """
    yearly_sketches = (
        log.filter(is_finite("discharge"))
        .groupBy(F.year("obs_date").alias("obs_year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("station_id"), 14).alias("sketch"),
        )
    )
    periods = (
        "stack(3, 'year', obs_year, 'decade', obs_year - pmod(obs_year, 10), 'all', 0)"
    )
    return (
        yearly_sketches.selectExpr(
            f"{periods} AS (period_kind, period_start)", "n_rows", "sketch"
        )
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_stations"),
        )
    )
