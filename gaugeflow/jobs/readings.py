"""Jobs that validate the reading log and maintain the tables of current readings."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.config import DEFAULT_CONFIG, Calendar
from gaugeflow.execution import (
    materialize,
    write_with_metrics,
    new_scratch_path,
    run_concurrently,
)
from gaugeflow.functions.dates import SECONDS_PER_DAY
from gaugeflow.jobs.crawl import quarantine_pages
from gaugeflow.operators import log_checks, pages, readings
from gaugeflow.operators.readings import READING_KEY, last_readings
from gaugeflow.schemas import (
    DISCHARGE_SCHEMA,
    GAUGE_READINGS_SCHEMA,
    LONG,
    TIMESTAMP,
    record,
)
from gaugeflow.sources import filesystem
from gaugeflow.sources.keyed_table import KeyedTable
from gaugeflow.sources.releases import Release, publish, publishing
from gaugeflow.sources.tables import read_pages, read_table, require_path

_CURRENT_READINGS_SCHEMA = StructType(
    [*DISCHARGE_SCHEMA, *record(reading_id=LONG, fetched_at=TIMESTAMP)]
)

# Above this many pending periods, partitioning the log once is cheaper than scanning it for each period.
_MAX_SCANS = 3


def validate_readings(
    spark: SparkSession,
    readings_path: str,
    folder: str,
    calendar: Calendar = DEFAULT_CONFIG.calendar,
) -> Release:
    """Validate and classify every row of the reading log.

    Publishes `clean` (valid readings), `quarantine` (not dated the 15th, outside the calendar or negative),
    `unused` (duplicate, superseded or missing) and `report` (counts per verdict).
    """
    classified = log_checks.classify_readings(
        read_table(spark, readings_path, GAUGE_READINGS_SCHEMA), calendar
    )
    verdict = F.col("verdict")
    with publishing(spark, folder) as release:
        written = release.write_split(
            classified,
            clean=verdict == "good",
            quarantine=verdict.isin("off_day", "off_calendar", "negative"),
            unused=F.lit(True),
        )
        release.write("report", log_checks.count_verdicts(written))
    return release


def current_readings_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table of `upsert_readings`. It keeps the highest reading_id per key, in any batch order."""
    return KeyedTable(
        spark,
        folder,
        _CURRENT_READINGS_SCHEMA,
        READING_KEY,
        order="reading_id",
        bucketed=True,
        pick_last=last_readings,
    )


def list_download_batches(reading_log: DataFrame) -> dict[str, int]:
    """Map a content-derived batch ID to each `period` in the log, oldest first.

    Late-arriving rows change a period's batch ID, so it is not skipped as already applied.
    """
    period_stats = reading_log.groupBy("period").agg(
        F.count("*"), F.bit_xor(F.hash("reading_id"))
    )
    return {
        f"{period}:{n_rows}:{digest}": period
        for period, n_rows, digest in sorted(period_stats.collect())
    }


def upsert_readings(
    spark: SparkSession, readings_path: str, folder: str, batch_days: int = 21
) -> int:
    """Upsert the log into the current readings table, one batch per fetch-time period.

    Each batch is committed separately, and a restart resumes with the pending batches. A fully merged log
    is skipped if its files have not changed since. Returns the number of batches merged.
    """
    require_path(spark, readings_path)
    log_signature = repr(filesystem.signature(spark, readings_path))
    marker = f"{folder}/merged/{hashlib.sha256(log_signature.encode()).hexdigest()[:16]}.done"
    if filesystem.exists(spark, marker):
        return 0
    table = current_readings_table(spark, folder)
    period = F.floor(F.unix_seconds("fetched_at") / (batch_days * SECONDS_PER_DAY))
    reading_log = read_table(spark, readings_path, GAUGE_READINGS_SCHEMA).withColumn(
        "period", period
    )
    applied = table.applied_batches()
    pending = {
        batch_id: period
        for batch_id, period in list_download_batches(reading_log).items()
        if batch_id not in applied
    }
    with filesystem.new_subfolder(
        spark, new_scratch_path(spark, "steps/periods")
    ) as staging_path:
        if len(pending) > _MAX_SCANS:
            reading_log.filter(F.col("period").isin(*pending.values())).write.parquet(
                staging_path, partitionBy="period"
            )
            reading_log = read_table(spark, staging_path, reading_log.schema)
        for batch_id, period in pending.items():
            table.merge(
                readings.get_current_readings(
                    reading_log.filter(F.col("period") == period)
                ),
                batch=batch_id,
                balanced=True,
            )
    filesystem.create_small_file(spark, marker, log_signature)
    return len(pending)


def merged_series_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table of `merge_crawled_series`, which uses last-write-wins semantics."""
    return KeyedTable(
        spark,
        f"{folder}/series",
        DISCHARGE_SCHEMA,
        READING_KEY,
        bucketed=True,
        pick_last=last_readings,
    )


def merge_crawled_series(
    spark: SparkSession, pages_path: str, folder: str, readings_path: str | None = None
) -> Release:
    """Upsert each station's latest parseable grid page into the series table.

    A new table is seeded with the current readings from `readings_path`, if given. Only changed months are
    written, so merging the same pages again leaves the table unchanged. Publishes a per-station `report`.
    """
    table = merged_series_table(spark, folder)

    def seed_table() -> None:
        if readings_path is not None and not table.exists():
            years = readings.get_current_years(
                read_table(spark, readings_path, GAUGE_READINGS_SCHEMA)
            )
            table.merge(readings.explode_logged_readings(years), balanced=True)

    def read_grids() -> DataFrame:
        parsed = materialize(pages.parse_pages(read_pages(spark, pages_path), "grid"))
        quarantine_pages(parsed, folder)
        return materialize(pages.get_latest_pages(parsed, "grid"))

    _, grids = run_concurrently(spark, seed_table, read_grids)
    existing_readings = table.read_only(grids.select("page_key"))
    diff = readings.compare_readings(existing_readings, pages.unpivot_months(grids))
    diff, n_changes = write_with_metrics(
        materialize, diff, "count_if(change != 'same')"
    )
    if n_changes:
        table.merge(diff.filter("change != 'same'"))
    return publish(
        spark, f"{folder}/changes", report=readings.count_changes(table.read(), diff)
    )
