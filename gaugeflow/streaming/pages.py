"""Streaming jobs over a landing folder of portal pages.

Upserts keep the row with the highest page_id or the largest count, so replaying a batch after a
restart is idempotent and the result does not depend on the order in which pages arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BooleanType, StructType

from gaugeflow.execution import materialize, run_concurrently
from gaugeflow.jobs.crawl import page_quarantine_table
from gaugeflow.operators import pages
from gaugeflow.operators.readings import READING_KEY, last_readings
from gaugeflow.schemas import (
    DISCHARGE_SCHEMA,
    DOUBLE,
    GAUGE_STATIONS_SCHEMA,
    LONG,
    PORTAL_PAGES_SCHEMA,
    TEXT,
    TIMESTAMP,
    record,
)
from gaugeflow.sources.keyed_table import KeyedTable
from gaugeflow.streaming.runner import (
    TriggerConfig,
    for_each_batch,
    read_landing_stream,
)

_LISTED_STATION_SCHEMA = record(station_id=TEXT, name=TEXT, dispo=TEXT)
_LISTINGS_SCHEMA = record(
    page_key=TEXT, page_id=LONG, listing=ArrayType(_LISTED_STATION_SCHEMA)
)
_SHEETS_SCHEMA = record(
    station_id=TEXT,
    page_id=LONG,
    x=DOUBLE,
    y=DOUBLE,
    river=TEXT,
    altitude=DOUBLE,
    area=DOUBLE,
)
_ENTRIES_SCHEMA = StructType([*GAUGE_STATIONS_SCHEMA, *record(withdrawn=BooleanType())])
_SERIES_SCHEMA = StructType([*DISCHARGE_SCHEMA, *record(page_id=LONG)])
_HEALTH_SCHEMA = record(
    window_start=TIMESTAMP, kind=TEXT, n_fetches=LONG, n_unreadable=LONG, n_keys=LONG
)
_ENTRY_MERGE_KEY = ["station_id", "basin_code"]


def _entries_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/catalog", _ENTRIES_SCHEMA, _ENTRY_MERGE_KEY, bucketed=True
    )


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the catalog maintained by `stream_catalog`, excluding withdrawn entries."""
    return (
        _entries_table(spark, folder).read().filter("NOT withdrawn").drop("withdrawn")
    )


def apply_catalog_pages(batch: DataFrame, folder: str) -> None:
    """Upsert a batch's listings and sheets, then update only the affected catalog entries."""
    spark = batch.sparkSession
    listings = KeyedTable(
        spark,
        f"{folder}/listings",
        _LISTINGS_SCHEMA,
        ["page_key"],
        order="page_id",
        bucketed=True,
    )
    sheets = KeyedTable(
        spark,
        f"{folder}/sheets",
        _SHEETS_SCHEMA,
        ["station_id"],
        order="page_id",
        bucketed=True,
    )
    parsed = materialize(pages.parse_pages(batch, "listing", "sheet"))
    run_concurrently(
        spark,
        lambda: listings.merge(pages.get_latest_pages(parsed, "listing")),
        lambda: sheets.merge(pages.extract_station_sheets(parsed)),
        lambda: page_quarantine_table(spark, folder).merge(
            pages.get_unreadable_pages(parsed)
        ),
    )
    basin_keys, station_keys = (
        pages.filter_readable_pages(parsed, kind).select("page_key")
        for kind in ("listing", "sheet")
    )
    entries = _entries_table(spark, folder)
    updated_basins = basin_keys.toDF("basin_code").distinct()
    listing_updates = pages.get_listed_stations(listings.read_only(basin_keys))
    sheet_updates = (
        entries.read_only(station_keys)
        .filter("NOT withdrawn")
        .join(updated_basins, "basin_code", "left_anti")
    )
    affected = materialize(
        listing_updates.union(sheet_updates.select(*listing_updates.columns))
    )
    changes = pages.join_station_sheet(
        affected, sheets.read_only(affected.select("station_id"))
    )
    changes = changes.withColumn("withdrawn", F.lit(False))
    if not basin_keys.isEmpty():
        existing_keys = (
            read_catalog(spark, folder)
            .join(updated_basins, "basin_code", "left_semi")
            .select(*_ENTRY_MERGE_KEY)
        )
        changes = changes.join(existing_keys, _ENTRY_MERGE_KEY, "full").fillna(
            {"withdrawn": True}
        )
    entries.merge(changes)


def stream_catalog(
    spark: SparkSession,
    landing: str,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Incrementally update the station catalog from listing and sheet pages, which may arrive in any order."""
    page_stream = read_landing_stream(spark, landing, PORTAL_PAGES_SCHEMA, pace).filter(
        "kind IN ('listing', 'sheet')"
    )
    return for_each_batch(page_stream, apply_catalog_pages, folder, pace)


def series_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the readings table maintained by `stream_discharge_pages`.

    Each reading comes from the latest page that contains its month.
    """
    return KeyedTable(
        spark,
        f"{folder}/series",
        _SERIES_SCHEMA,
        READING_KEY,
        order="page_id",
        bucketed=True,
        pick_last=last_readings,
    )


def apply_grid_pages(batch: DataFrame, folder: str) -> None:
    """Upsert the monthly readings from a batch's readable grid pages and quarantine the unreadable pages."""
    spark = batch.sparkSession
    parsed = materialize(pages.parse_pages(batch, "grid"))
    monthly_readings = pages.unpivot_months(pages.filter_readable_pages(parsed, "grid"))
    run_concurrently(
        spark,
        lambda: series_table(spark, folder).merge(
            last_readings(monthly_readings, "page_id"), balanced=True
        ),
        lambda: page_quarantine_table(spark, folder).merge(
            pages.get_unreadable_pages(parsed)
        ),
    )


def stream_discharge_pages(
    spark: SparkSession,
    landing: str,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Parse incoming grid pages into monthly readings. Months that appear only on older pages are retained."""
    page_stream = read_landing_stream(spark, landing, PORTAL_PAGES_SCHEMA, pace).filter(
        "kind = 'grid'"
    )
    return for_each_batch(page_stream, apply_grid_pages, folder, pace)


def health_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of hourly counts maintained by `stream_fetch_health`."""
    return KeyedTable(
        spark,
        f"{folder}/health",
        _HEALTH_SCHEMA,
        ["window_start", "kind"],
        order="n_fetches",
    )


def aggregate_fetch_health(parsed: DataFrame) -> DataFrame:
    """Count distinct fetches, unreadable fetches and page keys per UTC hour and page kind.

    Structured Streaming does not support distinct aggregations. Each page is therefore unpivoted into two rows,
    one for its fetch and one for its key, which a single stateful `dropDuplicates` deduplicates before counting.
    """
    unpivoted = parsed.selectExpr(
        "timestamp_seconds(3600 * floor(unix_seconds(fetched_at) / 3600)) AS window_start",
        "kind",
        "stack(2, page_id, reason, NULL, NULL, NULL, page_key) AS (page_id, reason, page_key)",
    )
    return (
        unpivoted.dropDuplicates(["window_start", "kind", "page_id", "page_key"])
        .groupBy("window_start", "kind")
        .agg(
            F.count("page_id").alias("n_fetches"),
            F.count("reason").alias("n_unreadable"),
            F.count("page_key").alias("n_keys"),
        )
    )


def _upsert_health(changed_hours: DataFrame, folder: str) -> None:
    health_table(changed_hours.sparkSession, folder).merge(changed_hours)


def stream_fetch_health(
    spark: SparkSession,
    landing: str,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Monitor the crawl by maintaining counts of fetches and unreadable pages per hour and page kind."""
    counts = aggregate_fetch_health(
        pages.parse_pages(
            read_landing_stream(spark, landing, PORTAL_PAGES_SCHEMA, pace)
        )
    )
    return for_each_batch(counts, _upsert_health, folder, pace)
