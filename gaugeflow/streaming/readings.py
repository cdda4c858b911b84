"""Streaming jobs over incoming readings and series files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeflow.execution import materialize, with_settings
from gaugeflow.functions.paths import SERIES_FILES
from gaugeflow.operators.readings import get_current_years, with_year_summary
from gaugeflow.schemas import (
    DATE,
    DISCHARGE_SCHEMA,
    DOUBLE,
    GAUGE_READINGS_SCHEMA,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    record,
)
from gaugeflow.sources import archive
from gaugeflow.sources.inventory import Inventory
from gaugeflow.sources.keyed_table import KeyedTable
from gaugeflow.sources.text_files import read_text_files
from gaugeflow.streaming.runner import (
    TriggerConfig,
    for_each_batch,
    read_landing_stream,
    start,
    use_rocksdb_state_store,
    run_periodically,
)

_STATUS_SCHEMA = record(
    station_id=TEXT,
    n_valid=LONG,
    last_valid=DATE,
    last_discharge=DOUBLE,
    last_fetched_at=TIMESTAMP,
)
_YEAR_STATUS_SCHEMA = StructType([*_STATUS_SCHEMA, *record(obs_year=INT, obs_day=INT)])
_LINES_SCHEMA = StructType(
    [
        *DISCHARGE_SCHEMA,
        *record(file_path=TEXT, line_no=INT, reason=TEXT, line=TEXT, outcome=TEXT),
    ]
)


def status_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the per-station status table maintained by `stream_station_status`."""
    return KeyedTable(spark, f"{folder}/status", _STATUS_SCHEMA, ["station_id"])


def _update_status(changed_years: DataFrame, folder: str) -> None:
    spark = changed_years.sparkSession
    years_table = KeyedTable(
        spark,
        f"{folder}/years",
        _YEAR_STATUS_SCHEMA,
        ["station_id", "obs_year", "obs_day"],
        bucketed=True,
    )
    updates = materialize(with_year_summary(changed_years).to(_YEAR_STATUS_SCHEMA))
    # Spark disables adaptive query execution for stateful streams, but these steps no longer use the state store.
    with with_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
        years_table.merge(updates)
        status = (
            years_table.read_only(updates.select("station_id"))
            .groupBy("station_id")
            .agg(
                F.sum("n_valid").alias("n_valid"),
                F.max("last_valid").alias("last_valid"),
                F.max_by("last_discharge", "last_valid").alias("last_discharge"),
                F.max("last_fetched_at").alias("last_fetched_at"),
            )
        )
        status_table(spark, folder).merge(status)


def stream_station_status(
    spark: SparkSession,
    landing: str,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Track each station's valid reading count and last reported month as new downloads revise earlier ones.

    A later download can null out any earlier month, so the streaming state holds the current readings, grouped
    by year. Each batch emits only the changed years, and status is recomputed only for the affected stations.
    """
    reading_stream = read_landing_stream(spark, landing, GAUGE_READINGS_SCHEMA, pace)
    years = get_current_years(
        reading_stream, F.max("fetched_at").alias("last_fetched_at")
    )
    with use_rocksdb_state_store(spark):
        return for_each_batch(years, _update_status, folder, pace)


def stream_series_files(
    spark: SparkSession,
    archive_folder: str,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Ingest each series file in an archive folder exactly once, as it arrives.

    The stream reads the part files of the archive's inventory, so each trigger only processes new files. Files added
    by external writers must appear atomically; they are recorded as untracked files (`strays`) when the directory
    has changed without an inventory update.
    Accepted and rejected lines are two partitions of one file sink, so a single commit covers both.
    """
    inventory = Inventory(spark, archive_folder, SERIES_FILES.directory)
    untracked_dir = f"{folder}/strays"
    record_untracked_files = partial(
        inventory.note_strays, untracked_dir, pace.batch_bytes
    )
    record_untracked_files()
    files = read_text_files(
        inventory.arrivals(untracked_dir, pace.batch_bytes), archive_folder
    )
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    writer = (
        archive.parse_series_lines(files).withColumn("outcome", outcome).writeStream
    )
    query = start(
        writer.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{folder}/lines"),
        folder,
        pace,
    )
    if pace.every is not None:
        run_periodically(spark, query, pace.every, record_untracked_files)
    return query


def _read_lines(spark: SparkSession, folder: str, outcome: str) -> DataFrame:
    return (
        spark.read.schema(_LINES_SCHEMA)
        .parquet(f"{folder}/lines")
        .filter(F.col("outcome") == outcome)
    )


def read_ingested_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings ingested by `stream_series_files`, each with its source file."""
    return _read_lines(spark, folder, "accepted").selectExpr(
        *DISCHARGE_SCHEMA.names, "file_path AS source_file"
    )


def read_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines rejected by `stream_series_files`, with file, line number and reason."""
    return archive.rejected_lines(_read_lines(spark, folder, "rejected"))
