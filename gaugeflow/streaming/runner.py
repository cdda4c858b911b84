"""Helpers for starting streaming queries and backfilling them with historical data."""

import logging
import time
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import pairwise
from threading import Thread

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gaugeflow.execution import with_settings
from gaugeflow.sources import filesystem

_log = logging.getLogger(__name__)

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The row count is only a metric, and tracking it costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Landing files are always read in full, so their Parquet statistics would never be used.
_NO_PARQUET_STATS_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a stream.

    `every` is the processing-time interval, such as `1 minute`. By default the stream processes the available data
    and stops. `batch_bytes` caps each micro-batch, so a backlog is processed in separately committed steps.
    """

    every: str | None = None
    batch_bytes: int = 64 << 30

    @property
    def source_options(self) -> dict[str, str]:
        # Pick up files even if they arrive with a very old modification time.
        return {"maxBytesPerTrigger": str(self.batch_bytes), "maxFileAge": "36500d"}


def read_landing_stream(
    spark: SparkSession, landing: str, schema: StructType, trigger_config: TriggerConfig
) -> DataFrame:
    """Read the Parquet files in a landing folder as a stream."""
    filesystem.make_folder(spark, landing)
    return (
        spark.readStream.schema(schema)
        .options(**trigger_config.source_options)
        .parquet(landing)
    )


def start(
    writer: DataStreamWriter, folder: str, trigger_config: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in the output folder."""
    trigger = (
        {"availableNow": True}
        if trigger_config.every is None
        else {"processingTime": trigger_config.every}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use the RocksDB state store for new streams started in the block, unless the session configures another.

    Spark's default store keeps all state on the heap, copies it for every batch and fully reloads it after a restart.
    """
    return with_settings(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_CONF.items()
        },
    )


def for_each_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    folder: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Call `process_batch(batch, folder)` on new or updated rows. The last batch may be replayed after a restart."""
    writer = rows.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: process_batch(batch, folder)
    )
    return start(writer, folder, trigger_config)


def run_periodically(
    spark: SparkSession,
    query: StreamingQuery,
    interval: str,
    action: Callable[[], None],
) -> None:
    """Run `action` in a background thread until the query ends. Spark errors are logged and retried next interval."""
    seconds = spark.sql(
        "SELECT unix_micros(timestamp_micros(0) + cast(? AS INTERVAL)) / 1e6",
        [interval],
    ).first()[0]

    def run_loop() -> None:
        while query.isActive:
            try:
                action()
            except (PySparkException, Py4JJavaError):
                _log.exception("A step beside the stream %s failed", query.id)
            time.sleep(seconds)

    Thread(target=inheritable_thread_target(spark)(run_loop), daemon=True).start()


def deliver_rows(rows: DataFrame, landing: str) -> None:
    """Append rows to a Parquet landing folder."""
    # Spark's default INT96 timestamps are slower to write and read.
    with with_settings(
        rows.sparkSession, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        rows.write.mode("append").options(**_NO_PARQUET_STATS_OPTIONS).parquet(landing)


def backfill(
    history_df: DataFrame,
    time_column: str,
    write_to_landing: Callable[[DataFrame], object],
    start_stream: Callable[[], StreamingQuery],
    n_periods: int = 3,
) -> None:
    """Backfill a new stream from a historical table, split into `n_periods` equal time ranges.

    Each range is written to the landing folder and processed in a separate run, oldest first. The live stream
    can then resume from the same checkpoint.
    """
    event_time = F.col(time_column)
    min_micros, max_micros = (
        history_df.agg(
            F.unix_micros(F.min(event_time)), F.unix_micros(F.max(event_time))
        )
        .fillna(0)
        .first()
    )
    boundaries = [
        min_micros + (max_micros + 1 - min_micros) * period // n_periods
        for period in range(n_periods + 1)
    ]
    for begin, end in pairwise(
        F.timestamp_micros(F.lit(boundary)) for boundary in boundaries
    ):
        write_to_landing(history_df.filter((event_time >= begin) & (event_time < end)))
        start_stream().awaitTermination()
