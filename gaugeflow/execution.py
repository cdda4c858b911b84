"""Helpers for materializing intermediate results, collecting write metrics, repartitioning and concurrent actions.

All intermediate data is stored in the shared directory set by `spark.checkpoint.dir`, so it survives
executor loss. Each Spark application writes its tables to a subdirectory named after its application
id, which can be deleted as a whole once the application has finished.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugeflow.sources import filesystem

# Callback that `write_with_metrics` passes to a writer, which must apply it as the last step before writing.
Observer = Callable[[DataFrame], DataFrame]

_MAX_FILES_PER_CORE = 4


def unobserved(rows: DataFrame) -> DataFrame:
    return rows


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configs, restoring the previous values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="gaugeflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, observed: Observer = unobserved) -> DataFrame:
    """Write `rows` to a reliable checkpoint so downstream steps can reuse them without recomputation."""
    get_shared_dir(rows.sparkSession)
    return observed(rows).checkpoint()


def materialize_joined(rows: DataFrame, observed: Observer = unobserved) -> DataFrame:
    """Materialize a join result as a Parquet table so Spark gets accurate size statistics.

    A checkpoint retains its plan's size estimate, which for a join is the product of both sides. Later
    joins would be planned with that inflated estimate, and in a loop it is squared on every iteration.
    """
    return _write_and_reload(
        rows, new_scratch_path(rows.sparkSession, "steps/step"), observed
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like `materialize_joined` whose tables are readable inside the block and deleted on exit."""
    with filesystem.new_subfolder(
        spark, new_scratch_path(spark, "steps/temporary")
    ) as temp_dir:
        yield lambda rows, observed=unobserved: _write_and_reload(
            rows, f"{temp_dir}/{uuid.uuid4().hex}", observed
        )


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` as a single temporary table. See `temporary_tables`."""
    with temporary_tables(rows.sparkSession) as materialize_temp:
        yield materialize_temp(rows)


def _write_and_reload(rows: DataFrame, path: str, observed: Observer) -> DataFrame:
    """Write to Parquet and read it back. Without AQE coalescing, repartition first to avoid many small files."""
    spark = rows.sparkSession
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    aqe_flags = (
        spark.conf.get(f"spark.sql.adaptive.{name}")
        for name in ("enabled", "coalescePartitions.enabled")
    )
    if (
        "false" in aqe_flags
        and int(spark.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_FILES_PER_CORE * n_cores
    ):
        rows = rows.repartition(n_cores)
    observed(rows).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    write_fn: Callable[..., DataFrame], rows: DataFrame, *aggregates: str
) -> tuple:
    """Return `write_fn(rows)` followed by the SQL aggregate values, observed during the write with no extra job."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(aggregates))]
    metrics = [
        F.expr(aggregate).alias(name) for aggregate, name in zip(aggregates, names)
    ]
    written_df = write_fn(rows, observed=lambda df: df.observe(observation, *metrics))
    return written_df, *map(observation.get.get, names)


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing predicate pushdown from recomputing them.

    Spark pushes a filter below a projection by inlining the projected expression into the predicate.
    It does not do this for the output of a generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def repartition_for_compute(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by `keys` before compute-intensive per-row work.

    The partition count is explicit because AQE coalesces partitions by size in bytes and would
    assign a small number of expensive rows to a single task.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
