"""Versioned output folders whose tables are published atomically.

A job writes its Parquet tables to a new directory and then commits them with one small manifest:

    <folder>/release-<id>/table=<name>/part-*.parquet
    <folder>/manifests/000001.json

Readers use the highest-numbered manifest. An interrupted job therefore publishes nothing, a rerun replaces the
output atomically, and nothing is ever overwritten or deleted. A folder supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.execution import Observer, run_concurrently, unobserved
from gaugeflow.relational.rows import union_all
from gaugeflow.sources import filesystem
from gaugeflow.sources.tables import InputError


@dataclass
class Release:
    """One version of a set of tables, with job-specific metadata in `notes`."""

    spark: SparkSession
    folder: str
    number: int
    directory: str
    schemas: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{self.directory}/table={table_name}"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(self.schemas[table_name])
        ).parquet(self.path(table_name))

    def write(
        self, table_name: str, df: DataFrame, observer: Observer = unobserved
    ) -> DataFrame:
        """Write a table to an unpublished release and return it read back from storage."""
        observer(df).write.parquet(self.path(table_name), compression="zstd")
        self.schemas[table_name] = df.schema.jsonValue()
        return self.read(table_name)

    def write_split(self, df: DataFrame, **conditions: Column) -> DataFrame:
        """Route each row to the first table whose condition it matches, writing all tables in one pass.

        Every row must match at least one condition. Returns all rows read back from storage.
        """
        target_table = F.coalesce(
            *(F.when(condition, name) for name, condition in conditions.items())
        )
        writer = (
            df.withColumn("table", target_table)
            .write.mode("append")
            .partitionBy("table")
        )
        writer.parquet(f"{self.folder}/{self.directory}", compression="zstd")
        for name in conditions:
            filesystem.make_folder(self.spark, self.path(name))
            self.schemas[name] = df.schema.jsonValue()
        return union_all(*map(self.read, conditions))

    def write_all(self, **tables: DataFrame) -> None:
        run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )


def _manifest_path(folder: str, number: int) -> str:
    return f"{folder}/manifests/{number:06d}.json"


def _count_releases(spark: SparkSession, folder: str) -> int:
    """Count releases by exponential search. Manifest numbers have no gaps, so no directory listing is needed."""

    def is_missing(number: int) -> bool:
        return not filesystem.exists(spark, _manifest_path(folder, number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def find_release(
    spark: SparkSession, folder: str, number: int | None = None
) -> Release | None:
    """Return the release with the given number (the latest by default), or None if it does not exist."""
    n_releases = _count_releases(spark, folder)
    number = n_releases if number is None else number
    if not 1 <= number <= n_releases:
        return None
    manifest = json.loads(
        filesystem.read_small_file(spark, _manifest_path(folder, number))
    )
    return Release(spark, folder, number, **manifest)


def open_release(
    spark: SparkSession, folder: str, number: int | None = None
) -> Release:
    """Like `find_release`, but raise `InputError` if the release does not exist."""
    release = find_release(spark, folder, number)
    if release is None:
        raise InputError(f"{folder} has no published release {number or ''}".rstrip())
    return release


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[Release]:
    """Yield a new release to write to, and publish it if the block exits without an exception."""
    release = Release(
        spark, folder, _count_releases(spark, folder) + 1, f"release-{uuid.uuid4().hex}"
    )
    yield release
    manifest = {
        "directory": release.directory,
        "schemas": release.schemas,
        "notes": release.notes,
    }
    filesystem.create_small_file(
        spark, _manifest_path(folder, release.number), json.dumps(manifest)
    )


def publish(spark: SparkSession, folder: str, **tables: DataFrame) -> Release:
    """Write independent tables concurrently and publish them as one release."""
    with publishing(spark, folder) as release:
        release.write_all(**tables)
    return release
