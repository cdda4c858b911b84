"""A merge-on-read table with one row per key that supports batch upserts.

Plain Parquet cannot be updated in place, so a merge only appends its rows and reads deduplicate them by key. All rows
are stored in one Parquet table, partitioned by batch and by a hash bucket of the leading key column. The manifest
lists the committed batches, and filters on the two partition columns let Spark prune partitions.

The session config `gaugeflow.tableBuckets` sets the bucket count of a new bucketed table. Once a table reaches
`gaugeflow.maxTableBatches` batches, the next merge first compacts them into a single batch.
"""

import secrets
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.execution import materialize, write_with_metrics
from gaugeflow.relational.rows import create_empty_df, keep_latest_by_key
from gaugeflow.schemas import INT, LONG, record
from gaugeflow.sources.releases import find_release, publishing

_PARTITION_SCHEMA = record(merge_batch=LONG, key_bucket=INT)
_BATCH, _BUCKET = _PARTITION_SCHEMA.names


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps, per key, the row with the highest `order`, or the last merged row if `order` is unset.

    `pick_last(df, order_col)` can replace `keep_latest_by_key` when the keys allow a cheaper, equivalent deduplication.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: list[str]
    order: str | None = None
    bucketed: bool = False
    pick_last: Callable[[DataFrame, str], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later merges do not affect the result."""
        metadata = self._notes()
        return self._winners(self._committed(metadata), metadata)

    def read_only(self, keys_df: DataFrame) -> DataFrame:
        """Read rows whose leading key is in the single-column `keys_df`, which should be materialized or cheap to compute."""
        metadata = self._notes()
        keys_df = keys_df.toDF(self.keys[0])
        buckets = keys_df.agg(F.collect_set(self._bucket(metadata))).first()[0]
        df = self._committed(metadata).filter(F.col(_BUCKET).isin(buckets))
        return self._winners(
            df.join(keys_df.distinct(), self.keys[0], "left_semi"), metadata
        )

    def exists(self) -> bool:
        return bool(self._notes()["committed"])

    def applied_batches(self) -> set[str]:
        return set(self._notes()["names"])

    def merge(
        self, df: DataFrame, batch: str | None = None, balanced: bool = False
    ) -> None:
        """Atomically upsert `df`, which must have one row per key, and record the `batch` name in the same commit.

        Set `balanced` to skip rebalancing data that was just shuffled. Each task then writes its part of every bucket.
        """
        metadata = self._notes()
        if len(metadata["committed"]) >= int(
            self.spark.conf.get("gaugeflow.maxTableBatches", "32")
        ):
            metadata = self._with_batch(metadata | _new_table_metadata(), self.read())
        with publishing(self.spark, self.folder) as release:
            batch_names = metadata["names"] + ([batch] if batch else [])
            release.notes.update(
                self._with_batch(metadata, df, balanced), names=batch_names
            )

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows of `df` (one per key) whose key is new. An existing table is untouched if there are none."""
        if self.exists():
            new_df = df.join(
                self._committed(self._notes()).select(*self.keys),
                self.keys,
                "left_anti",
            )
            df, n_new = write_with_metrics(materialize, new_df, "count(*)")
            if not n_new:
                return
        self.merge(df)

    def _notes(self) -> dict:
        release = find_release(self.spark, self.folder)
        n_buckets = (
            int(self.spark.conf.get("gaugeflow.tableBuckets", "16"))
            if self.bucketed
            else 1
        )
        return (
            release.notes
            if release
            else _new_table_metadata() | {"names": [], "n_buckets": n_buckets}
        )

    def _bucket(self, metadata: dict) -> Column:
        return F.pmod(F.hash(self.keys[0]), F.lit(metadata["n_buckets"]))

    def _with_batch(
        self, metadata: dict, df: DataFrame, balanced: bool = False
    ) -> dict:
        """Write a batch and return updated metadata. IDs increase; random low bits avoid collisions with aborted merges."""
        batch_id = len(metadata["committed"]) << 32 | secrets.randbits(32)
        df = df.to(self.schema).withColumn(_BUCKET, self._bucket(metadata))
        writer = (
            df.hint("rebalance", _BUCKET) if self.bucketed and not balanced else df
        ).write
        writer.parquet(
            f"{self.folder}/{metadata['table']}/{_BATCH}={batch_id}",
            partitionBy=_BUCKET,
            compression="zstd",
        )
        return metadata | {"committed": [*metadata["committed"], batch_id]}

    def _committed(self, metadata: dict) -> DataFrame:
        schema = StructType([*self.schema, *_PARTITION_SCHEMA])
        if not metadata["committed"]:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(
            f"{self.folder}/{metadata['table']}"
        )
        return df.filter(F.col(_BATCH).isin(metadata["committed"]))

    def _winners(self, df: DataFrame, metadata: dict) -> DataFrame:
        if len(metadata["committed"]) > 1:
            order_col = self.order or _BATCH
            df = (
                self.pick_last(df, order_col)
                if self.pick_last
                else keep_latest_by_key(df, self.keys, order_col)
            )
        return df.select(*self.schema.names)


def _new_table_metadata() -> dict:
    return {"table": f"rows-{uuid.uuid4().hex}", "committed": []}
