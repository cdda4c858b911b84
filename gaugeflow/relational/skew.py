"""Skew-resistant joins that stay parallel when one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, which
rules out the common join to an aggregate. It also cannot detect joins with small inputs and a huge output.
The joins here first count rows per key, which benefits from partial aggregation, and then salt the hot keys.
If there are no hot keys, they fall back to plain joins.

The thresholds come from the session config: `gaugeflow.rowsPerTask`, `gaugeflow.maxBroadcastRows` and
`gaugeflow.maxBroadcastBytes`.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gaugeflow.execution import materialize, write_with_metrics, repartition_for_compute

SALT_COL = "_salt"

# Broadcast size assumptions: bytes per hash table entry, fixed-width value and short string, and elements per array.
_ENTRY_BYTES = 48
_VALUE_BYTES = 8
_TEXT_BYTES = 40
_ARRAY_LENGTH = 16


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get("gaugeflow.rowsPerTask", "500000"))


def _estimate_type_bytes(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return _VALUE_BYTES + sum(
            _estimate_type_bytes(field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return _VALUE_BYTES + _ARRAY_LENGTH * _estimate_type_bytes(
            data_type.elementType
        )
    return (
        _TEXT_BYTES if isinstance(data_type, StringType | BinaryType) else _VALUE_BYTES
    )


def fits_broadcast(df: DataFrame, at_most: int) -> bool:
    """Return whether `at_most` rows with this schema fit the broadcast limits, assuming no long strings or arrays."""
    conf = df.sparkSession.conf
    estimated_bytes = at_most * (_ENTRY_BYTES + _estimate_type_bytes(df.schema))
    within_row_limit = at_most <= int(conf.get("gaugeflow.maxBroadcastRows", "1000000"))
    return within_row_limit and estimated_bytes <= int(
        conf.get("gaugeflow.maxBroadcastBytes", str(32 << 20))
    )


def broadcast_if_small(df: DataFrame, at_most: int) -> DataFrame:
    """Hint a broadcast join if the row count bound `at_most` fits the limits, otherwise a sort-merge join."""
    return F.broadcast(df) if fits_broadcast(df, at_most) else df.hint("merge")


def _materialize_if_nonempty(hot_keys_df: DataFrame) -> DataFrame | None:
    return (
        None
        if hot_keys_df.isEmpty()
        else broadcast_if_small(
            *write_with_metrics(materialize, hot_keys_df, "count(*)")
        )
    )


def _deterministic_salt(n_salts_col: str, columns: list[str]) -> Column:
    """Derive a salt from the row's values only, so a retried task sends each row to the same partition."""
    return F.pmod(F.xxhash64(*columns), F.coalesce(n_salts_col, F.lit(1)))


def _explode_salts(n_salts_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(n_salts_col, F.lit(1)) - 1))


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than a single task should process. `table` is None if there are no hot keys."""

    keys: list[str]
    table: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: list[str], at_most: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by row count. Skip the count if the row count bound `at_most` fits in one task."""
        max_rows_per_task = get_max_rows_per_task(df.sparkSession)
        if at_most is not None and at_most <= max_rows_per_task:
            return cls(keys)
        return cls.by_weight(df, keys, F.lit(1), max_rows_per_task)

    @classmethod
    def by_weight(
        cls, df: DataFrame, keys: list[str], weight: Column, max_weight: int
    ) -> "HotKeys":
        """Detect keys whose total `weight` exceeds `max_weight`. Useful when row sizes vary widely."""
        salts_df = df.groupBy(*keys).agg(
            F.ceil(F.sum(weight) / max_weight).alias("_n_salts")
        )
        return cls(
            keys,
            _materialize_if_nonempty(
                salts_df.filter("_n_salts > 1").select(
                    F.struct(*keys).alias("_hot"), "_n_salts"
                )
            ),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `df` into regular and hot-key rows. The second DataFrame is None if there are no hot keys."""
        if self.table is None:
            return df, None
        return self._matched(df, "left_anti"), self._matched(df, "left_semi")

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that flags hot-key rows. Unlike `split`, this evaluates `df` only once."""
        if self.table is None:
            return df.withColumn(flag_col, F.lit(False))
        return self._matched(df, "left").select(
            *df.columns, F.col("_hot").isNotNull().alias(flag_col)
        )

    def scatter(self, df: DataFrame, by: list[str] | None = None) -> DataFrame:
        """Assign each row one of its key's salts by hashing the `by` columns (all columns by default)."""
        return self._salted(df, _deterministic_salt("_n_salts", by or df.columns))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return self._salted(df, _explode_salts("_n_salts"))

    @property
    def salted_keys(self) -> list[str]:
        """The join keys for the outputs of `scatter` and `replicate`."""
        return self.keys if self.table is None else [*self.keys, SALT_COL]

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        by: list[str] | None = None,
    ) -> DataFrame:
        """Join the skewed `df` to a lookup table with few rows per key. Supports inner, left, semi and anti joins."""
        return (
            self.scatter(df, by)
            .join(self.replicate(lookup_df), self.salted_keys, how)
            .drop(SALT_COL)
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self.table is None:
            return df
        return self._matched(df, "left").select(*df.columns, salt.alias(SALT_COL))

    def _matched(self, df: DataFrame, how: str) -> DataFrame:
        # Struct equality is null-safe, so rows with null keys are salted like any others.
        return df.join(self.table, F.struct(*self.keys) == F.col("_hot"), how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    at_most: int | None = None,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Detect hot keys and apply `HotKeys.join`. `df` is read twice, so it should be materialized or cheap to compute.

    `at_most` is an upper bound on the lookup's row count. If it fits the broadcast limits, the lookup is
    broadcast and hot key detection is skipped.
    """
    if at_most is not None and fits_broadcast(lookup_df, at_most):
        return df.join(F.broadcast(lookup_df), keys, how)
    return HotKeys.of(df, keys).join(df, lookup_df, how, salt_by)


def tiled_pair_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Perform a many-to-many inner join, where both sides may have duplicate keys.

    Keys that produce too many pairs are split into square tiles, each joined in a separate task.
    Both sides are read twice, so they should be materialized or cheap to compute.
    """
    max_rows_per_task = get_max_rows_per_task(left_df.sparkSession)
    tagged_keys_df = left_df.select(*keys, F.lit(True).alias("is_left")).union(
        right_df.select(*keys, F.lit(False))
    )
    key_counts_df = tagged_keys_df.groupBy(*keys).agg(
        F.count_if("is_left").cast("double").alias("n_left"),
        F.count_if(~F.col("is_left")).alias("n_right"),
    )
    tiles_df = _materialize_if_nonempty(
        key_counts_df.filter(
            F.col("n_left") * F.col("n_right") > max_rows_per_task
        ).select(
            *keys,
            F.ceil(F.col("n_left") / math.isqrt(max_rows_per_task)).alias("_n_rows"),
            F.ceil(F.col("n_right") / math.isqrt(max_rows_per_task)).alias(
                "_n_columns"
            ),
        )
    )
    if tiles_df is None:
        return left_df.join(right_df, keys)

    def assign_tiles(df: DataFrame, row_salt: Column, column_salt: Column) -> DataFrame:
        salted_df = df.join(tiles_df, keys, "left").select(
            *df.columns, row_salt.alias("_row"), column_salt.alias("_column")
        )
        return repartition_for_compute(salted_df, *keys, "_row", "_column")

    left_tiled_df = assign_tiles(
        left_df,
        _deterministic_salt("_n_rows", left_df.columns),
        _explode_salts("_n_columns"),
    )
    right_tiled_df = assign_tiles(
        right_df,
        _explode_salts("_n_rows"),
        _deterministic_salt("_n_columns", right_df.columns),
    )
    return left_tiled_df.join(right_tiled_df, [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )
