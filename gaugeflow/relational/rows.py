"""Helpers for deduplicating, unioning, fingerprinting and creating DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def keep_latest_by_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_col` even if its values are null.

    Tied rows must be exact duplicates. Uses an aggregate rather than a window, so partial aggregation
    reduces a hot key to one row per task before the shuffle.
    """
    value_aggs = [
        F.max_by(name, order_col).alias(name)
        for name in df.columns
        if name not in (*keys, order_col)
    ]
    return (
        df.groupBy(*keys)
        .agg(F.max(order_col).alias(order_col), *value_aggs)
        .select(*df.columns)
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns, such as catalogs or deny lists, by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def set_fingerprint(*columns: str | Column) -> Column:
    """Return an aggregate that fingerprints a set of distinct rows as a row count and a 128-bit hash.

    The fingerprint is order-independent, so it supports partial aggregation and never collects the set.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), *columns)).alias(f"hash_{seed}")
        for seed in (1, 2)
    ]
    return F.struct(F.count("*").alias("size"), *hashes)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as model weights, without needing a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_literal_df(spark, [], schema)
