"""DataFrame helpers for materialized intermediate tables, document keys and running totals."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.execution import (
    Observer,
    materialize_joined,
    temporary_tables,
    unobserved,
)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Within this context, have Spark delete each write's shuffle files as soon as the write finishes."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def store(rows: DataFrame, observed: Observer = unobserved) -> DataFrame:
    """Materialize `rows` as a table in shared storage, so that it survives executor loss."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize_joined(rows, observed)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a variant of `store` for temporary tables, which are valid only in this context and deleted on exit."""
    with eager_shuffle_cleanup(spark), temporary_tables(spark) as store_temporary:
        yield store_temporary


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def content_hash(text: Column) -> Column:
    """Return the SHA-256 digest of a text as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def wrap_rows(rows: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest each row in a `row` struct and add `helper_cols`, avoiding name collisions with the input columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in helper_cols.items())
    )


def unwrap_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the struct created by `wrap_rows` and add `result_cols`, replacing columns of the same name."""
    row = F.col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def sum_preceding(amount_col: str, window: WindowSpec) -> Column:
    """Sum `amount_col` over the preceding rows of an ordered window. Each window partition must fit in one task."""
    return F.sum(amount_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(amount_col)


def with_running_total(
    rows: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    amount_col: str,
    name: str,
) -> DataFrame:
    """Add an exclusive running total of `amount_col` per group, or over the whole table if `key_cols` is empty.

    Rows are range-partitioned. Each partition sums its own rows and adds the totals of the preceding partitions,
    so no group has to go through a single task. `rows` is read twice and should be materialized.
    """
    range_partitioned_df = rows.repartitionByRange(*key_cols, *order_cols)
    partitioned_df = store(
        range_partitioned_df.withColumns(
            {"_slice": F.spark_partition_id(), "_group": F.struct(F.lit(0), *key_cols)}
        )
    )
    totals_df = partitioned_df.groupBy("_group", "_slice").agg(
        F.sum(amount_col).alias(amount_col)
    )
    partition_offset = sum_preceding(
        amount_col, Window.partitionBy("_group").orderBy("_slice")
    )
    offsets_df = totals_df.select("_group", "_slice", partition_offset.alias("_offset"))
    local_total = sum_preceding(
        amount_col, Window.partitionBy("_group", "_slice").orderBy(*order_cols)
    )
    return partitioned_df.join(offsets_df, ["_group", "_slice"]).select(
        *rows.columns, (F.col("_offset") + local_total).alias(name)
    )
