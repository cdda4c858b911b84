from pyspark.sql import functions as F

from gaugeflow.relational.rows import create_literal_df
from gaugeflow.relational.skew import HotKeys
from gaugeflow.schemas import LONG, TEXT, record
from gaugeflow.sources.tables import repartition_if_small


def test_hot_keys_are_detected_by_total_weight_not_row_count(spark):
    weights = [
        ("heavy", 11),
        (None, 6),
        (None, 6),
        ("at the limit", 10),
        ("unknown", None),
        *[("light", 1)] * 9,
    ]
    df = create_literal_df(spark, weights, record(key=TEXT, weight=LONG))
    regular_df, hot_df = HotKeys.by_weight(df, ["key"], F.col("weight"), 10).split(df)
    assert sorted(row.weight for row in hot_df.collect()) == [6, 6, 11]
    assert {row.key for row in regular_df.collect()} == {
        "at the limit",
        "unknown",
        "light",
    }


def test_small_table_is_repartitioned_only_with_fewer_files_than_cores(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    single_file_path = str(tmp_path / "single")
    multi_file_path = str(tmp_path / "several")
    spark.range(0, 100, numPartitions=1).write.parquet(single_file_path)
    spark.range(0, 100, numPartitions=n_cores).write.parquet(multi_file_path)

    repartitioned_rows = (
        repartition_if_small(
            spark.read.parquet(single_file_path), single_file_path, "id"
        )
        .select("id", F.spark_partition_id())
        .collect()
    )
    assert sorted(row_id for row_id, _ in repartitioned_rows) == list(range(100))
    assert {partition for _, partition in repartitioned_rows} == set(range(n_cores))

    multi_file_df = spark.read.parquet(multi_file_path)
    assert repartition_if_small(multi_file_df, multi_file_path, "id") is multi_file_df
