"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage, which is materialized as Parquet in the shared directory
before it is read. `sf_dir` contains the `documents`, `labels` and `benchmark` tables.

Every stage processes texts of any length without truncation and returns empty output for empty input. All stages
except the last preserve their input columns and values, even when a name collides with an operator's output column.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <sf_dir> <output folder>
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.decontamination import remove_benchmark_text
from gaugeflow.llm.fuzzy_lines import remove_repeated_lines
from gaugeflow.llm.jaccard_join import drop_near_duplicates
from gaugeflow.llm.queries import (
    MIN_QUALITY_SCORE,
    pack_with_checksums,
    quality_classifier,
    read_documents,
    read_input,
)
from gaugeflow.llm.steps import store, unwrap_rows
from gaugeflow.session import build_session


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the original columns in a struct so operator output cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_documents(df: DataFrame, text: Column, is_changed: Column) -> DataFrame:
    """Restore the original columns with the new text, recomputing `n_chars` where the text changed."""
    overrides = {"text": text}
    if "n_chars" in df.schema["row"].dataType.names:
        overrides["n_chars"] = F.when(is_changed, F.length(text)).otherwise(
            F.col("row.n_chars")
        )
    return unwrap_rows(df, **overrides)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier.

    Null and empty texts are scored as average, and duplicate rows get the same result. All documents are kept
    unless there are labelled examples of both classes.
    """
    classifier = quality_classifier(docs, read_input(spark, sf_dir, "labels"))
    accepted_df = classifier.score(_pack_documents(docs)).filter(
        F.col("score") >= MIN_QUALITY_SCORE
    )
    return _unpack_documents(accepted_df, F.col("text"), F.lit(False))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping one per group, and drop documents whose lines were all removed.

    Null and empty texts have no lines to remove and are kept. Duplicate rows get the same result.
    """
    cleaned_df = remove_repeated_lines(_pack_documents(docs)).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    return _unpack_documents(cleaned_df, F.col("text"), F.col("n_removed") > 0)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and deduplicate identical rows.

    Texts with no words are never considered near-duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents, and remove benchmark passages from those with only a small overlap.

    No matching window remains, including any created by removing a passage. Null and empty texts are unchanged,
    and duplicate rows get the same result.
    """
    cleaned_df = remove_benchmark_text(
        _pack_documents(docs), read_input(spark, sf_dir, "benchmark")
    )
    return _unpack_documents(cleaned_df, F.col("clean_text"), F.col("n_hit") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows into segments of 4,096-token sequences. A null or empty text yields only its end token."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packed segments of the remaining documents. Empty input gives empty output."""
    df = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        df = store(stage(spark, df, sf_dir))
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_path")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_path)
