"""A text quality classifier based on two zstandard dictionaries, one trained on good text and one on bad text.

Text compresses better with a dictionary trained on similar text. The raw score is the number of bytes the good
dictionary saves over the bad one, per byte of input. It is converted to a probability by a calibration fitted on
held-out labelled texts. Scoring takes a single pass over the corpus, with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.batches import WorkerSingleton, limit_arrow_batches
from gaugeflow.llm.calibration import Calibration, fit_calibration
from gaugeflow.llm.steps import (
    select_id_and_text,
    store,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.relational.skew import broadcast_if_small
from gaugeflow.schemas import LONG, record

Dictionaries = tuple[bytes, bytes]

_COMPRESSION_LEVEL = 3
_SEGMENT_BYTES, _MATCH_BYTES = 200, 8
_NUM_FOLDS = 4

# Compress in independent blocks: later in a text, the compressor matches against the text instead of the dictionary.
_BLOCK_BYTES = 1024
_MIN_TRAINING_BYTES = 16 * _BLOCK_BYTES

# Smooth each score with this many bytes of average text, so that very short texts cannot get extreme scores.
_PRIOR_BYTES = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for training. Labelled documents are sampled in doc_id hash order and are never truncated.

    Up to `max_examples` are used for calibration. The dictionaries are trained on the driver, from as many of those
    examples as fit in `max_bytes` per label.
    """

    max_examples: int = 8000
    max_bytes: int = 8 << 20
    dictionary_bytes: int = 256 << 10


@dataclass(frozen=True)
class CompressionClassifier:
    """A trained model: `dictionaries` for labels 0 and 1, its examples' mean `saving` per byte, and the calibration."""

    dictionaries: Dictionaries
    saving: float
    calibration: Calibration

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1, computed only from the row's full `text`.

        Null or empty text gets the score of an average text. Duplicate rows are kept, an existing `score` column is
        overwritten, and empty input gives empty output.
        """
        sizes = _compressed_sizes(
            documents.sparkSession, [self.dictionaries], F.lit(0), text_or_empty()
        )
        saving = _normalised_saving(self.saving)
        return unwrap_rows(
            wrap_rows(documents, sizes=sizes),
            score=self.calibration.probability(saving),
        )


def _split_into_blocks(text: bytes) -> list[bytes]:
    """Split text into blocks of near-equal length, to avoid a short trailing block."""
    n_blocks = max(-(-len(text) // _BLOCK_BYTES), 1)
    return [
        text[start:stop]
        for start, stop in pairwise(
            len(text) * i // n_blocks for i in range(n_blocks + 1)
        )
    ]


def _train_dictionary(texts: list[bytes], dictionary_bytes: int) -> bytes:
    """Train a zstandard dictionary. If there is too little text to train on, use all of it as a raw dictionary."""
    if sum(map(len, texts)) < _MIN_TRAINING_BYTES:
        return b"".join(texts)
    samples = [block for text in texts if text for block in _split_into_blocks(text)]
    return zstandard.train_dictionary(
        dictionary_bytes,
        samples,
        k=_SEGMENT_BYTES,
        d=_MATCH_BYTES,
        level=_COMPRESSION_LEVEL,
    ).as_bytes()


def _build_compressors(
    models: Sequence[Dictionaries],
) -> list[list[zstandard.ZstdCompressor]]:
    def build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )

    return [list(map(build_compressor, dictionaries)) for dictionaries in models]


def _compressed_sizes(
    spark: SparkSession,
    models: Sequence[Dictionaries],
    model_index: Column,
    text: Column,
) -> Column:
    """Return a struct of the text's `raw` size and its sizes under the selected model's `bad` and `good` dictionaries."""
    limit_arrow_batches(spark)
    compressors = WorkerSingleton(spark, _build_compressors, models)

    def compute_sizes(index: int, content: bytes) -> tuple[int, ...]:
        blocks = _split_into_blocks(content)
        return len(content), *(
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in compressors.get()[index]
        )

    @F.arrow_udf("raw long, bad long, good long")
    def sizes_udf(model_indices: pa.Array, texts: pa.Array) -> pa.Array:
        sizes = [
            compute_sizes(index.as_py(), content.as_py())
            for index, content in zip(model_indices, texts)
        ]
        return pa.array(
            sizes, pa.struct(dict.fromkeys(["raw", "bad", "good"], pa.int64()))
        )

    return sizes_udf(model_index, text.cast("binary"))


def _normalised_saving(mean_saving: float) -> Column:
    return (F.col("sizes.bad") - F.col("sizes.good") + _PRIOR_BYTES * mean_saving) / (
        F.col("sizes.raw") + _PRIOR_BYTES
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and assign folds. Sampling uses only ids, so only the sampled texts are shuffled."""
    consistent_labels_df = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    matched_labels_df = consistent_labels_df.join(
        documents.select("doc_id").distinct(), "doc_id"
    ).select("doc_id", "label")
    sampled_labels_df = store(
        matched_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts_df = select_id_and_text(documents).join(
        broadcast_if_small(sampled_labels_df, max_examples), "doc_id"
    )
    examples = texts_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    # Assign folds by text hash so that duplicate texts cannot leak between training and held-out folds.
    return store(
        examples.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)))
    )


def _limit_to_byte_budget(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Greedily select examples in hash order, up to `max_bytes` per label. Only sizes are collected, not texts."""
    remaining_bytes = dict.fromkeys((0, 1), max_bytes)
    selected_ids = []
    sizes_df = examples.select(
        F.xxhash64("doc_id"), "doc_id", "label", F.octet_length("text")
    )
    for _, doc_id, label, n_bytes in sorted(sizes_df.collect()):
        if n_bytes <= remaining_bytes[label]:
            remaining_bytes[label] -= n_bytes
            selected_ids.append([doc_id])
    selected_ids_df = create_literal_df(
        examples.sparkSession, selected_ids, record(doc_id=LONG)
    )
    return examples.join(
        broadcast_if_small(selected_ids_df, len(selected_ids)), "doc_id"
    )


def train_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> CompressionClassifier:
    """Train a classifier on the documents that appear in `labels` (doc_id, label), where 1 means good text.

    The calibration is cross-fitted: each example is scored by dictionaries trained on the other folds.

    Labels are ignored if they are null, not 0 or 1, conflicting for an id, or have no matching document. An id with
    multiple texts uses the lexicographically greatest. Unless both labels have examples, every text scores 0.5.
    """
    examples = _sample_examples(documents, labels, config.max_examples)
    training_df = _limit_to_byte_budget(examples, config.max_bytes)
    training_rows = sorted(
        training_df.select(
            F.hash("text"), "fold", "label", F.col("text").cast("binary")
        ).collect()
    )

    def train_dictionaries(held_out_fold: int | None) -> Dictionaries:
        def get_texts(target_label: int) -> list[bytes]:
            return [
                bytes(text)
                for _, fold, label, text in training_rows
                if label == target_label and fold != held_out_fold
            ]

        return tuple(
            _train_dictionary(get_texts(label), config.dictionary_bytes)
            for label in (0, 1)
        )

    fold_models = list(map(train_dictionaries, range(_NUM_FOLDS)))
    sizes = _compressed_sizes(
        documents.sparkSession, fold_models, F.col("fold"), F.col("text")
    )
    sizes_df = store(examples.select("label", sizes.alias("sizes")))
    saved_bytes, raw_bytes = sizes_df.selectExpr(
        "sum(sizes.bad - sizes.good)", "sum(sizes.raw)"
    ).first()
    mean_saving = saved_bytes / raw_bytes if raw_bytes else 0.0
    calibration = fit_calibration(
        sizes_df.withColumn("score", _normalised_saving(mean_saving))
    )
    return CompressionClassifier(
        train_dictionaries(None), mean_saving, calibration or Calibration(0.0, 0.0)
    )
