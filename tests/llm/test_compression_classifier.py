import math
import random
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from gaugeflow.llm.calibration import fit_calibration
from gaugeflow.llm.compression_classifier import TrainingConfig, train_classifier
from gaugeflow.llm.queries import (
    compression_quality_scores,
    quality_classifier,
    read_input,
)
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import DOUBLE, INT, LONG, record
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, collect_multiset, documents, words

LABELS_SCHEMA = record(doc_id=LONG, label=INT)


def test_calibration_recovers_known_logistic_curve(spark):
    rows = [
        (score / 10, int(trial + 0.5 < 200 / (1 + math.exp(-(2 * score / 10 - 1)))))
        for score in range(-20, 30)
        for trial in range(200)
    ]
    calibration = fit_calibration(
        create_literal_df(spark, rows, record(score=DOUBLE, label=INT))
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (2, -1), abs=0.03
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    scored_df = compression_quality_scores(spark, data_dir).join(
        read_input(spark, data_dir, "labels"), "doc_id"
    )
    metrics_df = scored_df.filter("held_out").selectExpr(
        "avg(int(predicted = quality))", "avg(pow(score - quality, 2))"
    )
    accuracy, brier_score = metrics_df.first()
    assert accuracy > 0.95
    assert brier_score < 0.04


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, small_data_dir
):
    documents_df, labels_df = (
        read_input(spark, small_data_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "quality",
        F.expr("if(crc32(binary(string(doc_id))) % 5 = 0, 1 - quality, quality)"),
    )
    assert quality_classifier(documents_df, labels_df) == quality_classifier(
        documents_df.repartition(5), flipped_df
    )


def test_scores_use_full_text_and_are_valid_probabilities_for_edge_cases(spark):
    def sample_text(label: int, seed: int, n_words: int = 150) -> str:
        return " ".join(random.Random(seed).choices(words(label, 200), k=n_words))

    examples = [(doc_id, sample_text(doc_id % 2, doc_id)) for doc_id in range(80)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)]
    edge_case_labels = [
        (0, 1),
        (1, 1),
        (None, 1),
        (9001, 1),
        (9002, None),
        (9003, 7),
        (9005, 0),
        (9006, 0),
        (12345, 0),
    ]
    good_prefix_row = (100, f"{sample_text(1, 100, 500)} {sample_text(0, 101, 20_000)}")
    rows = [
        *examples,
        good_prefix_row,
        (101, sample_text(1, 102)),
        *EDGE_CASE_DOCUMENTS,
    ]
    documents_df = documents(spark, rows, "label", "sizes", "score", "row")
    classifier = train_classifier(
        documents_df,
        create_literal_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
        TrainingConfig(max_examples=70),
    )
    scored_rows = classifier.score(documents_df).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(rows)
    scores = {row.doc_id: row.score for row in scored_rows}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[100] < 0.2 < 0.8 < scores[101]
    assert scores[9001] == scores[9002]


def test_empty_training_set_gives_neutral_scores(spark, no_documents):
    classifier = train_classifier(
        no_documents, create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert classifier.score(no_documents).isEmpty()
    assert collect_multiset(
        classifier.score(documents(spark, [(1, "any text")])), "score"
    ) == Counter([(0.5,)])


def test_scores_match_zstandard_reference_and_dictionaries_cover_text_endings(spark):
    filler = " ".join(words("filler", 1000))
    examples = [
        (doc_id, f"{filler} {' '.join(words(doc_id % 2, 30))} {doc_id}")
        for doc_id in range(16)
    ]
    labels_df = create_literal_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(16)], LABELS_SCHEMA
    )
    model = train_classifier(documents(spark, examples), labels_df)
    for label, dictionary in enumerate(model.dictionaries):
        assert sum(f" {word} ".encode() in dictionary for word in words(label, 30)) > 25

    def compressed_size(content: bytes, dictionary: bytes) -> int:
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        n_chunks = max(math.ceil(len(content) / 1024), 1)
        offsets = [len(content) * i // n_chunks for i in range(n_chunks + 1)]
        return sum(
            len(compressor.compress(content[start:stop]))
            for start, stop in zip(offsets, offsets[1:])
        )

    for row in model.score(documents(spark, examples + EDGE_CASE_DOCUMENTS)).collect():
        content = (row.text or "").encode()
        negative_size, positive_size = (
            compressed_size(content, dictionary) for dictionary in model.dictionaries
        )
        saving = (negative_size - positive_size + 100 * model.saving) / (
            len(content) + 100
        )
        logit = model.calibration.slope * saving + model.calibration.intercept
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-9)
