from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityRules,
    QualitySignal,
    compute_adaptive_limits,
    evaluate_quality,
    compute_text_metrics,
    merge_sketches,
    sketch_signals,
)
from gaugeflow.llm.queries import adaptive_quality_verdicts, read_input
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import LONG, TEXT, record
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, collect_multiset, documents, words

LABELLED_DOCS_SCHEMA = record(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT)


def reference_quality_metrics(text: str) -> tuple[int, ...]:
    tokens = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, n_uppercase = sum(map(text.count, "#*$%&|<>")), sum(
        map(str.isupper, text)
    )
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        n_uppercase,
    )


def test_text_metrics_match_reference_implementation(spark, small_data_dir):
    corpus_rows = [
        tuple(row)
        for row in read_input(spark, small_data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    edge_cases = enumerate(
        [
            "a a a a a",
            "a a a a a a",
            "a b c d e x a b c d e",
            "x\n\nx\n \n \nx \nx",
            "<#*$%&|>",
        ]
    )
    rows = [*corpus_rows, *edge_cases, *EDGE_CASE_DOCUMENTS]
    metrics_df = compute_text_metrics(documents(spark, rows, "words", "row", "n_words"))
    assert collect_multiset(metrics_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )


def test_sketches_merge_exactly_and_estimate_quartiles_within_one_percent(spark):
    values = np.random.default_rng(0).lognormal(8, 1, 4000).astype(int)
    rules = QualityRules(
        fence_spreads=1,
        signals=[QualitySignal("size", "amount", "n_words", 0, may_be_too_low=True)],
    )
    rows = [(int(value), 1, "en", "web") for value in values]
    metrics_df = create_literal_df(
        spark, rows, record(amount=LONG, n_words=LONG, lang=TEXT, source=TEXT)
    )
    merged_df = merge_sketches(
        *(
            sketch_signals(metrics_df.filter(f"amount % 2 = {parity}"), rules)
            for parity in (0, 1)
        )
    )
    assert collect_multiset(merged_df, "*") == collect_multiset(
        sketch_signals(metrics_df, rules), "*"
    )
    size_limits = compute_adaptive_limits(merged_df, rules).first().limits["size"]
    assert list(size_limits) == pytest.approx(
        np.quantile(values, [0.25, 0.75]), rel=0.011
    )


def test_sparse_signal_limit_tracks_source_tail_and_ignores_outliers(spark):
    rules = QualityRules(
        signals=[QualitySignal("repeats", "amount", "n_words", 0.03, allowance=20)]
    )
    tail_by_source = {"none": 0, "light": 20, "heavy": 150}
    rows = [
        (n, 1000, "en", source)
        for source, tail in tail_by_source.items()
        for n in [0] * 80 + [tail] * 10 + [900] * 10
    ]
    metrics_df = create_literal_df(
        spark, rows, record(amount=LONG, n_words=LONG, lang=TEXT, source=TEXT)
    )
    limits_df = compute_adaptive_limits(
        sketch_signals(metrics_df, rules), rules
    ).select("source", "limits.repeats.high")
    assert dict(limits_df.collect()) == pytest.approx(
        {"none": 0.02, "light": 0.0606, "heavy": 0.324}, rel=0.02
    )


def test_symbol_limit_is_robust_to_rare_symbols_and_tighter_for_longer_texts(spark):
    def make_source_rows(source: str, n_words: int, n_with_symbol: int) -> list[tuple]:
        return [
            (n, " ".join(words(n, n_words)) + "#" * (n < n_with_symbol), "en", source)
            for n in range(201)
        ]

    docs_df = create_literal_df(
        spark,
        make_source_rows("clean", 100, 1)
        + make_source_rows("stray", 100, 4)
        + make_source_rows("long", 400, 0),
        LABELLED_DOCS_SCHEMA,
    )
    limits_df = compute_adaptive_limits(
        sketch_signals(compute_text_metrics(docs_df))
    ).select("source", "limits.symbols.high")
    upper_limits = dict(limits_df.collect())
    assert upper_limits["clean"] <= upper_limits["stray"] < 1.2 * upper_limits["clean"]
    assert upper_limits["long"] == pytest.approx(upper_limits["clean"] / 4, rel=0.05)
    assert evaluate_quality(docs_df).filter("NOT kept").isEmpty()


def test_documents_are_evaluated_against_per_source_limits(strained):
    def make_text(seed: int, separator: str) -> str:
        return separator.join(words(seed, 40))

    news_docs = [(i, make_text(i, " "), "en", "news") for i in range(200)]
    tabular_docs = [(200 + i, make_text(i, " | "), "en", None) for i in range(50)]
    expected_verdicts = {
        (300, make_text(0, " | "), "en", "news"): (False, False),
        (301, make_text(0, " | "), "en", "too small to have limits"): (False, False),
        (302, make_text(0, " ").upper(), None, None): (False, False),
        (303, make_text(0, " "), None, None): (False, True),
        (304, " ".join(words(0, 9)), "en", "news"): (True, False),
        (305, " ".join(words(0, 10)), "en", "news"): (False, True),
        (306, " ".join(words(0, 45) + words(0, 5)), "en", "news"): (False, True),
        (307, " ".join(words(0, 44) + words(0, 5)), "en", "news"): (True, False),
        (None, None, "xx", None): (True, False),
    }
    rows = news_docs + tabular_docs + list(expected_verdicts) + news_docs[:1]
    verdicts_df = evaluate_quality(
        create_literal_df(strained, rows, LABELLED_DOCS_SCHEMA).withColumns(
            {"kept": F.lit(0), "scope": F.lit(0)}
        )
    )
    expected = Counter(
        (row[0], *expected_verdicts.get(row, (False, True))) for row in rows
    )
    assert collect_multiset(verdicts_df, "doc_id", "base_failed", "kept") == expected


def test_verdicts_agree_with_quality_labels(spark, data_dir):
    verdicts_df = adaptive_quality_verdicts(spark, data_dir).join(
        read_input(spark, data_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        verdicts_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rate_by_label[1] > 0.97
    assert pass_rate_by_label[0] < 0.1


def test_empty_input_produces_empty_output(spark):
    assert evaluate_quality(
        create_literal_df(spark, [], LABELLED_DOCS_SCHEMA)
    ).isEmpty()
