import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.llm import decontamination
from gaugeflow.llm.decontamination import ContaminationLimits, decontaminate
from gaugeflow.llm.suffix_automaton import SuffixAutomaton
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import LONG, TEXT, record
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    generate_text,
    words,
)

ITEMS_SCHEMA = record(item_id=LONG, text=TEXT)
SEQUENCES = st.lists(st.sampled_from("abc"), max_size=30)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(SEQUENCES, max_size=6),
    SEQUENCES,
    st.integers(1, 6),
    st.sampled_from([0.3, 1.0]),
)
def test_automaton_matches_brute_force_window_search(items, text, max_words, coverage):
    expected = set()
    for index, item in enumerate(items):
        length = min(max_words, math.ceil(coverage * len(item)))
        windows = [
            item[start : start + length]
            for start in range(len(item) - length + 1)
            if length
        ]
        starts = (
            start
            for start in range(len(text))
            if text[start : start + length] in windows
        )
        expected |= {(start, start + length, str(index)) for start in starts}
    items_with_ids = [(str(index), " ".join(item)) for index, item in enumerate(items)]
    automaton = SuffixAutomaton(items_with_ids, max_words, coverage)
    matches = automaton.find_windows(
        automaton.codes.get(word.encode(), -1) for word in text
    )
    assert {
        (start, end, item_id)
        for start, end, item_ids in matches
        for item_id in item_ids
    } == expected


@pytest.mark.parametrize("shard_bytes", [1 << 20, 120])
def test_removes_benchmark_passages_with_single_or_multiple_shards(spark, shard_bytes):
    item = words("item", 20)
    filler = generate_text("filler", 38)
    items = [
        (10, " ".join(item)),
        (9, " ".join(item[5:] + ["tail"])),
        (3, "Été, chaud?"),
        (None, "lone"),
        (4, None),
    ]
    expected_by_text = {
        " ".join(item[:12]): (0, [], False, None),
        f"<{', '.join(item[:13]).upper()}>": (13, ["10"], True, "<>"),
        f"é {' '.join(item)} tail é": (21, ["10", "9"], True, "é  é"),
        f"Été chaud. {filler}": (2, ["3"], True, f". {filler}"),
        f"Été chaud. {filler} more": (2, ["3"], False, f". {filler} more"),
        "été chaud": (0, [], False, None),
        "Été": (0, [], False, None),
        "chaud_lone_wolf": (1, [""], True, "chaud__wolf"),
    }
    rows = [*enumerate(expected_by_text), *EDGE_CASE_DOCUMENTS]
    benchmark_df = create_literal_df(spark, items + items[2:], ITEMS_SCHEMA)
    limits = ContaminationLimits(shard_bytes=shard_bytes)
    results = decontaminate(
        documents(spark, rows, "found", "row", "n_hit"), benchmark_df, limits
    ).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    for row in results:
        *expected, clean_text = expected_by_text.get(row.text, (0, [], False, None))
        assert [row.n_hit, row.item_ids, row.contaminated, row.clean_text] == [
            *expected,
            clean_text or row.text,
        ]
    assert {row.doc_id: row.n_words for row in results}.items() >= {
        9001: 0,
        9003: 0,
        9004: 200_000,
    }.items()


def test_materializes_only_hits_of_distinct_texts_between_shards(strained, monkeypatch):
    def store_spy(df):
        stored_dfs.append(original_store(df))
        return stored_dfs[-1]

    stored_dfs = []
    original_store = decontamination.store
    monkeypatch.setattr(decontamination, "store", store_spy)
    benchmark_df = create_literal_df(
        strained, [(1, "red fox"), (2, "fox den"), (3, "old oak")], ITEMS_SCHEMA
    )
    texts = ["a red fox den by an old oak."] * 30 + [
        generate_text(seed, 20) for seed in range(10)
    ]
    corpus_df = documents(strained, enumerate(texts), "address", "earlier").selectExpr(
        "*", "map(1, 2) AS draw"
    )
    result_df = decontaminate(
        corpus_df, benchmark_df, ContaminationLimits(shard_bytes=9)
    )
    expected = [(5, "a  by an .")] * 30 + [(0, text) for text in texts[30:]]
    assert collect_multiset(result_df, "n_hit", "clean_text") == Counter(expected)
    stored_corpus_shapes = [
        (df.columns, df.count()) for df in stored_dfs if "item_id" not in df.columns
    ]
    assert stored_corpus_shapes == [(["address", "spans", "item_ids"], 1)] * 2 + [
        (["address", "earlier"], 1)
    ]


def test_empty_benchmark_or_corpus_returns_no_hits(spark, no_documents):
    result_df = decontaminate(
        documents(spark, [(1, "some text")]), create_literal_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_multiset(result_df, "n_words", "n_hit", "clean_text") == Counter(
        [(2, 0, "some text")]
    )
    assert decontaminate(
        no_documents, create_literal_df(spark, [(1, "some text")], ITEMS_SCHEMA)
    ).isEmpty()
