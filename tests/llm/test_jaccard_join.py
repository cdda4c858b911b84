import random
from collections import Counter
from itertools import combinations

import pytest

from gaugeflow.llm.jaccard_join import (
    ShingleSimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    assign_similarity_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    generate_text,
    reference_component_labels,
    words,
)


def shingles(text: str | None, n_words: int = 5) -> set[tuple[bytes, ...]]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + n_words])
        for start in range(max(len(tokens) - n_words + 1, 1))
    } - {()}


def reference_similar_pairs(
    shingle_sets: list[set], min_percent: int = 75
) -> dict[tuple[int, int], tuple[int, int]]:
    overlaps = {
        (i, j): len(shingle_sets[i] & shingle_sets[j])
        for i, j in combinations(range(len(shingle_sets)), 2)
    }
    sizes = {
        pair: (
            n_common,
            len(shingle_sets[pair[0]]) + len(shingle_sets[pair[1]]) - n_common,
        )
        for pair, n_common in overlaps.items()
    }
    return {
        pair: (n_common, n_union)
        for pair, (n_common, n_union) in sizes.items()
        if 100 * n_common >= min_percent * n_union > 0
    }


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str]]:
    rng = random.Random(1)
    original = words("pile", 70)
    chain_words = words("chain", 200)
    near_duplicates = [
        " ".join(
            word if rng.random() > 0.025 else rng.choice(["", "x", "y z"])
            for word in original
        )
        for _ in range(120)
    ]
    chain = [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    boilerplate = [
        f"{generate_text('footer', 25)}\n{generate_text(seed, seed % 9)}"
        for seed in range(40)
    ]
    near_threshold = [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
    ]
    short_texts = [
        "Short  One",
        "short one",
        "short one too",
        "É",
        "é",
        "z z z z z",
        "z z z z z z z z",
        "z z z z",
    ]
    texts = near_duplicates + chain + boilerplate + near_threshold + short_texts
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_groups_match_brute_force(strained, corpus):
    rows = (
        corpus
        + EDGE_CASE_DOCUMENTS
        + [(None, corpus[0][1]), (9007, ""), (9008, EDGE_CASE_DOCUMENTS[3][1][9000:])]
    )
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [shingles(text) for _, text in rows]
    labels = reference_component_labels(
        len(rows), reference_similar_pairs(shingle_sets)
    )
    expected = Counter(
        (row[0], len(shingle_set), rows[label][0])
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    )
    groups_df = assign_similarity_groups(
        documents(strained, rows, "node", "size", "address")
    )
    assert (
        collect_multiset(groups_df, "doc_id", "n_shingles", "component_id") == expected
    )


def test_join_returns_all_similar_pairs_of_distinct_texts(spark, corpus):
    min_id_by_text = {text: doc_id for doc_id, text in sorted(corpus, reverse=True)}
    distinct_rows = sorted((doc_id, text) for text, doc_id in min_id_by_text.items())
    similar_pairs = reference_similar_pairs(
        [shingles(text, 3) for _, text in distinct_rows], 60
    )
    expected = Counter(
        (distinct_rows[i][0], distinct_rows[j][0], *sizes)
        for (i, j), sizes in similar_pairs.items()
    )
    pairs_df = find_similar_pairs(
        documents(spark, corpus), ShingleSimilarityConfig(3, 60, block_bytes=4000)
    )
    assert (
        collect_multiset(pairs_df, "doc_id", "other_id", "n_common", "n_union")
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text("copied", 50)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (5, ""),
        (6, None),
        (None, "alone"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows, "row", "document"))
    assert deduped_df.columns == ["doc_id", "text", "row", "document"]
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(2, f"{text} more"), (5, ""), (6, None), (None, "alone")]
    )


def test_empty_input_returns_no_groups(no_documents):
    assert assign_similarity_groups(no_documents).isEmpty()
