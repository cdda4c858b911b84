import random
import string
from collections import Counter
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugeflow.llm import fuzzy_lines, word_edits
from gaugeflow.llm.fuzzy_lines import LineSimilarityConfig, remove_repeated_lines
from gaugeflow.llm.queries import fuzzy_line_dedup, read_input
from gaugeflow.llm.simhash import SimHashConfig
from gaugeflow.llm.word_edits import is_within_edit_distance
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import INT, LONG, TEXT, record
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    generate_text,
    reference_component_labels,
    words,
)

EXHAUSTIVE = LineSimilarityConfig(signature=None)


def apply_random_edits(line: list[str], n_edits: int, rng: random.Random) -> list[str]:
    """Return a copy of the line with `n_edits` random word substitutions, deletions or insertions."""
    variant = list(line)
    for position in sorted(rng.sample(range(len(line)), n_edits), reverse=True):
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        variant[position : position + n_deleted] = words(rng.random(), n_inserted)
    return variant


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_simhash_signs_are_majority_vote_of_features_sampled_per_block(spark):
    rng = random.Random(0)
    config = SimHashConfig(blocks=35, voters=4)
    rows = [
        (size, [rng.getrandbits(64) - 2**63 for _ in range(size)])
        for size in (1, 2, 5, 9, 40, 300, 5000)
    ]
    features_df = create_literal_df(
        spark, rows, record(size=INT, features=ArrayType(LONG))
    )
    hash_expr = "array(xxhash64(col), xxhash64(col, 0), xxhash64(col, 1))"
    hashes = dict(
        features_df.select(F.explode("features")).selectExpr("col", hash_expr).collect()
    )

    def sampling_hash(feature: int, block: int) -> int:
        base_hash, *masks = hashes[feature]
        return (base_hash ^ masks[block // 32] << block % 32) % 2**64 >> 32

    def reference_signs(features: list[int], block: int) -> list[int] | None:
        sampled = [
            feature
            for feature in features
            if sampling_hash(feature, block) < 2**34 // len(features)
        ]
        bits = [*range(4, 60, 4), *range(1, 60, 4)]
        margins = [
            sum(1 if feature >> bit & 1 else -1 for feature in sampled) for bit in bits
        ]
        return (
            [(margin > 0) + (margin >= 0) for margin in margins]
            if len(sampled) >= min(2, len(features))
            else None
        )

    def unpack_signs(packed: int) -> list[int]:
        return [
            (packed >> shift & 3).bit_count()
            for shift in (*range(6, 60, 4), *range(0, 60, 4))
        ]

    actual = {
        (row.size, row.block): unpack_signs(row.signs)
        for row in config.sign(features_df, "features").collect()
    }
    expected = {
        (size, block): reference_signs(features, block)
        for size, features in rows
        for block in range(config.blocks)
    }
    assert actual == {key: signs for key, signs in expected.items() if signs}


@pytest.mark.parametrize("n_blocks", [3, 28, 70])
def test_simhash_sum_aggregates_are_bounded_regardless_of_block_count(spark, n_blocks):
    features_df = create_literal_df(
        spark,
        [(0, []), (1, [7]), (2, [7, -9])],
        record(size=INT, features=ArrayType(LONG)),
    )
    signatures_df = SimHashConfig(blocks=n_blocks).sign(features_df, "features")
    assert (
        0
        < signatures_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("partial_sum(")
        <= 16
    )
    keys = sorted((row.size, row.block) for row in signatures_df.collect())
    assert keys == [(size, block) for size in range(3) for block in range(n_blocks)]


def test_edit_distance_threshold_is_exact_for_short_and_long_lines(spark):
    rng, rows = random.Random(1), []
    for size in [*range(1, 40), 255, 256, 400, 700]:
        line = words(size, size, rng.choice(["a", "abcdef"]))
        for variant in (
            apply_random_edits(line, size // 5, rng),
            line[size // 3 :] + line[: size // 3],
        ):
            distance = edit_distance(line, variant)
            rows += [
                (line, variant, limit, distance)
                for limit in (distance - 1, distance)
                if limit >= 0
            ]
    pairs_df = create_literal_df(
        spark,
        rows,
        record(one=ArrayType(TEXT), other=ArrayType(TEXT), limit=INT, distance=INT),
    )
    assert pairs_df.filter(
        is_within_edit_distance(pairs_df.one, pairs_df.other, pairs_df["limit"])
        != F.expr("distance <= limit")
    ).isEmpty()


def test_substitutions_and_unrelated_lines_skip_alignment(spark, monkeypatch):
    monkeypatch.setattr(
        word_edits,
        "_greedy_distance",
        lambda one, other: F.raise_error("aligned").cast("int"),
    )
    line = list(range(100))
    substituted = [word if word % 5 else -1 - word for word in line]
    rows = [
        (substituted, 20, True),
        (substituted, 19, False),
        (line + line[:7], 7, True),
        (line + line[:7], 6, False),
    ]
    rows += [
        (line[:90], 10, True),
        (line[:90], 9, False),
        (list(range(100, 200)), 20, False),
    ]
    schema = record(one=ArrayType(LONG), other=ArrayType(LONG), limit=INT, is_link=INT)
    pairs_df = create_literal_df(
        spark,
        [(line, variant, limit, int(is_match)) for variant, limit, is_match in rows],
        schema,
    )
    assert pairs_df.filter(
        is_within_edit_distance(pairs_df.one, pairs_df.other, pairs_df["limit"])
        != F.expr("is_link = 1")
    ).isEmpty()


def test_moved_passage_is_rejected_without_computing_full_edit_distance(
    spark, monkeypatch
):
    monkeypatch.setattr(
        word_edits, "edit_distance", lambda *_: F.raise_error("searched").cast("int")
    )
    lines = [list(range(size)) for size in (40, 100, 400)]
    rows = [
        (line, line[len(line) // 7 :] + line[: len(line) // 7], len(line) // 5)
        for line in lines
    ]
    assert all(edit_distance(left, right) > limit for left, right, limit in rows)
    pairs_df = create_literal_df(
        spark, rows, record(one=ArrayType(LONG), other=ArrayType(LONG), limit=INT)
    )
    assert pairs_df.filter(
        is_within_edit_distance(pairs_df.one, pairs_df.other, pairs_df["limit"])
    ).isEmpty()


@pytest.mark.parametrize("session, is_filtered", [("spark", True), ("strained", False)])
def test_both_sides_of_candidate_pairs_reuse_one_shuffle(
    request, tmp_path, session, is_filtered
):
    spark = request.getfixturevalue(session)
    path = str(tmp_path / "texts")
    spark.range(40).selectExpr(
        "id AS node", "sequence(id, id + 9) AS words"
    ).write.parquet(path)
    candidates_df = create_literal_df(
        spark, [(0, 1), (0, 2), (7, 6), (20, 30)], record(pivot=LONG, node=LONG)
    )
    edges_df = fuzzy_lines._similar(
        spark.read.parquet(path), LineSimilarityConfig(), candidates_df
    ).select("pivot", "node")
    assert sorted(edges_df.collect()) == [(0, 1), (7, 6)]
    plan = edges_df._jdf.queryExecution().executedPlan().toString()
    assert regex.search(r"ReusedExchange \[(pivot|member)#\w+, (others|own)#", plan)
    assert ("LeftSemi" in plan) == is_filtered


def test_tokenization_handles_leading_and_repeated_punctuation(spark):
    lines = [
        f"{mark}{mark} Ab,{mark}é{mark} {mark}水{mark}.7{mark}"
        for mark in string.punctuation + "\t«—"
    ]
    lines += [
        f"{first}{rest}"
        for first in map(chr, range(32, 127))
        for rest in ("", "--", "-ß")
    ]
    lines_df = create_literal_df(spark, [(line,) for line in lines], record(line=TEXT))
    tokenized_df = lines_df.select(
        "line",
        LineSimilarityConfig().words("line"),
        fuzzy_lines._has_word(lines_df.line),
    )
    for line, tokens, has_word in tokenized_df.collect():
        assert tokens == regex.findall(r"水|[^\W水]+", line.lower())
        assert has_word == any(map(str.isalnum, line))


def test_simhash_recall_is_at_least_90_percent_at_threshold_and_99_for_closer_pairs(
    spark,
):
    rng, lines = random.Random(3), []
    for edit_percent in (20, 10):
        for i in range(600):
            original = words((edit_percent, i), rng.choice([10, 20, 40, 80, 300]))
            lines += [
                original,
                apply_random_edits(original, len(original) * edit_percent // 100, rng),
            ]
    removed_df = remove_repeated_lines(
        documents(spark, enumerate(map(" ".join, lines)))
    ).filter("n_removed = 1")
    removed_counts = collect_multiset(
        removed_df.selectExpr("doc_id div 1200", "doc_id % 2"), "*"
    )
    assert removed_counts.keys() == {(0, 1), (1, 1)}
    assert removed_counts[0, 1] >= 0.9 * 600 and removed_counts[1, 1] >= 0.99 * 600


def test_query_removes_all_exact_duplicates_and_nearly_all_near_duplicates(
    spark, data_dir
):
    input_df = read_input(spark, data_dir, "documents").select("doc_id", "text")
    seen = set()
    exact_counts = Counter()
    for doc_id, text in sorted(input_df.collect()):
        for line in filter(
            None,
            (tuple(regex.findall(r"\w+", line.lower())) for line in text.split("\n")),
        ):
            exact_counts[doc_id] += line in seen
            seen.add(line)
    query_counts, exhaustive_counts = (
        Counter(dict(deduped_df.select("doc_id", "n_removed").collect()))
        for deduped_df in (
            fuzzy_line_dedup(spark, data_dir),
            remove_repeated_lines(input_df, EXHAUSTIVE),
        )
    )
    assert exact_counts <= query_counts <= exhaustive_counts
    assert (
        (query_counts - exact_counts).total()
        >= 0.95 * (exhaustive_counts - exact_counts).total()
        > 100
    )


def test_small_vocabulary_lines_produce_few_candidate_pairs(spark, monkeypatch):
    def similar_spy(texts, similarity, candidates):
        candidate_counts.append(candidates.count())
        return original_similar(texts, similarity, candidates)

    rng = random.Random(4)
    candidate_counts = []
    original_similar = fuzzy_lines._similar
    monkeypatch.setattr(fuzzy_lines, "_similar", similar_spy)
    lines = [" ".join(rng.choices("0123456789", k=20)) for _ in range(2000)]
    deduped_df = remove_repeated_lines(
        documents(spark, enumerate([*lines, f"{lines[0]} 7"]))
    )
    assert collect_multiset(deduped_df.filter("n_removed = 1"), "doc_id") == Counter(
        [(2000,)]
    )
    assert sum(candidate_counts) < 2000


def test_detects_near_duplicates_of_very_long_and_cjk_lines(spark):
    long_line = words("huge", 100_000)
    cjk_line = "".join(map(chr, range(0x4E00, 0x4E3C)))
    lines = [
        " ".join(long_line),
        cjk_line,
        " ".join(apply_random_edits(long_line, 1000, random.Random(6))),
        cjk_line.replace("\u4e10", "水"),
    ]
    deduped_df = remove_repeated_lines(documents(spark, enumerate(lines)))
    assert collect_multiset(deduped_df.filter("n_removed = 1"), "doc_id") == Counter(
        [(2,), (3,)]
    )


def test_detects_near_duplicates_with_scattered_edits_in_long_lines(spark):
    originals = [words(size, size) for size in (2100, 4200, 6200)]
    variants = [
        [
            word if position % 20 else f"edit{position}"
            for position, word in enumerate(line)
        ]
        for line in originals
    ]
    deduped_df = remove_repeated_lines(
        documents(spark, enumerate(map(" ".join, originals + variants)))
    )
    assert {row.doc_id for row in deduped_df.filter("n_removed = 1").collect()} == {
        3,
        4,
        5,
    }


def test_groups_match_brute_force_with_large_buckets(strained):
    rng, similarity = random.Random(2), EXHAUSTIVE
    variants = (
        " ".join(
            word if rng.random() > 0.15 else rng.choice(["x", "y z"])
            for word in words(i % 6, 10)
        )
        for i in range(110)
    )
    lines = list(dict.fromkeys(variants))
    tokenized = [line.split() for line in lines]
    edges = [
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if 5 * edit_distance(tokenized[i], tokenized[j])
        <= max(len(tokenized[i]), len(tokenized[j]))
    ]
    representative_ids = set(reference_component_labels(len(lines), edges))
    deduped_df = remove_repeated_lines(
        documents(strained, enumerate(lines)), similarity
    )
    assert {
        row.doc_id for row in deduped_df.filter("text != ''").collect()
    } == representative_ids
    assert 6 < len(representative_ids) < len(lines) - 20


@pytest.mark.parametrize(
    "similarity", [EXHAUSTIVE, LineSimilarityConfig(40, signature=None)]
)
def test_exhaustive_groups_match_brute_force(spark, similarity):
    rng, max_edit_percent, lines = random.Random(5), 100 - similarity.min_percent, []
    for i in range(90):
        original = words(i, 1 + i % 30, "ab" if i < 60 else "a")
        variant = list(original)
        for _ in range(len(original) * max_edit_percent // 100 + rng.randint(0, 1)):
            position, (n_deleted, n_inserted) = rng.randrange(len(variant)), rng.choice(
                [(1, 1), (1, 0), (0, 1)]
            )
            variant[position : position + n_deleted] = words(rng.random(), n_inserted)
        lines += [original, variant or original]
    lines += [
        [*words("shared", 7), *words(("own", i // 2), 2), str(i)] for i in range(70)
    ]
    edges = [
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if 100 * edit_distance(lines[i], lines[j])
        <= max_edit_percent * max(len(lines[i]), len(lines[j]))
    ]
    deduped_df = remove_repeated_lines(
        documents(spark, enumerate(map(" ".join, lines))), similarity
    )
    assert {row.doc_id for row in deduped_df.filter("text != ''").collect()} == set(
        reference_component_labels(len(lines), edges)
    )


def test_removes_exact_and_near_duplicates_and_preserves_other_lines_and_edge_cases(
    spark,
):
    long_line = generate_text("very long line", 5000)
    before_and_after = {
        1: (
            "All rights reserved.\n\n---\nOwn line\nAll rights reserved.",
            "All rights reserved.\n\n---\nOwn line",
        ),
        2: ("ALL  RIGHTS, RESERVED!\r\n\n---\nAnother line\n", "\n---\nAnother line\n"),
        3: ("reserved rights all", "reserved rights all"),
        4: ("Own line", ""),
        5: (long_line, long_line),
        6: (f"{long_line} {long_line[:long_line.index(' ')]}", ""),
    }
    rows = [(doc_id, before) for doc_id, (before, _) in before_and_after.items()]
    deduped_df = remove_repeated_lines(
        documents(
            spark, rows + EDGE_CASE_DOCUMENTS, "row", "lines", "node", "n_removed"
        )
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "row",
        "lines",
        "node",
        "n_removed",
        "n_lines",
    ]
    results = deduped_df.collect()
    expected = [(doc_id, after) for doc_id, (_, after) in before_and_after.items()]
    assert Counter((row.doc_id, row.text) for row in results) == Counter(
        expected + EDGE_CASE_DOCUMENTS
    )
    counts = {row.doc_id: (row.n_lines, row.n_removed) for row in results}
    assert [counts[doc_id] for doc_id in (1, 4, 9001, 9003)] == [
        (3, 1),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


def test_detects_long_lines_differing_by_one_word(spark):
    originals = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(100)]
    variants = [
        (100 + doc_id, f"changed {line.partition(' ')[2]}")
        for doc_id, line in originals
    ]
    removed_ids = collect_multiset(
        remove_repeated_lines(documents(spark, originals + variants)).filter(
            "n_removed = 1"
        ),
        "doc_id",
    )
    assert min(removed_ids) >= (100,)
    assert len(removed_ids) == 100


@pytest.mark.parametrize(
    "similarity, recall", [(EXHAUSTIVE, 1), (LineSimilarityConfig(), 0.98)]
)
def test_detects_substitution_at_any_position_when_line_length_allows_an_edit(
    spark, similarity, recall
):
    originals = [words(f"line of {size}", size) for size in (*range(1, 20), 33, 50)]
    variants = [
        [*line[:position], "changed", *line[position + 1 :]]
        for line in originals
        for position in range(len(line))
    ]
    lines = originals + variants
    deduped_df = remove_repeated_lines(
        documents(spark, enumerate(map(" ".join, lines))), similarity
    )
    removed_ids = {row.doc_id for row in deduped_df.filter("n_removed = 1").collect()}
    near_duplicate_ids = {
        doc_id
        for doc_id in range(len(originals), len(lines))
        if len(lines[doc_id]) >= 5
    }
    assert removed_ids <= near_duplicate_ids and len(removed_ids) >= recall * len(
        near_duplicate_ids
    )


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_lines(no_documents).isEmpty()
