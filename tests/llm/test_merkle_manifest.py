from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.merkle_manifest import (
    TreeShape,
    folded_root,
    open_manifest,
    publish_manifest,
)
from gaugeflow.llm.queries import verify_copies
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import LONG, TEXT, record
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, collect_multiset
from tests.llm.merkle import reference_verified_copies

ROWS_SCHEMA = record(doc_id=LONG, source=TEXT, lang=TEXT, n_chars=LONG, text=TEXT)


def test_edge_case_proofs_match_reference_and_tampered_copies_fail_verification(spark):
    source_sizes = {None: 4, "": 1, "b": 9, "é": 10, "￿": 2, "😀": 3, "-": 1}
    rows = [
        (7 - n, source, None, n, f"text {n}")
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    rows += [(doc_id, "odd", "en", None, text) for doc_id, text in EDGE_CASE_DOCUMENTS]
    input_df = create_literal_df(spark, rows, ROWS_SCHEMA).withColumns(
        dict.fromkeys(["leaf", "tree", "one", "note"], F.lit(0))
    )
    # Deliberately tamper with the copies.
    result_df = verify_copies(
        input_df.withColumn("copied_text", F.replace("text", F.lit("t 1")))
    )
    assert collect_multiset(result_df, "*") == Counter(
        reference_verified_copies(
            rows, [row[-1] and row[-1].replace("t 1", "") for row in rows]
        )
    )
    assert result_df.filter("NOT verified").count() == 5


@pytest.mark.parametrize("shape", [TreeShape(2, 3), TreeShape(3, 2)])
def test_large_source_is_built_and_proved_per_subtree_fetching_only_missing_nodes(
    strained, tmp_path, shape
):
    rows = [
        (n, "large" if n < 82 else f"small {n % 11}", "en", 1, str(n))
        for n in range(120)
    ]
    publish_manifest(
        create_literal_df(strained, rows, ROWS_SCHEMA), str(tmp_path), shape=shape
    )
    manifest = open_manifest(strained, str(tmp_path))
    expected = reference_verified_copies(rows, [row[-1] for row in rows], shape.arity)
    for stride in (1, 7):
        proofs_df = manifest.prove(manifest.leaves.filter(f"doc_id % {stride} = 0"))
        actual = collect_multiset(
            proofs_df,
            "doc_id",
            "leaf",
            "subroot",
            "root",
            folded_root(F.col("leaf"), F.col("proof")),
        )
        assert actual == Counter(
            (*row[:4], row[3]) for row in expected if row[0] % stride == 0
        )
    full_subtree_df = manifest.leaves.filter(f"ordinal < {shape.leaves_per_task}")
    fetched_nodes = manifest.fetched_nodes(full_subtree_df).filter("tree = 0").collect()
    assert min(node.level for node in fetched_nodes) == shape.levels_per_task
    assert (
        max(Counter(node.level for node in fetched_nodes).values()) == shape.arity - 1
    )


def test_multiproof_has_no_redundant_nodes():
    assert sorted(TreeShape(3).missing_nodes({0, 1, 9}, 11)) == [
        (0, 2),
        (0, 10),
        (1, 1),
        (1, 2),
    ]
    assert list(TreeShape(3).missing_nodes(range(11), 11)) == []


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_single_leaf_is_root_and_empty_input_returns_no_proofs(spark, rows):
    result_df = verify_copies(
        create_literal_df(spark, rows, ROWS_SCHEMA).withColumn(
            "copied_text", F.col("text")
        )
    )
    assert collect_multiset(result_df, "*") == Counter(
        reference_verified_copies(rows, [None])
    )
