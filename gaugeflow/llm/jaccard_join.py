"""Exact Jaccard self-join on word shingles, using vertical partitioning.

Shingles are sorted globally by ascending frequency and the ordering is split into fragments, following Rong et al.,
"Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017). Each text is split into one
segment per fragment. A pair's overlap is counted per fragment and then summed.

Prefix filtering skips pairs that can no longer reach the threshold at their first common shingle, and has no false
negatives. Identical texts are deduplicated first. Shingles are compared by 57 bits of their hash.
"""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import with_columns_no_pushdown, temporary_table
from gaugeflow.llm.linking import find_linked_components
from gaugeflow.llm.shingle_order import order_shingles_by_frequency
from gaugeflow.llm.steps import (
    content_hash,
    select_id_and_text,
    eager_shuffle_cleanup,
    store,
    text_or_empty,
    wrap_rows,
)
from gaugeflow.relational.skew import lookup_join, tiled_pair_join


@dataclass(frozen=True)
class ShingleSimilarityConfig:
    """Settings for linking texts whose `n_words`-word shingle sets have a Jaccard similarity of at least `min_percent`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `n_words` forms a single shingle,
    and a text without words is never linked. Each task holds the shingles of about `block_bytes` of text at a time
    and sends their counts to at most `fan_out` other tasks. Neither setting affects the result.
    """

    n_words: int = 5
    min_percent: int = 75
    block_bytes: int = 4 << 20
    fan_out: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.n_words, self.block_bytes, self.fan_out - 1) < 1
            or not 1 <= self.min_percent <= 100
        ):
            raise ValueError(
                f"{self} needs positive sizes, a fan-out of 2 or more and a percentage"
            )


def _shingle_distinct_texts(
    documents: DataFrame, similarity: ShingleSimilarityConfig
) -> DataFrame:
    """Apply `order_shingles_by_frequency` to each distinct text, keeping its content hash (`address`) and smallest id."""
    texts = (
        select_id_and_text(documents)
        .groupBy(content_hash(F.col("text")).alias("address"))
        .agg(F.min("doc_id").alias("first_id"), F.first("text").alias("text"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    with eager_shuffle_cleanup(documents.sparkSession), temporary_table(
        texts
    ) as materialized_texts:
        return store(
            order_shingles_by_frequency(materialized_texts, **asdict(similarity))
        )


def _build_prefix_index(texts: DataFrame, percent: int) -> DataFrame:
    """Index each text by its prefix: the shingles that could be the first it shares with a linked text.

    A link requires an overlap of percent / (100 + percent) of the two set sizes combined, all of it at or after that
    shingle. This gives `reach`, the upper bound on the size of the other text.
    """
    linkable = with_columns_no_pushdown(
        texts.filter(F.size("segments") > 0), shared=F.flatten("segments.shingles")
    )
    prefix_expr = (
        f"slice(shared, 1, int(size(shared) - ({percent} * size + 99) div 100 + 1))"
    )
    entries = linkable.selectExpr(
        "node", "rank", "size", "size(shared) AS n_shared", f"posexplode({prefix_expr})"
    )
    max_size_expr = f"(n_shared - pos) * {100 + percent}L div {percent} - size AS reach"
    return entries.selectExpr("col AS bucket", "node", "rank", "size", max_size_expr)


def _links(texts: DataFrame, percent: int, candidates: DataFrame) -> DataFrame:
    """Return the candidates (pivot, node) whose summed overlaps meet the threshold, with `n_common` and `n_union`."""
    segments = texts.select("node", "size", F.inline("segments"))
    pivot_segments = lookup_join(
        candidates,
        segments.toDF("pivot", "pivot_size", "fragment", "others"),
        ["pivot"],
    )
    return (
        pivot_segments.join(segments, ["node", "fragment"])
        .groupBy(
            "pivot", "node", (F.col("pivot_size") + F.col("size")).alias("both_sizes")
        )
        .agg(F.sum(F.size(F.array_intersect("shingles", "others"))).alias("n_common"))
        .selectExpr("pivot", "node", "n_common", "both_sizes - n_common AS n_union")
        .filter(f"100 * n_common >= {percent} * n_union")
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: ShingleSimilarityConfig = ShingleSimilarityConfig(),
) -> DataFrame:
    """Return each similar pair of distinct texts once, as `doc_id`, `other_id`, `n_common` and `n_union`.

    A text is identified by the smallest id among its rows, or by null if none has an id. The output is quadratic in
    the size of a near-duplicate group; `assign_similarity_groups` finds the groups without enumerating all pairs.
    """
    texts = _shingle_distinct_texts(documents, similarity)
    entries = store(_build_prefix_index(texts, similarity.min_percent))
    other_entries = entries.select(
        "bucket", F.struct("node", "size", "reach").alias("other")
    )
    bucket_pairs = tiled_pair_join(entries, other_entries, ["bucket"]).filter(
        "other.node < node AND other.size <= reach"
    )
    candidates = store(
        bucket_pairs.filter("size <= other.reach")
        .select(F.col("other.node").alias("pivot"), "node")
        .distinct()
    )
    links = store(_links(texts, similarity.min_percent, candidates))
    ids = texts.select("node", "first_id")
    links_with_ids = lookup_join(links, ids.toDF("pivot", "pivot_id"), ["pivot"]).join(
        ids, "node"
    )
    sorted_ids = F.sort_array(F.array("pivot_id", "first_id"))
    return links_with_ids.select(
        sorted_ids[0].alias("doc_id"),
        sorted_ids[1].alias("other_id"),
        "n_common",
        "n_union",
    )


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        content_hash(text_or_empty()).alias("address"),
    )


def _with_representatives(
    documents: DataFrame, similarity: ShingleSimilarityConfig
) -> DataFrame:
    """Return each row's `document` key, its shingle set `size` and the key of its group's `representative`."""
    texts = _shingle_distinct_texts(documents, similarity)
    percent = similarity.min_percent
    components = find_linked_components(
        _build_prefix_index(texts, percent), partial(_links, texts, percent)
    )
    text_key = F.struct(F.col("first_id").alias("doc_id"), "address")
    members = store(
        components.join(texts.select("node", "first_id", "address"), "node")
    )
    representatives = members.groupBy("component").agg(
        F.min_by(text_key, F.struct(F.isnull("first_id"), text_key)).alias("first")
    )
    linked_nodes = lookup_join(members, store(representatives), ["component"]).select(
        "node", "first"
    )
    first_key = F.coalesce("first", text_key).alias("first")
    by_text = store(
        texts.join(linked_nodes, "node", "left").select("address", "size", first_key)
    )
    rows = store(documents.select(_document_key().alias("document"))).select(
        "document", "document.address"
    )
    representative = F.when(F.col("size") > 0, F.col("first")).otherwise(
        F.col("document")
    )
    return lookup_join(rows, by_text, ["address"]).select(
        "document", "size", representative.alias("representative")
    )


def assign_similarity_groups(
    documents: DataFrame,
    similarity: ShingleSimilarityConfig = ShingleSimilarityConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Texts are never truncated. A row whose text is null or has no words forms its own group. Rows that share an id
    are compared like any others, and duplicate rows are all returned. `component_id` is null only if every id in
    the group is null. Other columns are ignored, and empty input produces empty output.
    """
    return _with_representatives(documents, similarity).selectExpr(
        "document.doc_id", "size AS n_shingles", "representative.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: ShingleSimilarityConfig = ShingleSimilarityConfig(),
) -> DataFrame:
    """Keep the row with the smallest id in each group from `assign_similarity_groups`, preserving all columns.

    Ties on id are broken by the text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    assignments = _with_representatives(documents, similarity)
    representatives = store(
        assignments.filter("document = representative").select("document")
    )
    rows = wrap_rows(documents, document=_document_key()).join(
        representatives, "document", "left_semi"
    )
    return rows.dropDuplicates(["document"]).select("row.*")
