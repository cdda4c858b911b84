"""Remove benchmark passages from training text.

Each worker builds a suffix automaton from the benchmark items and scans the documents without a shuffle. A
benchmark too large for one automaton is split into size-limited shards, each requiring one pass over the corpus.
Only the spans and item ids of matching texts are persisted between passes, never the texts themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from gaugeflow.execution import with_columns_no_pushdown, write_with_metrics
from gaugeflow.llm.batches import (
    WorkerSingleton,
    flatten_binary_column,
    limit_arrow_batches,
    iter_chunk_slices,
    offsets_to_row_indices,
    find_run_offsets,
)
from gaugeflow.llm.steps import (
    content_hash,
    store,
    unwrap_rows,
    text_or_empty,
    with_running_total,
    wrap_rows,
)
from gaugeflow.llm.suffix_automaton import SuffixAutomaton
from gaugeflow.llm.words import ASCII_NON_ALPHANUMERIC, TokenizedTexts, split_words
from gaugeflow.relational.rows import union_all
from gaugeflow.relational.skew import lookup_join
from gaugeflow.schemas import LONG, TEXT, record

Span = tuple[int, int]

_FOUND = record(
    n_words=LONG,
    n_hit=LONG,
    spans=ArrayType(record(start=LONG, end=LONG)),
    item_ids=ArrayType(TEXT),
    rest=TEXT,
)


@dataclass(frozen=True)
class ContaminationLimits:
    """Thresholds for detecting benchmark contamination.

    A match is removed if it is at least `window_words` long or covers at least `item_coverage` of its item. A
    document is contaminated if such matches cover at least `document_percent` of its words. Each automaton holds the
    items that start within one `shard_bytes` range of the benchmark, and uses about 80 times that in worker memory.
    """

    window_words: int = 13
    item_coverage: float = 1.0
    document_percent: int = 5
    shard_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shard_bytes) < 1
            or not 0 < self.item_coverage <= 1
        ):
            raise ValueError(f"{self} needs positive sizes and a coverage of at most 1")


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("item_id"), text_or_empty().alias("text"))
    items = items.withColumn(
        "n_bytes", F.octet_length("item_id") + F.octet_length("text") + 1
    )
    n_bytes = items.agg(F.sum("n_bytes")).first()[0] or 0
    shards = [items]
    if n_bytes > shard_bytes:
        with_offsets = store(
            with_running_total(items, [], ["item_id"], "n_bytes", "begin")
        )
        shards = [
            with_offsets.where(f"begin div {shard_bytes} = {shard_id}")
            for shard_id in range(-(-n_bytes // shard_bytes))
        ]
    for shard in shards:
        yield [(item.item_id, item.text) for item in shard.collect()]


def _add_span(spans: list[Span], start: int, end: int) -> None:
    """Append a span to sorted, disjoint `spans`, merging any that overlap or are adjacent to it.

    The new span must not end before any existing span.
    """
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def _find_matches(
    automaton: SuffixAutomaton, words: TokenizedTexts
) -> dict[int, tuple[list[Span], set[str]]]:
    """Return the matched word spans and item ids of each text that has a match, keyed by row index.

    An out-of-vocabulary word resets the automaton, so only sufficiently long runs of known words are scanned.
    """
    codes = np.fromiter(
        map(automaton.codes.get, words.vocabulary, repeat(-1)), np.int64
    )[words.codes]
    row_indices = offsets_to_row_indices(words.bounds)
    run_offsets = find_run_offsets(np.where(codes >= 0, row_indices, -1))
    is_candidate = (codes[run_offsets[:-1]] >= 0) & (
        np.diff(run_offsets) >= automaton.shortest_window
    )
    matches = {}
    for run_start, run_end in zip(
        run_offsets[:-1][is_candidate].tolist(), run_offsets[1:][is_candidate].tolist()
    ):
        row = int(row_indices[run_start])
        offset = run_start - int(words.bounds[row])
        for start, end, items in automaton.find_windows(
            codes[run_start:run_end].tolist()
        ):
            spans, item_ids = matches.setdefault(row, ([], set()))
            _add_span(spans, offset + start, offset + end)
            item_ids |= items
    return matches


def _remove_spans(
    text: bytes, spans: list[Span], words: TokenizedTexts, row: int
) -> str:
    first_word = words.bounds[row]
    text_start = words.text_starts[row]
    slice_starts = [
        0,
        *(words.ends[first_word + end - 1] - text_start for _, end in spans),
    ]
    slice_ends = [
        *(words.starts[first_word + start] - text_start for start, _ in spans),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(slice_starts, slice_ends)
    ).decode(errors="replace")


def _search_texts(
    automaton: SuffixAutomaton, texts: pa.Array, earlier: list[dict | None]
) -> Iterator[tuple]:
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    matches = _find_matches(automaton, words)
    for row, (n_words, previous_hits) in enumerate(
        zip(np.diff(words.bounds).tolist(), earlier)
    ):
        matched_spans, item_ids = matches.get(row, ([], set()))
        if previous_hits is not None:
            matched_spans += [
                (span["start"], span["end"]) for span in previous_hits["spans"]
            ]
            item_ids.update(previous_hits["item_ids"])
        spans = []
        for start, end in sorted(matched_spans, key=lambda span: span[1]):
            _add_span(spans, start, end)
        clean_text = (
            _remove_spans(texts[row].as_buffer().to_pybytes(), spans, words, row)
            if spans
            else None
        )
        yield n_words, sum(end - start for start, end in spans), spans, sorted(
            item_ids
        ), clean_text


def _match_and_merge_hits(
    automaton: WorkerSingleton[SuffixAutomaton], text: Column, earlier: Column
) -> Column:
    """Match `text` against one shard and merge the result with the hits from previous shards."""

    @F.arrow_udf(_FOUND)
    def search_batch(texts: pa.Array, previous_hits: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_chunk_slices(flatten_binary_column(texts)[1]):
            results += _search_texts(
                automaton.get(), texts[chunk], previous_hits[chunk].to_pylist()
            )
        return pa.array(results, to_arrow_type(_FOUND))

    return search_batch(F.coalesce(text, F.lit("")), earlier)


def _materialize_shard_hits(
    documents: DataFrame, automaton: WorkerSingleton[SuffixAutomaton]
) -> DataFrame:
    """Materialize one shard's `spans` and `item_ids` per distinct matching text, keyed by content hash (`address`)."""
    text = F.col("text")
    match_result = _match_and_merge_hits(automaton, text, F.lit(None).cast(_FOUND))
    matched = with_columns_no_pushdown(
        documents.select(text_or_empty().alias("text")), found=match_result
    ).where("found.n_hit > 0")
    hits = matched.select(
        content_hash(text).alias("address"), "found.spans", "found.item_ids"
    )
    return store(hits.dropDuplicates(["address"]))


def _join_previous_hits(documents: DataFrame, shard_hits: list[DataFrame]) -> DataFrame:
    """Wrap the documents with `wrap_rows` and add the hits from previous shards as `earlier`.

    Each shard contributes at most one row per text.
    """
    if not shard_hits:
        return wrap_rows(documents, earlier=F.lit(None).cast(_FOUND))
    aggregates = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    previous_hits = store(
        union_all(*shard_hits)
        .groupBy("address")
        .agg(F.struct(*aggregates).alias("earlier"))
    )
    # Spark cannot hash map columns, so cast the row to a string to compute the salt.
    rows = wrap_rows(
        documents,
        address=content_hash(text_or_empty()),
        draw=F.xxhash64(F.struct("*").cast("string")),
    )
    return lookup_join(rows, previous_hits, ["address"], "left", salt_by=["draw"])


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Annotate every row with its matches against `benchmark` (item_id, text) and a `clean_text` without them.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Adds `n_words`, `n_hit`,
    the matched `spans` as (start, end) word indices, the `item_ids` as sorted strings, and `contaminated`. Each span
    is removed from its first to its last character; the rest of the text is unchanged.

    Texts are never truncated. A null or empty text has no words and is left unchanged, and duplicate rows get the
    same result. An item without words matches nothing, items that share an id count as one, and a null id is
    reported as the empty string. An empty benchmark leaves all rows clean. Output columns overwrite existing columns
    of the same name, and empty input produces empty output.
    """
    limit_arrow_batches(documents.sparkSession)
    text = F.col("row.text").cast("string")
    automaton, shard_hits = None, []
    for items in _iter_benchmark_shards(benchmark, limits.shard_bytes):
        if automaton is not None:
            shard_hits.append(_materialize_shard_hits(documents, automaton))
        automaton = WorkerSingleton(
            documents.sparkSession,
            SuffixAutomaton,
            items,
            limits.window_words,
            limits.item_coverage,
        )
    rows = with_columns_no_pushdown(
        _join_previous_hits(documents, shard_hits),
        found=_match_and_merge_hits(automaton, text, F.col("earlier")),
    )
    n_hit = F.col("found.n_hit")
    return unwrap_rows(
        rows,
        **{
            name: F.col(f"found.{name}")
            for name in ("n_words", "n_hit", "spans", "item_ids")
        },
        contaminated=(n_hit > 0)
        & (100 * n_hit >= limits.document_percent * F.col("found.n_words")),
        clean_text=F.coalesce("found.rest", text),
    )


def remove_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Return the uncontaminated rows with a match-free `clean_text` and the number of words removed (`n_hit`).

    Removing a span concatenates the text on either side, which can create a new match. Modified texts are therefore
    searched again until no matches remain, and hits from all passes count towards the threshold. Edge cases are
    handled as in `decontaminate`.
    """

    def run_pass(rows: DataFrame) -> DataFrame:
        return decontaminate(rows, benchmark, limits).selectExpr(
            "row",
            "clean_text AS text",
            "greatest(n_words, all_words) AS all_words",
            "all_hit + n_hit AS all_hit",
            "n_hit > 0 AS was_cut",
        )

    def nullify_unchanged_text(rows: DataFrame) -> DataFrame:
        return rows.withColumn("text", F.when(F.col("all_hit") > 0, F.col("text")))

    rows, converged_dfs = (
        wrap_rows(documents, text=F.col("text"), all_words=F.lit(0), all_hit=F.lit(0)),
        [],
    )
    while True:
        below_threshold = run_pass(rows).where(
            f"all_hit = 0 OR 100 * all_hit < {limits.document_percent} * all_words"
        )
        rows, n_modified = write_with_metrics(
            store, nullify_unchanged_text(below_threshold), "count_if(was_cut)"
        )
        converged_dfs.append(rows.where("NOT was_cut"))
        if not n_modified:
            clean_text = F.coalesce("text", F.col("row.text").cast("string"))
            return unwrap_rows(
                union_all(*converged_dfs), n_hit=F.col("all_hit"), clean_text=clean_text
            )
        rows = rows.where("was_cut")
