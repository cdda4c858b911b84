"""Remove exact and near-duplicate lines across a corpus, using only DataFrame operations.

1. Deduplicate identical lines, starting with a map-side aggregation.
2. Normalise each distinct line to lowercase words and compute a SimHash signature of its word bigrams.
3. Treat lines as candidates if their signatures match on a whole pigeonhole block. This shuffles only ids and
   blocks; the words are read again only for lines that have a candidate.
4. Link candidate pairs whose word-level edit similarity meets the threshold. A prefilter on the Hamming distances
   of two bitmaps rejects most dissimilar pairs and has no false negatives.
5. Keep the first occurrence in each connected component.
"""

import re
import string
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.execution import (
    with_columns_no_pushdown,
    write_with_metrics,
    with_settings,
)
from gaugeflow.functions.arrays import bind
from gaugeflow.llm.linking import DataFrameTransform, find_linked_components
from gaugeflow.llm.simhash import SimHashConfig
from gaugeflow.llm.steps import (
    passing_steps,
    store,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from gaugeflow.llm.word_edits import is_within_edit_distance
from gaugeflow.relational.rows import union_all
from gaugeflow.relational.skew import (
    HotKeys,
    fits_broadcast,
    lookup_join,
    get_max_rows_per_task,
)

# Thai, Lao, Burmese, Khmer, kana and Chinese characters are written without spaces, so each counts as a word.
_UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
# Java compiles individually listed characters into a lookup table, which is faster than ranges.
_LATIN_1_IN_WORDS = "".join(
    char for char in map(chr, range(256)) if char.islower() or char.isdecimal()
)
_ASCII_BETWEEN_WORDS = re.escape(string.punctuation.replace("_", " "))
# Matches a non-word character or a character from an unspaced script, plus any trailing punctuation and spaces.
# The leading character class is the cheapest check and rejects most characters.
_WORD_BREAK = rf"(?U)[^{_LATIN_1_IN_WORDS} ](?:(?<!\w)|(?<=([{_UNSPACED}])))[{_ASCII_BETWEEN_WORDS}]*"
_LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"

# Bigrams of at most this many bytes, such as "of the", are too common to distinguish lines.
_SHORT_PAIR_BYTES = 7

# The sampling rate is set so that a block at the per-task row limit has about this many lines in the sample.
_SAMPLED_OF_HOT_BLOCK = 1000

# Names of the long columns that make up a line's word and bigram bitmaps.
_WORD_BITMAP = [f"word_bits_{i}" for i in range(8)]
_PAIR_BITMAP = [f"pair_bits_{i}" for i in range(4)]

# Intermediate tables hold hashes, for which Parquet would build dictionaries only to fall back to plain encoding.
_WITHOUT_DICTIONARIES = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Settings for line matching. Two lines are linked if at least `min_percent` of the longer one's words need no edit.

    The default `signature` has 90% recall for pairs at exactly 80% similarity, and nearly full recall above that.
    With None, lines are bucketed by every bigram, which misses no links but is quadratic; use it to measure recall.
    `fold_digits` treats all numbers as equal, which matches dated boilerplate but also the rows of numeric tables.
    """

    min_percent: int = 80
    signature: SimHashConfig | None = SimHashConfig()
    fold_digits: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.min_percent <= 100:
            raise ValueError(f"{self} needs a percentage")

    def words(self, line: str) -> Column:
        normalised = (
            F.regexp_replace(F.lower(line), "[0-9]+", "0")
            if self.fold_digits
            else F.lower(line)
        )
        return F.array_remove(
            F.split(F.regexp_replace(normalised, _WORD_BREAK, " $1 "), " "), ""
        )

    def allowed_edits(self, size: str, other_size: str) -> Column:
        return F.expr(
            f"int(greatest({size}, {other_size}) * {100 - self.min_percent}L div 100)"
        )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("content"))


def _has_word(line: Column) -> Column:
    """Check whether a line contains a letter or digit.

    Most lines start with a letter, so the range checks usually avoid decoding the line for the regex.
    """
    return (
        line.between("A", "Z") | line.between("a", "z") | line.rlike(_LETTER_OR_DIGIT)
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    # Compute the key in a separate select; alongside posexplode, the whole text would be rehashed for every line.
    keyed = documents.select(
        _document_key().alias("document"), text_or_empty().alias("text")
    )
    lines = keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(_has_word(F.col("line"))).withColumn("node", F.xxhash64("line"))


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _bigram_hashes(words: Column) -> Column:
    """Hash each word bigram, treating the line boundaries as words. Short bigrams are extended to trigrams."""

    def hash_bigram(word: Column, index: Column) -> Column:
        next_word = F.get(words, index)
        is_short = F.octet_length(word) + F.octet_length(next_word) <= _SHORT_PAIR_BYTES
        return F.xxhash64(word, next_word, F.when(is_short, F.get(words, index + 1)))

    return F.transform(F.array_prepend(words, ""), hash_bigram)


def _assign_lsh_buckets(
    lines: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return a (bucket, node) row for each signature block of each line. `lines` must be distinct."""
    # One edit changes up to three bigram hashes, so if a third of the words may be edited, only unigrams are
    # guaranteed to overlap.
    features = bind(
        similarity.words("line"),
        _bigram_hashes if similarity.min_percent > 66 else _word_hashes,
    )
    line_features = lines.select("node", F.array_distinct(features).alias("features"))
    if similarity.signature is None:
        return line_features.select(
            F.explode_outer("features").alias("bucket"), "node"
        ).dropna()
    signatures = similarity.signature.sign(line_features, "features")
    return signatures.select(
        F.shiftrightunsigned(F.xxhash64("block", "signs"), 16).alias("bucket"), "node"
    )


def _find_first_occurrences(occurrences: DataFrame, stride: int) -> DataFrame:
    """Return the `first` position of each distinct line, keeping the `line` text for a 1-in-`stride` sample."""
    positions = occurrences.withColumn(
        "line", F.when(F.col("node") % stride == 0, F.col("line"))
    )
    first_position = F.min(F.struct("document.*", "line_no"))
    return positions.groupBy("node").agg(
        first_position.alias("first"), F.first("line").alias("line")
    )


def _find_shared_buckets(blocks: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return (bucket, node) for blocks shared by multiple lines, merging blocks with the same lines into one bucket.

    Buckets in `hot_keys` are known to be shared, so they keep their ids and their lines can be spread across tasks.
    """
    bucket = F.bit_xor("node").over(Window.partitionBy("bucket"))
    if hot_keys.table is not None:
        blocks = hot_keys.mark(blocks, "is_hot")
        salted_window = Window.partitionBy(F.expr("if(is_hot, bucket ^ node, bucket)"))
        bucket = F.when(F.col("is_hot"), F.col("bucket")).otherwise(
            F.bit_xor("node").over(salted_window)
        )
    return (
        blocks.select(bucket.alias("bucket"), "node")
        .filter("bucket != node")
        .distinct()
    )


def _compute_bitmaps(texts: DataFrame) -> DataFrame:
    """Compute each node's word count (`size`) and XOR bitmaps in which each word or bigram flips one bit."""

    def build_bitmap(hash_col: str, bitmap_cols: list[str]) -> list[Column]:
        bit_mask = f"shiftleft(1L, int({hash_col} & 63))"
        col_index = f"shiftright({hash_col}, 6) & {len(bitmap_cols) - 1}"
        return [
            F.expr(f"bit_xor(if({col_index} = {i}, {bit_mask}, 0)) AS {name}")
            for i, name in enumerate(bitmap_cols)
        ]

    words = texts.select("*", F.posexplode("words").alias("place", "word"))
    return (
        words.selectExpr(
            "node", "word", "xxhash64(word, get(words, place + 1)) AS pair"
        )
        .groupBy("node")
        .agg(
            F.count("*").alias("size"),
            *build_bitmap("word", _WORD_BITMAP),
            *build_bitmap("pair", _PAIR_BITMAP),
        )
    )


def _passes_bitmap_filter(similarity: LineSimilarityConfig) -> Column:
    """Check whether a pair's bitmap Hamming distances are consistent with the allowed number of edits.

    A substitution flips at most two word bits and four bigram bits; an insertion or deletion flips one fewer of each.
    """

    def hamming_distance(bitmap_cols: list[str]) -> Column:
        return F.expr(
            " + ".join(f"bit_count({name} ^ visitor.{name})" for name in bitmap_cols)
        )

    max_edits = similarity.allowed_edits("size", "visitor.size")
    size_diff = F.expr("abs(size - visitor.size)")
    return (hamming_distance(_WORD_BITMAP) <= 2 * max_edits - size_diff) & (
        hamming_distance(_PAIR_BITMAP) <= 4 * max_edits - size_diff
    )


def _similar(
    texts: DataFrame, similarity: LineSimilarityConfig, candidates: DataFrame
) -> DataFrame:
    candidate_nodes = candidates.select(
        F.explode(F.array("pivot", "node")).alias("node")
    )
    if fits_broadcast(candidate_nodes, 2 * candidates.count()):
        texts = texts.join(F.broadcast(candidate_nodes), "node", "left_semi")
    # Spark estimates an array column at a few bytes, so without the hint it could broadcast far too much data.
    texts = texts.hint("merge")
    # Renaming every column on both sides makes their plans identical, so both joins reuse one shuffle of the words.
    pivot_words = texts.toDF("pivot", "others")
    member_words = texts.toDF("member", "own")
    pairs = lookup_join(candidates, pivot_words, ["pivot"]).join(
        member_words, F.expr("node = member")
    )
    max_edits = similarity.allowed_edits("size(own)", "size(others)")
    return with_columns_no_pushdown(
        pairs, is_link=is_within_edit_distance(F.col("own"), F.col("others"), max_edits)
    ).filter("is_link")


def _cluster_similar_lines(
    shared: DataFrame,
    occurrences: DataFrame,
    similarity: LineSimilarityConfig,
    materialize: DataFrameTransform,
) -> DataFrame:
    """Return the `first` position and `component` of each distinct line that is linked to another."""
    candidate_nodes, n_nodes = write_with_metrics(
        materialize, shared.select("node").distinct(), "count(*)"
    )
    candidate_occurrences = lookup_join(
        occurrences,
        candidate_nodes,
        ["node"],
        "left_semi",
        n_nodes,
        salt_by=["document", "line_no"],
    )
    words = _word_hashes(similarity.words("line")).alias("words")
    lines = materialize(
        _find_first_occurrences(candidate_occurrences, stride=1).select(
            "node", "first", words
        )
    )
    texts = lines.drop("first")
    linking_cols = {
        "rank": F.col("node"),
        "reach": F.expr(f"size * 100L div {similarity.min_percent}"),
    }
    entries = materialize(shared.join(_compute_bitmaps(texts), "node")).withColumns(
        linking_cols
    )
    components = find_linked_components(
        entries, partial(_similar, texts, similarity), _passes_bitmap_filter(similarity)
    )
    return lines.join(components, "node").select("first", "component")


def _select_representative_lines(
    first_occurrences: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the line numbers to keep (`firsts`) per `document`.

    These are the first occurrences that either belong to no component or are the earliest in their component.
    """
    representatives = components.groupBy("component").agg(F.min("first").alias("first"))
    dfs_by_role = dict(enumerate([first_occurrences, components, representatives]))
    lines = union_all(
        *(
            df.select("first.*", F.lit(role).alias("role"))
            for role, df in dfs_by_role.items()
        )
    )
    distinct_lines, linked_lines, representative_lines = (
        F.collect_list(F.when(F.col("role") == role, F.col("line_no")))
        for role in dfs_by_role
    )
    # A document's lines are scattered across tasks, so map-side aggregation before the shuffle would save nothing.
    by_document = lines.repartition("doc_id", "content").groupBy("doc_id", "content")
    lines_to_keep = by_document.agg(
        F.concat(
            F.array_except(distinct_lines, linked_lines), representative_lines
        ).alias("firsts")
    )
    return lines_to_keep.select(
        F.struct("doc_id", "content").alias("document"), "firsts"
    )


def _find_lines_to_keep(
    documents: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return the numbers of the lines that are first in their group (`firsts`), for each `document` that has any."""
    spark = documents.sparkSession
    occurrences = _explode_lines(documents)
    max_rows_per_task = get_max_rows_per_task(spark)
    stride = max(max_rows_per_task // _SAMPLED_OF_HOT_BLOCK, 1)
    hot_keys = HotKeys(["bucket"])
    with with_settings(spark, _WITHOUT_DICTIONARIES), passing_steps(
        spark
    ) as materialize:
        first_occurrences, n_lines = write_with_metrics(
            materialize, _find_first_occurrences(occurrences, stride), "count(*)"
        )
        if n_lines > max_rows_per_task:
            sample = _assign_lsh_buckets(
                first_occurrences.filter("line IS NOT NULL"), similarity
            )
            hot_keys = HotKeys.by_weight(
                materialize(sample), ["bucket"], F.lit(stride), max_rows_per_task
            )
        blocks = _assign_lsh_buckets(
            occurrences.select("node", "line").dropDuplicates(["node"]), similarity
        )
        components = _cluster_similar_lines(
            materialize(_find_shared_buckets(blocks, hot_keys)),
            occurrences,
            similarity,
            materialize,
        )
        return store(_select_representative_lines(first_occurrences, components))


def remove_repeated_lines(
    documents: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Deduplicate the lines of `text` across the corpus, keeping the first occurrence in each group of similar lines.

    Returns every row and adds `n_lines` (the number of lines containing a word) and `n_removed`, overwriting columns
    of those names and preserving all others. Lines are split on line feeds; those without a letter or digit, such as
    blank lines and horizontal rules, are always kept. A null or empty text is left unchanged, and lines are never
    truncated. Occurrences are ordered by doc_id (nulls first), then text hash, then line number. Rows with the same
    id and text count as one document and get the same result. Empty input produces empty output.
    """
    rows = wrap_rows(documents, document=_document_key()).join(
        _find_lines_to_keep(documents, similarity), "document", "left"
    )
    text = F.col("row.text").cast("string")
    first_line_nos = F.coalesce("firsts", F.array())
    rows = with_columns_no_pushdown(
        rows, lines=F.split(F.coalesce(text, F.lit("")), "\n")
    )
    wordless_line_nos = F.transform(
        "lines", lambda line, line_no: F.when(~_has_word(line), line_no)
    )
    rows = with_columns_no_pushdown(
        rows,
        staying=F.sort_array(
            F.concat(first_line_nos, F.array_compact(wordless_line_nos))
        ),
    )
    deduplicated_text = F.array_join(
        F.transform("staying", lambda line_no: F.get("lines", line_no)), "\n"
    )
    n_removed = (F.size("lines") - F.size("staying")).cast("long")
    return unwrap_rows(
        rows,
        text=F.when(n_removed > 0, deduplicated_text).otherwise(text),
        n_lines=n_removed + F.size(first_line_nos),
        n_removed=n_removed,
    )
