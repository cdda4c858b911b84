"""Rule-based quality filtering with adaptive limits per language and source, using only DataFrame operations.

Each signal is summarised per language and source in a quantile sketch, a histogram with logarithmic buckets as in
Masson et al., "DDSketch" (2019). Sketches are merged by summing counts across tasks, sources or crawls, so the
quantiles do not depend on partitioning. A document is kept if all its signals fall within outlier fences around its
group's median. Unlike fixed percentile cutoffs, fences reject nothing from a group that has no outliers.

The quartiles of a mostly-zero signal show no spread, so the spread is also estimated from the tails of the sketch.
Extreme outliers are excluded from the tails, since they would otherwise widen the fences meant to reject them. A few
stray symbols or repeats do not indicate low quality, so each fence also includes an allowance for them, scaled by
the group's median document size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.execution import with_columns_no_pushdown
from gaugeflow.functions.arrays import bind
from gaugeflow.llm.steps import store, unwrap_rows, text_or_empty, wrap_rows
from gaugeflow.relational.rows import union_all
from gaugeflow.relational.skew import lookup_join

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5

# Ratio between a bucket's bounds (gives quantiles within 1% relative error), and the sentinel bucket for zero.
_BUCKET_RATIO = 1.02
_ZERO_BUCKET = -(1 << 20)

# Fraction of values in each tail, and the tail's distance from the median in quartile spreads for a normal distribution.
_TAIL_FRACTION = 0.01
_TAIL_SPREADS = 3.45


@dataclass(frozen=True)
class QualitySignal:
    """A quality signal, defined as the ratio of two metrics: `amount` / `per`.

    `min_spread` is the lower bound on the spread used to detect extreme outliers. `allowance` is the extra `amount`
    tolerated in a median-sized document, beyond what its group's spread allows.
    """

    name: str
    amount: str
    per: str
    min_spread: float
    may_be_too_low: bool = False
    allowance: int = 0


QUALITY_SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", 0.4, may_be_too_low=True, allowance=40
    ),
    QualitySignal("symbols", "n_symbols", "word_chars", 0.005, allowance=20),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.025, allowance=40),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", 0.06, allowance=2),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.03, allowance=20),
)


@dataclass(frozen=True)
class QualityRules:
    """Two global base rules, plus per-group outlier fences at `fence_spreads` times the spread from the median.

    The spread is the median-to-quartile distance or the estimate from the tail on that side, whichever is larger.
    A source with fewer than `min_documents` in a language falls back to that language's limits, and a language with
    too few documents falls back to the corpus-wide limits.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    fence_spreads: float = 7.0
    min_documents: int = 50
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. N-grams are compared by 64-bit hash."""

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + offset) for offset in range(_WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_entries, index - 1)
            next_entry = F.get(sorted_entries, index + 1)
            return (entry["hash"] == prev_entry["hash"]) | (
                entry["hash"] == next_entry["hash"]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: F.get(starts, index + 1) - start
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_WINDOW_WORDS))
        )

    def count_from_hashes(ngram_hashes: Column) -> Column:
        entries = F.transform(
            ngram_hashes,
            lambda ngram_hash, start: F.struct(
                ngram_hash.alias("hash"), start.alias("start")
            ),
        )
        has_duplicates = F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes)
        return F.when(
            has_duplicates,
            bind(
                bind(F.sort_array(entries), find_duplicate_starts), count_covered_words
            ),
        ).otherwise(0)

    ngram_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), hash_ngram
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, bind(ngram_hashes, count_from_hashes)
    ).otherwise(0)


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Add METRIC_COLUMNS, computed over the full text without a shuffle. All are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. Blank lines are ignored, and
    `n_dup_lines` counts lines that duplicate an earlier one. `n_repeat_words` counts words in a repeated 5-gram.
    """
    tokenized = with_columns_no_pushdown(
        wrap_rows(documents, text=text_or_empty()),
        words=F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    return unwrap_rows(
        tokenized, **{name: metric.cast("long") for name, metric in metrics.items()}
    )


def sketch_signals(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build quantile sketches over documents with at least one word: a count `n` per (lang, source, signal, bucket).

    Each signal's denominator is also sketched, under its own column name.
    """

    def to_bucket(name: str, value: Column) -> Column:
        bucket = F.round(F.ln(value) / math.log(_BUCKET_RATIO)).cast("int")
        return F.struct(
            F.lit(name).alias("signal"),
            F.coalesce(bucket, F.lit(_ZERO_BUCKET)).alias("bucket"),
        )

    values = {signal.per: F.col(signal.per) for signal in rules.signals}
    values |= {
        signal.name: F.col(signal.amount) / F.col(signal.per)
        for signal in rules.signals
    }
    exploded_buckets = F.inline(F.array(*map(to_bucket, values, values.values())))
    buckets = metrics_df.filter("n_words > 0").select(
        "lang", "source", exploded_buckets
    )
    return buckets.groupBy(*buckets.columns).agg(F.count("*").alias("n"))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the sketches of several corpora. The result is identical to sketching all their documents at once."""
    return (
        union_all(*sketches)
        .groupBy("lang", "source", "signal", "bucket")
        .agg(F.sum("n").alias("n"))
    )


def _scope_key(*values: Column) -> Column:
    """Return a null-safe, fixed-width hash key for a (language, source) pair, a language, or the whole corpus."""
    return F.xxhash64(
        F.to_json(F.array(F.lit("scope"), *(value.cast("string") for value in values)))
    )


def _with_inlier_counts(cumulative_counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Add `usual_up_to` and `usual_total`: each sketch's cumulative and total counts, excluding extreme outliers."""
    sketch_window = Window.partitionBy("scope", "signal")

    def quantile(q: float) -> Column:
        is_reached = F.col("up_to") >= q * F.col("total")
        return F.pow(
            _BUCKET_RATIO,
            F.min(F.when(is_reached, F.col("bucket"))).over(sketch_window),
        )

    min_spread = F.coalesce(
        *(
            F.when(F.col("signal") == signal.name, signal.min_spread)
            for signal in rules.signals
        )
    )
    deviation = F.pow(_BUCKET_RATIO, "bucket") - quantile(0.5)
    spread = F.abs(
        F.when(deviation < 0, quantile(0.25)).otherwise(quantile(0.75)) - quantile(0.5)
    )
    inlier_count = F.when(
        F.abs(deviation) <= rules.fence_spreads * F.greatest(spread, min_spread),
        F.col("n"),
    )
    return cumulative_counts.withColumn("usual", inlier_count).withColumns(
        {
            "usual_up_to": F.sum("usual").over(sketch_window.orderBy("bucket")),
            "usual_total": F.sum("usual").over(sketch_window),
        }
    )


def compute_adaptive_limits(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute `limits`, the `low` and `high` bounds of each signal, per (lang, source) from materialized sketches."""
    lang, source = F.col("lang"), F.col("source")
    scopes = F.posexplode(
        F.array(_scope_key(), _scope_key(lang), _scope_key(lang, source))
    ).alias("detail", "scope")
    merged = (
        sketches.select("*", scopes)
        .groupBy("scope", "signal", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    sketch_window = Window.partitionBy("scope", "signal")
    cumulative_counts = merged.withColumns(
        {
            "up_to": F.sum("n").over(sketch_window.orderBy("bucket")),
            "total": F.sum("n").over(sketch_window),
        }
    )
    cumulative_counts = _with_inlier_counts(cumulative_counts, rules)

    def compute_fences(signal: QualitySignal) -> Column:
        def quantile(q: float, col_prefix: str = "", name: str = signal.name) -> Column:
            is_reached = (F.col("signal") == name) & (
                F.col(f"{col_prefix}up_to") >= q * F.col(f"{col_prefix}total")
            )
            return F.pow(_BUCKET_RATIO, F.min(F.when(is_reached, F.col("bucket"))))

        def margin(quartile: float, tail: float) -> Column:
            tail_spread = (
                F.abs(quantile(tail, "usual_") - quantile(0.5)) / _TAIL_SPREADS
            )
            spread = F.greatest(F.abs(quantile(quartile) - quantile(0.5)), tail_spread)
            return rules.fence_spreads * spread + signal.allowance / quantile(
                0.5, name=signal.per
            )

        low = (
            quantile(0.5) - margin(0.25, _TAIL_FRACTION)
            if signal.may_be_too_low
            else F.lit(0.0)
        )
        return F.struct(
            low.alias("low"),
            (quantile(0.5) + margin(0.75, 1 - _TAIL_FRACTION)).alias("high"),
        ).alias(signal.name)

    limits = F.struct(*map(compute_fences, rules.signals)).alias("limits")
    limits_by_scope = store(
        cumulative_counts.groupBy("scope").agg(F.max("total").alias("total"), limits)
    )
    candidate_scopes = sketches.select("lang", "source").distinct().select("*", scopes)
    return (
        lookup_join(
            candidate_scopes,
            limits_by_scope,
            ["scope"],
            at_most=limits_by_scope.count(),
        )
        .filter((F.col("total") >= rules.min_documents) | (F.col("detail") == 0))
        .groupBy("lang", "source")
        .agg(F.max_by("limits", "detail").alias("limits"))
    )


def apply_limits(
    metrics_df: DataFrame, limits: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `base_failed`, `outside` (the signals that are out of bounds) and `kept` (true if both checks pass).

    The limits may come from another corpus. Groups without limits are checked against the base rules only.
    """
    limits_by_scope = store(
        limits.select(
            _scope_key(F.col("lang"), F.col("source")).alias("scope"), "limits"
        )
    )
    rows = wrap_rows(metrics_df, scope=_scope_key(F.col("lang"), F.col("source")))
    rows = lookup_join(
        rows,
        limits_by_scope,
        ["scope"],
        "left",
        limits_by_scope.count(),
        salt_by=["row.doc_id", "row.word_chars"],
    )
    row = F.col("row")

    def flag_outlier(signal: QualitySignal) -> Column:
        value = F.try_divide(row[signal.amount], row[signal.per])
        fences = F.col("limits")[signal.name]
        return F.when(~value.between(fences["low"], fences["high"]), signal.name)

    too_repetitive = (
        100 * row["n_repeat_words"] > rules.max_repeat_percent * row["n_words"]
    )
    base_failed = (row["n_words"] < rules.min_words) | too_repetitive
    failed_signals = F.array_compact(F.array(*map(flag_outlier, rules.signals)))
    return unwrap_rows(
        rows,
        base_failed=base_failed,
        kept=~base_failed & (F.size(failed_signals) == 0),
        outside=failed_signals,
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return doc_id, lang, source, METRIC_COLUMNS and the `apply_limits` columns, with limits fitted on all rows.

    Text is scanned once. Null or empty text fails the base rules. A null language or source forms its own group,
    and limits are inclusive. Duplicate rows are all counted and returned. Other columns are ignored, and empty input
    gives an empty result.
    """
    key_cols = [
        F.col("doc_id").cast("long"),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
    ]
    metrics_df = store(
        compute_text_metrics(documents.select(*key_cols, "text")).drop("text")
    )
    return apply_limits(
        metrics_df,
        compute_adaptive_limits(store(sketch_signals(metrics_df, rules)), rules),
        rules,
    )
