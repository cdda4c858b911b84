"""Filter URLs by rules, falling back to character language models, using only DataFrame operations.

One character-level Markov model is trained on the URLs that the rules allow, and another on those they block. Each
interpolates all context lengths up to its order with Witten-Bell smoothing, so long contexts are weighted by how well
the training data supports them. The per-character log-likelihood ratio is calibrated on held-out, rule-labelled URLs.
The models are tables that are joined, never collected to the driver. URLs are deduplicated, so each counts once
regardless of how many pages share it.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.calibration import Calibration, fit_calibration
from gaugeflow.llm.steps import store, unwrap_rows, wrap_rows
from gaugeflow.relational.skew import lookup_join

_VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SCHEME_AND_HOST_PATTERN = r"(?s)\A.*?://[^/?#]*"

# Sentinels for the start and end of a URL. Occurrences inside a URL are percent-encoded before modelling.
_BEGIN, _END = "\x02", "\x03"

# Uniform base probability that the models back off to for unseen characters.
_UNIFORM_BYTE_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class UrlModelConfig:
    """Model settings. Contexts span up to `order` characters; one in `held_out` labelled URLs is used for calibration."""

    order: int = 4
    held_out: int = 5
    min_probability: float = 0.5

    def __post_init__(self) -> None:
        if self.order < 0 or self.held_out < 2:
            raise ValueError(
                f"{self} needs an order of 0 or more and must leave addresses to train on"
            )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased `host` after the first `://` and the `path` up to any query or fragment."""
    url_or_empty = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url_or_empty, _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def _normalise_url(url: Column) -> Column:
    """Return the full URL with its scheme and host ASCII-lowercased."""
    url_or_empty = F.coalesce(url.cast("string"), F.lit(""))
    return F.concat(
        _lower_ascii(F.regexp_extract(url_or_empty, _SCHEME_AND_HOST_PATTERN, 0)),
        F.regexp_replace(url_or_empty, _SCHEME_AND_HOST_PATTERN, ""),
    )


def _join_matching_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Left-join each URL to its best rule, matching on its host and parent domains up to the maximum rule depth."""
    rules_df = rules_df.filter(
        F.col("verdict").isin(*_VERDICTS) & (F.col("host") != "")
    ).select(
        _lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = rules_df.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_depth))
    )
    domains_df = urls_df.withColumn("depth", F.explode(depths)).selectExpr(
        "address_no", "path", "substring_index(host, '.', -depth) AS domain"
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
    )
    matches_df = lookup_join(domains_df, rules_df, ["domain"]).filter(
        F.startswith("path", "prefix")
    )
    best_match_df = matches_df.groupBy("address_no").agg(
        F.max(precedence).alias("best")
    )
    return urls_df.join(
        best_match_df.select("address_no", "best.rule", "best.verdict"),
        "address_no",
        "left",
    )


def _build_smoothed_ngram_models(counts_df: DataFrame) -> DataFrame:
    """Compute Witten-Bell weights per n-gram and model: P(char | context) = `own` + `passed` * P(char | shorter context).

    The backoff weight `passed` grows with the number of distinct characters seen after the context. Each window
    partition holds one row per such character.
    """
    context_window = Window.partitionBy(F.expr("left(ngram, length(ngram) - 1)"))

    def compute_weights(verdict: str) -> Column:
        n_distinct = F.count_if(F.col(verdict) > 0).over(context_window)
        total = F.sum(verdict).over(context_window) + n_distinct
        discounted_prob = F.try_divide(verdict, total)
        backoff_weight = F.try_divide(n_distinct, total)
        fields = F.coalesce(discounted_prob, F.lit(0.0)).alias("own"), F.coalesce(
            backoff_weight, F.lit(1.0)
        ).alias("passed")
        return F.struct(*fields).alias(verdict)

    return counts_df.select("ngram", *map(compute_weights, _VERDICTS))


def compute_log_likelihood_ratios(texts_df: DataFrame, order: int) -> DataFrame:
    """Compute the mean per-character ln P(allow) - ln P(block) for materialized rows of (address_no, text, trains).

    `trains` names the model that is trained on the text, if any.
    """
    escaped = F.replace(
        F.replace("text", F.lit(_BEGIN), F.lit("%02")), F.lit(_END), F.lit("%03")
    )
    padded = F.concat(F.lit(_BEGIN * order), escaped, F.lit(_END))
    char_window = F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    )
    char_windows_df = texts_df.select(
        "address_no", "trains", char_window.alias("window")
    )
    count_exprs = (
        F.count_if(F.col("trains") == verdict).alias(verdict) for verdict in _VERDICTS
    )
    window_counts_df = store(char_windows_df.groupBy("window").agg(*count_exprs))
    suffixes_df = window_counts_df.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(order + 1)))
    )
    suffixes_df = suffixes_df.withColumn("ngram", F.right("window", "n"))
    models_df = store(
        _build_smoothed_ngram_models(
            suffixes_df.groupBy("ngram").agg(
                *(F.sum(name).alias(name) for name in _VERDICTS)
            )
        )
    )

    def interpolate(lower_order_prob: Column, weights: Column) -> Column:
        return weights["own"] + weights["passed"] * lower_order_prob

    def log_probability(verdict: str) -> Column:
        return F.ln(
            F.aggregate(
                F.col("levels")[verdict], F.lit(_UNIFORM_BYTE_PROBABILITY), interpolate
            )
        )

    ratios_df = store(
        lookup_join(
            suffixes_df.drop(*_VERDICTS),
            models_df,
            ["ngram"],
            at_most=models_df.count(),
        )
        .groupBy("window")
        .agg(F.sort_array(F.collect_list(F.struct("n", *_VERDICTS))).alias("levels"))
        .select(
            "window",
            (log_probability("allow") - log_probability("block")).alias("ratio"),
        )
    )
    scored_df = lookup_join(
        char_windows_df, ratios_df, ["window"], at_most=ratios_df.count()
    )
    # Sum in fixed point so that the result does not depend on aggregation order.
    mean_ratio = (
        F.sum(F.round(F.col("ratio") * 2**24).cast("long")) / F.count("*") / 2**24
    )
    return scored_df.groupBy("address_no").agg(mean_ratio.alias("log_ratio"))


def _allow_probability(scored_df: DataFrame) -> Column:
    if scored_df.select(F.count_distinct("trains")).first()[0] < len(_VERDICTS):
        return F.lit(None).cast("double")
    held_out_df = scored_df.filter("verdict IS NOT NULL AND trains IS NULL")
    calibration = fit_calibration(
        held_out_df.selectExpr("log_ratio AS score", "int(verdict = 'allow') AS label")
    )
    return (calibration or Calibration(1.0, 0.0)).probability(F.col("log_ratio"))


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, config: UrlModelConfig = UrlModelConfig()
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `verdict`, `log_ratio` and `p_allow`.

    A rule (host, path, verdict) matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule wins, with ties going to the longer host and then to `block`. A URL that matches no rule is blocked if
    `p_allow` is below `config.min_probability`. Rules with no host or an unknown verdict are ignored, and a null path
    is treated as empty.

    Rules match only on host and path, which are empty if the URL is null or lacks `://`. The models train on and score
    the full URL, of any length, including its scheme, query and fragment. If either model has no training data,
    `p_allow` is null and only rules can block. If the held-out set lacks either verdict, the ratio is used uncalibrated.
    Duplicate rows are preserved, output columns replace any of the same name, and empty input gives empty output.
    """
    # JSON works as a salt for any schema, and is only computed when the pages of a skewed URL need salting.
    wrapped_df = wrap_rows(pages_df, text=_normalise_url(F.col("url"))).withColumn(
        "described", F.to_json("row")
    )
    distinct_urls_df = (
        wrapped_df.select("text").distinct().withColumns(split_url(F.col("text")))
    )
    urls_df = store(
        distinct_urls_df.withColumn("address_no", F.monotonically_increasing_id())
    )
    # Hold out URLs with the same host and path together, so that training data does not leak into calibration.
    training_label = F.when(
        F.pmod(F.xxhash64("host", "path"), F.lit(config.held_out)) != 0,
        F.col("verdict"),
    )
    labelled_df = store(
        _join_matching_rules(urls_df, rules_df).withColumn("trains", training_label)
    )
    ratios_df = compute_log_likelihood_ratios(labelled_df, config.order)
    scored_df = store(labelled_df.join(ratios_df, "address_no"))
    predictions_df = scored_df.withColumn("p_allow", _allow_probability(scored_df))
    model_verdict = F.when(
        F.col("p_allow") < config.min_probability, "block"
    ).otherwise("allow")
    return unwrap_rows(
        lookup_join(wrapped_df, predictions_df, ["text"], salt_by=["described"]),
        **{name: F.col(name) for name in ("host", "path", "rule")},
        verdict=F.coalesce("verdict", model_verdict),
        **{name: F.col(name) for name in ("log_ratio", "p_allow")},
    )
