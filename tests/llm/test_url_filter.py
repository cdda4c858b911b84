import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.queries import URL_RULES_SQL, read_input, url_verdicts
from gaugeflow.llm.url_filter import classify_urls, compute_log_likelihood_ratios
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import LONG, TEXT, record
from tests.llm.corpus import collect_multiset, words

PAGES_SCHEMA = record(page_id=LONG, url=TEXT)
RULES_SCHEMA = record(host=TEXT, path=TEXT, verdict=TEXT)

# All URLs in this file are synthetic test data.
MATCHED_URLS = {
    "https://A.Example.COM/en/X?q=/#f": (
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/fr/://com/": ("net", "/fr/://com/", "net/fr/", "block"),
}
UNMATCHED_URLS = {
    "http://example.com?next=/en/": ("example.com", ""),
    "http://É😀.net:80/fr/\n": ("É😀.net:80", "/fr/\n"),
    f"http://{'a.' * 50_000}org/": ("a." * 50_000 + "org", "/"),
    "example.com/en/": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def mean_log_probability(text: str, training_texts: list[str], order: int) -> float:
    def extract_ngrams(sequence: str) -> list[tuple[str, str]]:
        padded = "?" * order + sequence + "#"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram
        for training_text in training_texts
        for ngram in extract_ngrams(training_text)
    ):
        for length in range(order + 1):
            counts_by_context[context[order - length :]][character] += 1
    log_likelihood = 0.0
    for context, character in extract_ngrams(text):
        probability = 1 / 256
        for counts in filter(
            None,
            (
                counts_by_context[context[order - length :]]
                for length in range(order + 1)
            ),
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / len(extract_ngrams(text))


def test_log_likelihood_ratios_match_reference_witten_bell_models(strained):
    allowed = words("allowed", 30, "abcd😀")
    blocked = words("blocked", 20, "cdef")
    samples = [(text, "allow") for text in allowed] + [
        (text, "block") for text in blocked
    ]
    samples += [("abzzfe", None), ("", None)]
    rows = [(address_no, *sample) for address_no, sample in enumerate(samples)]
    samples_df = create_literal_df(
        strained, rows, record(address_no=LONG, text=TEXT, trains=TEXT)
    )
    expected = {
        address_no: mean_log_probability(text, allowed, 3)
        - mean_log_probability(text, blocked, 3)
        for address_no, text, _ in rows
    }
    assert dict(
        compute_log_likelihood_ratios(samples_df, 3).collect()
    ) == pytest.approx(expected, abs=1e-6)


def test_longest_matching_rule_applies_and_edge_case_urls_are_classified(spark):
    rows = [
        *enumerate([*MATCHED_URLS, *UNMATCHED_URLS]),
        (None, "http://example.com/EN/"),
        (None, "http://example.com/EN/"),
    ]
    pages_df = create_literal_df(spark, rows, PAGES_SCHEMA).withColumns(
        {"host": F.lit(1), "row": F.lit(2), "trains": F.lit(3)}
    )
    classified_rows = classify_urls(pages_df, spark.sql(URL_RULES_SQL)).collect()
    assert Counter((row.page_id, row.url) for row in classified_rows) == Counter(rows)
    assert {(row.row, row.trains) for row in classified_rows} == {(2, 3)}
    for row in classified_rows:
        model_verdict = (
            "allow" if row.p_allow is None or row.p_allow >= 0.5 else "block"
        )
        expected = MATCHED_URLS.get(row.url) or (
            *UNMATCHED_URLS[row.url],
            None,
            model_verdict,
        )
        assert (row.host, row.path, row.rule, row.verdict) == expected


def test_unmatched_hosts_are_classified_like_similar_matched_hosts(strained):
    url_templates = {
        "allow": "library.{}/articles/{}.html",
        "block": "free-casino.{}/win-{}-now",
    }
    labelled_urls = [
        (
            "https://"
            + template.format(
                f"{name}.{verdict if i < 100 else 'unknown'}", name[::-1]
            ),
            verdict,
        )
        for verdict, template in url_templates.items()
        for i, name in enumerate(words(verdict, 130))
    ]
    labelled_urls += labelled_urls[-1:] * 100
    rules_df = create_literal_df(
        strained,
        [("allow", "/", "allow"), ("BLOCK", None, "block"), (None, "/", "block")],
        RULES_SCHEMA,
    )
    unmatched_df = classify_urls(
        create_literal_df(
            strained, enumerate(url for url, _ in labelled_urls), PAGES_SCHEMA
        ),
        rules_df,
    ).filter("rule IS NULL")
    assert collect_multiset(unmatched_df, "url", "verdict") == Counter(
        row for row in labelled_urls if "unknown" in row[0]
    )


def test_models_use_query_string_and_fragment(spark):
    verdict_by_suffix = {
        "?read=article": "allow",
        "#chapter": "allow",
        "?win=casino": "block",
        "#jackpot": "block",
    }
    matched_urls = [
        f"https://{name}.{verdict}/page{suffix}"
        for suffix, verdict in verdict_by_suffix.items()
        for name in words("hosts", 40)
    ]
    unmatched_urls = {
        f"https://some.org/page{suffix}": verdict
        for suffix, verdict in verdict_by_suffix.items()
    }
    rules_df = create_literal_df(
        spark, [("allow", "/", "allow"), ("block", "/", "block")], RULES_SCHEMA
    )
    unmatched_df = classify_urls(
        create_literal_df(
            spark, enumerate([*matched_urls, *unmatched_urls]), PAGES_SCHEMA
        ),
        rules_df,
    ).filter("rule IS NULL")
    assert collect_multiset(unmatched_df, "url", "verdict") == Counter(
        unmatched_urls.items()
    )


def test_block_only_rules_allow_unmatched_urls(spark):
    pages_df = create_literal_df(
        spark, [(1, "http://a.net/x"), (2, "http://a.org/x")], PAGES_SCHEMA
    )
    classified_df = classify_urls(
        pages_df, create_literal_df(spark, [("net", "/", "block")], RULES_SCHEMA)
    )
    assert collect_multiset(classified_df, "page_id", "verdict", "p_allow") == Counter(
        [(1, "block", None), (2, "allow", None)]
    )


def test_empty_inputs_produce_empty_output(spark):
    assert classify_urls(
        create_literal_df(spark, [], PAGES_SCHEMA),
        create_literal_df(spark, [], RULES_SCHEMA),
    ).isEmpty()


def test_preserves_control_characters_in_host_and_path(spark):
    classified_df = classify_urls(
        create_literal_df(spark, [(1, "http://a\x02b.com/x\x03y")], PAGES_SCHEMA),
        spark.sql(URL_RULES_SQL),
    )
    assert collect_multiset(classified_df, "host", "path", "rule") == Counter(
        [("a\x02b.com", "/x\x03y", "com/")]
    )


def test_classifies_frequent_url_when_url_is_the_only_column(strained):
    pages_df = create_literal_df(
        strained, [["http://a.net/fr/"]] * 40, record(url=TEXT)
    )
    assert collect_multiset(
        classify_urls(pages_df, strained.sql(URL_RULES_SQL)), "verdict"
    ) == Counter({("block",): 40})


def test_url_verdicts_agree_with_brute_force_rule_matching(spark, small_data_dir):
    rules = spark.sql(URL_RULES_SQL).collect()
    urls_by_page_id = dict(
        read_input(spark, small_data_dir, "pages").select("page_id", "url").collect()
    )
    for row in url_verdicts(spark, small_data_dir).collect():
        host, path = re.search(
            "://([^/?#]*)([^?#]*)", urls_by_page_id.pop(row.page_id)
        ).groups()
        matching_rules = [
            rule
            for rule in rules
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        longest_rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        assert (row.host, row.path, row.rule) == (
            host.lower(),
            path,
            longest_rule and longest_rule.host + longest_rule.path,
        )
        assert longest_rule is None or row.verdict == longest_rule.verdict
    assert not urls_by_page_id
