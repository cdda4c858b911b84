"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import LONG, TEXT, record

Document = tuple[int | None, str | None]


def words(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(words(seed, n_words))


# Covers null, empty, blank and very long texts, null and duplicate ids, a duplicate row, and special characters.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, generate_text("long", 200_000)),
    (None, generate_text("no id", 30)),
    (None, None),
    (9005, generate_text("one", 30)),
    (9005, generate_text("other", 30)),
    (9006, generate_text("twice", 30)),
    (9006, generate_text("twice", 30)),
    (
        -3,
        "École  ÉCOLE\u00a0école 水 😀\x00 <|endoftext|> It's 3.14,\u2003 ok.\r\n\n end ",
    ),
]


def documents(
    spark: SparkSession, rows: Iterable[Document], *conflicting_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame, adding a non-comparable map column for each of `conflicting_columns`."""
    df = create_literal_df(spark, rows, record(doc_id=LONG, text=TEXT)).repartition(3)
    return df.withColumns(
        dict.fromkeys(conflicting_columns, F.create_map(F.lit("own"), F.lit(1)))
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def decode_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def reference_component_labels(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels
