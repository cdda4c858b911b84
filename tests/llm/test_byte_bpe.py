import hashlib
from collections import Counter
from itertools import product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugeflow.llm.byte_bpe import (
    WORD_PATTERN,
    MergeRanks,
    decode_ids,
    encode_texts,
    reencode_texts,
)
from gaugeflow.llm.prefix_bpe import PrefixEncoder
from gaugeflow.llm.queries import (
    MULTILINGUAL_RANKS_FILE,
    byte_bpe_round_trip,
    read_input,
)
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import INT, LONG, record
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    generate_text,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
SHORT_TOKENS = [
    bytes(letters)
    for length in range(2, 6)
    for letters in product(b"ab", repeat=length)
]
SMALL_ALPHABET_TEXTS = st.text("aaabbb ", max_size=40)


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> MergeRanks:
    return MergeRanks.from_file(MULTILINGUAL_RANKS_FILE)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> PrefixEncoder:
    return PrefixEncoder(vocabulary.ranks, vocabulary.pattern)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary.ranks)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(SHORT_TOKENS), unique=True),
    SMALL_ALPHABET_TEXTS,
    SMALL_ALPHABET_TEXTS,
    SMALL_ALPHABET_TEXTS,
    SMALL_ALPHABET_TEXTS,
)
def test_incremental_encoding_matches_tiktoken_for_any_ranks_and_edit(
    tokens, prefix, old, new, suffix
):
    # Synthetic ranks in arbitrary order, so some tokens rank before their parts and some are unreachable.
    ranks = {token: rank for rank, token in enumerate(SINGLE_BYTES + tokens)}
    encoder = PrefixEncoder(ranks, WORD_PATTERN)
    before = prefix + old + suffix
    after = prefix + new + suffix
    table, _ = encoder.revise(before, encoder.table_of(before), after)
    assert table == encoder.table_of(after)
    assert encoder.ids_from(after, table) == make_tiktoken_encoder(ranks)(after)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text(
        st.characters(exclude_categories=["Cs", "Cn"])
        | st.sampled_from(" \n\x1c\x85 'stl1-é")
    )
)
def test_encoding_matches_tiktoken_for_any_text(encoder, expected_ids, text):
    assert [
        rank for piece in encoder.split(text) for rank in encoder.encode_piece(piece)
    ] == expected_ids(text)


def test_prefix_table_encodes_every_prefix(encoder, expected_ids):
    piece = "Donaudampfschifffahrtsgesellschaftskapitaen"
    table = encoder.table_of(piece)
    assert all(
        encoder.ids_from(piece[:end], table[:end]) == expected_ids(piece[:end])
        for end in range(len(piece))
    )


def test_round_trip_preserves_edge_cases_and_very_long_pieces(
    spark, vocabulary, expected_ids
):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "ab" * 20_000 + " " * 20_000 + "-" * 20_001)]
    encoded_df = encode_texts(
        documents(spark, rows, "row", "result", "ids"), vocabulary
    )
    assert encoded_df.columns == ["doc_id", "text", "row", "result", "ids"]
    results = decode_ids(encoded_df, vocabulary).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    for row in results:
        assert (row.ids, row.decoded) == (
            expected_ids(row.text or ""),
            (row.text or "").encode(),
        )


def test_decode_returns_null_for_unknown_ids_and_raw_bytes_for_partial_utf8(
    spark, vocabulary
):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    sequences = [[lead_byte_id], [], None, [None], [-1], [lead_byte_id, 2**40]]
    ids_df = create_literal_df(
        spark, enumerate(sequences), record(n=INT, ids=ArrayType(LONG))
    )
    assert [
        row.decoded for row in sorted(decode_ids(ids_df, vocabulary).collect())
    ] == [b"\xc3", b"", *[None] * 4]


def test_reencode_recomputes_only_entries_near_appends_and_edits(
    spark, vocabulary, expected_ids
):
    single_piece = generate_text("piece", 3000).replace(" ", "")
    initial_df = reencode_texts(
        documents(
            spark, [(1, generate_text("words", 3000)), (2, single_piece), (3, None)]
        ),
        vocabulary,
    )
    previous_df = initial_df.withColumnRenamed("text", "old_text")
    edited_text = F.explode(
        F.array(
            F.concat("old_text", F.lit("été")),
            F.overlay("old_text", F.lit("x"), 9000, 3),
        )
    )
    for row in reencode_texts(
        previous_df.withColumn("text", edited_text), vocabulary
    ).collect():
        assert row.ids == expected_ids(row.text or "")
        assert row.n_computed < 150


def test_query_returns_digests_of_ids_and_text(spark, small_data_dir, expected_ids):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = expected_ids(text)
        joined_ids = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (joined_ids, text)
            ),
        )

    input_rows = (
        read_input(spark, small_data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_multiset(byte_bpe_round_trip(spark, small_data_dir), "*") == Counter(
        build_expected_row(*row) for row in input_rows
    )


def test_empty_input_returns_no_rows(no_documents, vocabulary):
    assert (
        decode_ids(encode_texts(no_documents, vocabulary), vocabulary).collect() == []
    )
    assert reencode_texts(no_documents, vocabulary).collect() == []
