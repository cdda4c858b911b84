import io
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from gaugeflow.llm.bit_packing import (
    ShardReader,
    ShardWriter,
    required_bit_width,
    pack_bits,
    unpack_bits,
)
from gaugeflow.llm.token_files import read_token_files, get_shard_dir, write_token_files
from gaugeflow.llm.tokenization import Encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    decode_token_ids,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r.,'aAsé1水😀\u00a0\u2003\u0301\x1c\x85Σ",
    "  ",
    "<|endoftext|>",
    "the",
    "'ll",
]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("vocabulary", ["byte_vocabulary", "word_vocabulary"])
def test_per_word_encoding_matches_full_text_encoding(
    request, vocabulary, small_data_dir
):
    definition = request.getfixturevalue(vocabulary).definition
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)

    def assert_matches_tokenizer(texts: list[str]) -> None:
        assert encode_texts(encoder, texts) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer(
        pq.read_table(f"{small_data_dir}/documents.parquet")["text"].to_pylist()
    )
    assert_matches_tokenizer(
        [
            f"{letter}b {letter} B{letter} É{letter}σ{letter}."
            for letter in map(chr, range(1, 0x600))
        ]
    )
    texts_strategy = st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
    )
    settings(max_examples=200, deadline=None, database=None)(
        given(texts_strategy)(assert_matches_tokenizer)
    )()


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsupported(
    byte_vocabulary,
):
    tokenizer = Tokenizer.from_str(byte_vocabulary.definition)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "One line.\nAnother, longer line."
    assert encode_texts(Encoder(tokenizer.to_str()), [text]) == [
        tokenizer.encode(text).ids
    ]


def test_token_ids_are_packed_least_significant_bit_first():
    assert [
        required_bit_width(max_id)
        for max_id in (0, 1, 2, 31_999, 50_256, 65_535, 65_536)
    ] == [1, 1, 2, 15, 16, 16, 17]
    assert pack_bits(np.array([0b101, 0b011, 0b110]), 3) == bytes([0b10_011_101, 0b1])
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


@pytest.mark.parametrize("count", [0, 1, 7, 8, 9, 1000])
def test_bit_packing_round_trips_at_every_width(count):
    for bit_width in range(1, 33):
        token_ids = np.random.default_rng(bit_width).integers(
            0, 1 << bit_width, count, dtype=np.uint32
        )
        packed = pack_bits(token_ids, bit_width)
        assert len(packed) == -(-count * bit_width // 8)
        np.testing.assert_array_equal(unpack_bits(packed, bit_width, count), token_ids)


def test_shard_reader_reads_only_required_blocks_and_detects_corruption():
    token_ids = np.arange(100, dtype=np.uint32)
    buffer = io.BytesIO()
    writer = ShardWriter(buffer, bits=7, block_tokens=10)
    writer.append(pa.array([4, None]), token_ids, np.array([0, 33, 100]))
    writer.finish()
    # Deliberately corrupt the first block by flipping one bit.
    buffer.getbuffer()[0] ^= 1
    reader = ShardReader(buffer)
    assert reader.doc_ids.to_pylist() == [4, None]
    assert reader.read(27, 61).tolist() == list(range(27, 61))
    with pytest.raises(ValueError, match="Block 0"):
        reader.read(9, 11)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(io.BytesIO(buffer.getvalue()[:-1]))


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path, byte_vocabulary):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 7)) for doc_id in range(1500, 0, -1)
    ] + EDGE_CASE_DOCUMENTS
    docs_df = documents(spark, rows, "start", "ids", "task")
    release = write_token_files(
        docs_df,
        str(tmp_path),
        byte_vocabulary,
        70_000,
        shard_tokens=500,
        block_tokens=4096,
    )
    # Simulate a partial shard left behind by a task whose executor was lost.
    (
        tmp_path
        / get_shard_dir(release).removeprefix("file:")
        / "000000-0000-lost.tokens"
    ).write_bytes(b"cut")
    stored_rows = sorted(read_token_files(release).collect(), key=lambda row: row.start)

    tokenizer = Tokenizer.from_str(byte_vocabulary.definition)
    expected = Counter(
        (doc_id, *tokenizer.encode(text or "").ids, 70_000) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, *decode_token_ids(row.ids)) for row in stored_rows)
        == expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    assert release.notes["bits"] == 17
    assert release.read("shards").count() > 2


def test_empty_input_writes_no_token_files(no_documents, tmp_path, byte_vocabulary):
    assert read_token_files(
        write_token_files(no_documents, str(tmp_path), byte_vocabulary, 0)
    ).isEmpty()
    assert not list(tmp_path.rglob("*.tokens"))
