"""Test the token checksum queries against full-text encoding with the tokenizers library."""

import struct
import zlib
from collections import Counter

from tokenizers import Tokenizer

from gaugeflow.llm import queries
from tests.llm.corpus import collect_multiset


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def tokenize_documents(
    spark, data_dir: str, vocabulary, eos_id: int
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    rows = sorted(
        queries.read_input(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id]
        for doc_id, text in rows
    }


def test_bit_packed_tokens_returns_offset_and_checksum_per_document(
    spark, small_data_dir, byte_vocabulary
):
    expected, offset = Counter(), 0
    for doc_id, token_ids in tokenize_documents(
        spark, small_data_dir, byte_vocabulary, queries.FILE_END_ID
    ).items():
        expected[doc_id, offset, len(token_ids), checksum(token_ids)] += 1
        offset += len(token_ids)
    assert (
        collect_multiset(queries.bit_packed_tokens(spark, small_data_dir), "*")
        == expected
    )


def test_packed_chunks_cover_each_document_with_matching_checksums(
    spark, small_data_dir, word_vocabulary
):
    tokens_by_doc = tokenize_documents(
        spark, small_data_dir, word_vocabulary, queries.SEQUENCE_END_ID
    )
    covered_lengths = Counter()
    for chunk in sorted(
        queries.curve_packed_sequences(spark, small_data_dir).collect()
    ):
        token_ids = tokens_by_doc[chunk.doc_id]
        expected = (
            covered_lengths[chunk.doc_id],
            checksum(token_ids[chunk.start : chunk.start + chunk.length]),
            len(token_ids),
        )
        assert (chunk.start, chunk.ids_crc32, chunk.doc_tokens) == expected
        covered_lengths[chunk.doc_id] += chunk.length
    assert covered_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
