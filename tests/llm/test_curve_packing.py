from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugeflow.llm.curve_packing import assemble_sequences, pack_documents
from gaugeflow.llm.hilbert import hilbert_keys
from gaugeflow.llm.queries import curve_packed_sequences, read_input
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    decode_token_ids,
    generate_text,
)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_cases_are_packed_without_gaps_regardless_of_partitioning(
    spark, strained, word_vocabulary
):
    rows = [
        (doc_id, generate_text(doc_id % 20, 3 * (doc_id % 20))) for doc_id in range(60)
    ] + EDGE_CASE_DOCUMENTS
    pieces, rerun_pieces = (
        sorted(
            pack_documents(
                documents(session, input_rows, "ids", "position"),
                word_vocabulary,
                2,
                256,
            ).collect(),
            key=lambda piece: (piece.sequence_id, piece.offset),
        )
        for session, input_rows in ((spark, rows), (strained, rows[::-1]))
    )
    assert pieces == rerun_pieces

    position, reconstructed = 0, []
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 256)
        assert (
            0 < piece.length == len(decode_token_ids(piece.ids)) <= 256 - piece.offset
        )
        if piece.start == 0:
            reconstructed.append([piece.doc_id, piece.doc_tokens])
        assert piece.start == len(reconstructed[-1]) - 2
        reconstructed[-1] += decode_token_ids(piece.ids)
        position += piece.length
    tokenizer = Tokenizer.from_str(word_vocabulary.definition)
    expected = (
        (doc_id, [*tokenizer.encode(text or "").ids, 2]) for doc_id, text in rows
    )
    assert Counter(map(tuple, reconstructed)) == Counter(
        (doc_id, len(ids), *ids) for doc_id, ids in expected
    )
    assert all(left.curve_key <= right.curve_key for left, right in pairwise(pieces))


def test_adjacent_documents_share_language_more_often_than_chance(spark, data_dir):
    first_pieces_df = curve_packed_sequences(spark, data_dir).filter("start = 0")
    ordered_df = first_pieces_df.join(
        read_input(spark, data_dir, "documents"), "doc_id"
    ).orderBy("sequence_id", "offset")
    languages = [row.lang for row in ordered_df.select("lang").collect()]
    baseline_rate = sum(
        (count / len(languages)) ** 2 for count in Counter(languages).values()
    )
    assert (
        np.mean([left == right for left, right in pairwise(languages)])
        > baseline_rate + 0.25
    )


@pytest.mark.parametrize("n_words, last_length", [(18, 16), (19, 4)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, word_vocabulary, n_words, last_length
):
    pieces_df = pack_documents(
        documents(spark, [(7, "a " * n_words)]), word_vocabulary, 2, 16
    )
    full, last = assemble_sequences(pieces_df, 9, 16).orderBy("sequence_id").collect()
    token_id = decode_token_ids(full.ids)[0]
    assert decode_token_ids(full.ids + last.ids) == [token_id] * n_words + [2] + [9] * (
        16 + last_length - n_words - 1
    )
    assert (last.n_tokens, last.doc_ids, last.offsets) == (n_words - 15, [7], [0])


def test_empty_input_returns_no_pieces(no_documents, word_vocabulary):
    assert pack_documents(no_documents, word_vocabulary, 2).isEmpty()
