"""Vectorized word tokenization of text batches, creating only one Python object per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeflow.llm.batches import (
    build_binary_column,
    lengths_to_offsets,
    build_byte_lookup,
    flatten_binary_column,
)

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: `codes` index into `vocabulary`, and text i has `codes[bounds[i]:bounds[i + 1]]`.

    `starts`, `ends` and `text_starts` are byte offsets from the beginning of the first text.
    """

    vocabulary: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> TokenizedTexts:
    """Split texts into words on ASCII `separators`. Only ASCII letters are lowercased."""
    content, text_starts = flatten_binary_column(pc.ascii_lower(texts))
    in_word = ~build_byte_lookup(separators)[content]
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_starts] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = build_binary_column(
        content[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        words.dictionary.to_pylist(),
        words.indices.to_numpy(),
        bounds,
        starts,
        ends,
        text_starts,
    )
