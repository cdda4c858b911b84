"""Encode batches of texts as token IDs using a vocabulary file from the `tokenizers` library.

A BPE tokenizer never merges across word boundaries, and most words in a corpus are repeats. Texts are therefore
split into words, and only words missing from the worker's cache are passed to the library. The IDs match those from
encoding the whole text; tokenizers for which this does not hold fall back to whole-text encoding.
"""

import json
import os
import re
import struct
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gaugeflow.llm.batches import (
    WorkerSingleton,
    build_binary_column,
    build_byte_lookup,
    flatten_binary_column,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 800_000
_MAX_CACHED_WORD_LENGTH = 48

# The letters of the Latin, Greek and Cyrillic alphabets lie below this code point.
_ALPHABET_CODE_POINT_LIMIT = 0x530

# Covers every kind of split point, each in several contexts.
_SPLIT_PROBE_TEXT = (
    "It's 3.14, no?  Café au\u00a0 lait.\n\nA, b...\n  c;\r\nd\te \n1,000 (x).y 水 z\n"
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. If `special_as_text` is set, special token strings are encoded as ordinary text."""

    definition: str
    special_as_text: bool = False

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, special_as_text: bool = False
    ) -> "Vocabulary":
        """Load a tokenizer file from `folder` (default: $TOKENIZER_DIR). Executors do not need a copy of the file."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"),
            special_as_text,
        )

    def largest_id(self) -> int:
        parsed = json.loads(self.definition)
        vocab = parsed["model"]["vocab"]
        ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
        return max([*ids, *(token["id"] for token in parsed["added_tokens"])])

    def on_workers(self, spark: SparkSession) -> WorkerSingleton["Encoder"]:
        return WorkerSingleton(spark, Encoder, self.definition, self.special_as_text)


class Encoder:
    def __init__(self, definition: str, special_as_text: bool = False) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self._ends_space = _build_whitespace_suffix_table()
        self._spellings = _probe_letter_mappings(self._tokenizer)
        letters = "".join(map(chr, self._spellings)).strip()
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")
        probe = pa.array([_SPLIT_PROBE_TEXT])
        self._by_word = np.array_equal(
            self._encode(probe, True)[0], self._encode(probe, False)[0]
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text offsets. No special tokens are added other than `end_id`, if given."""
        ids, offsets = self._encode(texts, self._by_word)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, text_offsets = flatten_binary_column(texts)
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[text_offsets] = True
        if by_word:
            is_boundary[self._word_ends(text_bytes)] = True
        split_offsets = np.flatnonzero(is_boundary)
        words = build_binary_column(text_bytes, split_offsets).dictionary_encode()
        encoded_words = pa.array(
            self._ids_of(words.dictionary.to_numpy(False).tolist()), pa.large_binary()
        )
        ids, word_offsets = flatten_binary_column(
            encoded_words.take(words.indices), TOKEN_ID_DTYPE
        )
        return ids, word_offsets[np.searchsorted(split_offsets, text_offsets)]

    def _word_ends(self, text_bytes: np.ndarray) -> np.ndarray:
        """Find split points: a space or newline after non-whitespace, or a period or comma after an ASCII letter."""
        positions = np.flatnonzero(build_byte_lookup(b" \n.,")[text_bytes[2:]]) + 2
        previous_bytes = text_bytes[positions - 1]
        after_letter = build_byte_lookup(bytes(range(ord("a"), ord("z") + 1)))[
            previous_bytes | 0x20
        ]
        after_space = self._ends_space[text_bytes[positions - 2], previous_bytes]
        return positions[
            np.where(text_bytes[positions] <= ord(" "), ~after_space, after_letter)
        ]

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        ids = [
            cached or self._learn(word)
            for word, cached in zip(words, map(self._known.get, words))
        ]
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS * 3 // 4))
        return ids

    def _learn(self, word: bytes) -> bytes:
        """Tokenize a word, caching it if short. Plain-letter words go directly to the model, which is 3x faster."""
        text = word.decode(errors="replace")
        if self._plain_word.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spellings))
            ]
        else:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = packed
        return packed


def _probe_letter_mappings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each context-independent letter to its normalised, pre-tokenized form.

    The mappings are found by probing the tokenizer. There are none if it splits alphabetic words or has alphabetic
    added tokens.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        content.isalpha() or not content for content in added_tokens
    ):
        return {}
    letters = filter(str.isalpha, map(chr, range(_ALPHABET_CODE_POINT_LIMIT)))
    mappings = {
        ord(character): "".join(pre_tokenize(character))
        for character in (" ", *letters)
    }

    def is_context_independent(letter: str) -> bool:
        probe_words = (f" {letter}a{letter}{letter}A{letter}", f"{letter}a{letter}")
        return all(
            pre_tokenize(word) == [word.translate(mappings)] for word in probe_words
        )

    return {
        code: mapped
        for code, mapped in mappings.items()
        if code == ord(" ") or is_context_independent(chr(code))
    }


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the UTF-8 byte pairs that may end in a whitespace character."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x10000))):
        *leading_bytes, last_byte = space.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table
