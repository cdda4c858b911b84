"""Byte-level BPE encoding, decoding and incremental re-encoding of text columns.

All operators are narrow transformations, so nothing is shuffled. The vocabulary is broadcast once. Each worker computes
the prefix table of a piece (pre-token) on first use, and caches the token ids of a bounded number of pieces.
"""

import base64
import os
import struct
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from gaugeflow.execution import with_columns_no_pushdown
from gaugeflow.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    limit_arrow_batches,
)
from gaugeflow.llm.prefix_bpe import PrefixEncoder
from gaugeflow.llm.steps import unwrap_rows, wrap_rows
from gaugeflow.schemas import INT, LONG, record

# Matches contractions, then runs of letters, digits or other characters with an optional leading space, then whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 48

_REENCODED_SCHEMA = record(
    ids=ArrayType(INT), last_tokens=ArrayType(INT), n_computed=LONG
)


@dataclass(frozen=True)
class MergeRanks:
    """A BPE vocabulary: each token's id, which is also its merge rank, and the pre-tokenization regex.

    The pattern must have no capturing groups, and its matches must cover every character of the input.
    """

    ranks: Mapping[bytes, int]
    pattern: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")

    @classmethod
    def from_file(
        cls, filename: str, directory: str | None = None, pattern: str = WORD_PATTERN
    ) -> "MergeRanks":
        """Load a file with one Base64 token and its rank per line from `directory`, which defaults to $TOKENIZER_DIR."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            pattern,
        )


class _Codec(dict):
    """Per-worker encoder and decoder, reused across tasks. The dict is a cache from piece to packed token ids."""

    def __init__(self, vocabulary: MergeRanks) -> None:
        self.encoder = PrefixEncoder(vocabulary.ranks, vocabulary.pattern)
        tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoder.encode_piece(piece)
        packed = struct.pack(f"{len(ids)}i", *ids)
        if len(self) >= _MAX_CACHED_PIECES:
            # Evict the newest entries, since the pieces seen first tend to be the most frequent.
            for recent_piece in list(islice(reversed(self), _MAX_CACHED_PIECES // 8)):
                del self[recent_piece]
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed

    def encode(self, texts: pa.Array) -> pa.Array:
        packed = [
            b"".join(map(self.__getitem__, self.encoder.split(text)))
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, packed))) // ids.itemsize, ids
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten()
        lengths = sequences.value_lengths().fill_null(0)
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(is_in_range, ids, None))
        tokens_by_row = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths.to_numpy()), tokens, mask=sequences.is_null()
        )
        return pc.binary_join(tokens_by_row, b"")


def _broadcast_codec(
    spark: SparkSession, vocabulary: MergeRanks
) -> WorkerSingleton[_Codec]:
    limit_arrow_batches(spark)
    return WorkerSingleton(spark, _Codec, vocabulary)


def _get_valid_text(column: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("row")[column].cast("string"), F.lit("")))


def encode_texts(
    documents: DataFrame, vocabulary: MergeRanks, round_trip: bool = False
) -> DataFrame:
    """Add the token `ids` of each row's full `text` and, if `round_trip` is set, the bytes `decoded` from them.

    No special tokens are used. Null or empty text yields no ids, and encoding time is linear in piece length.
    Duplicate rows are kept, output columns overwrite columns of the same name, and empty input gives empty output.
    """
    codec = _broadcast_codec(documents.sparkSession, vocabulary)
    output_columns = ["ids", "decoded"] if round_trip else ["ids"]

    @F.arrow_udf("ids array<int>, decoded binary")
    def encode_udf(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode(texts)
        decoded = (
            codec.get().decode(ids) if round_trip else pa.nulls(len(ids), pa.binary())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    encoded_df = wrap_rows(documents).withColumn(
        "result", encode_udf(_get_valid_text("text"))
    )
    return unwrap_rows(
        encoded_df, **{name: F.col("result")[name] for name in output_columns}
    )


def decode_ids(df: DataFrame, vocabulary: MergeRanks) -> DataFrame:
    """Add the bytes `decoded` from each row's `ids`. They may end in the middle of a UTF-8 character.

    The result is null if the array is null or contains a null or unknown id. Otherwise rows are handled as in
    `encode_texts`.
    """
    codec = _broadcast_codec(df.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    return unwrap_rows(
        wrap_rows(df), decoded=decode_udf(F.col("row.ids").cast("array<long>"))
    )


def reencode_texts(df: DataFrame, vocabulary: MergeRanks) -> DataFrame:
    """Add or overwrite the token `ids` and the prefix table `last_tokens` of each row's `text`.

    If a row has an `old_text` and its `last_tokens`, only the entries near the appended or edited text are
    recomputed; `n_computed` counts them. The ids always match those of `encode_texts`. A table that is null or
    differs from the byte length of its text is ignored. Otherwise rows are handled as in `encode_texts`.
    """
    codec = _broadcast_codec(df.sparkSession, vocabulary)

    def reencode_row(old_text: str, old_table: list[int] | None, text: str) -> tuple:
        encoder = codec.get().encoder
        if old_table is None or len(old_table) != len(old_text.encode()):
            old_text, old_table = "", []
        table, n_computed = encoder.revise(old_text, old_table, text)
        return encoder.ids_from(text, table), table, n_computed

    @F.arrow_udf(_REENCODED_SCHEMA)
    def reencode_udf(
        old_texts: pa.Array, old_tables: pa.Array, texts: pa.Array
    ) -> pa.Array:
        results = map(
            reencode_row,
            old_texts.to_pylist(),
            old_tables.to_pylist(),
            texts.to_pylist(),
        )
        return pa.array(results, to_arrow_type(_REENCODED_SCHEMA))

    old_columns = F.lit(""), F.lit(None).cast("array<int>")
    if {"old_text", "last_tokens"} <= set(df.columns):
        old_columns = _get_valid_text("old_text"), F.col("row.last_tokens")
    reencoded_df = with_columns_no_pushdown(
        wrap_rows(df), result=reencode_udf(*old_columns, _get_valid_text("text"))
    )
    return unwrap_rows(
        reencoded_df,
        **{name: F.col("result")[name] for name in _REENCODED_SCHEMA.names},
    )
