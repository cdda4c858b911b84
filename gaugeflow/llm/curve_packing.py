"""Pack documents into training sequences so that similar documents are adjacent.

Each document's token counts are feature-hashed into a vector and randomly projected to a few dimensions. A Hilbert
curve maps that point to a single sort key. Documents are concatenated in key order and split every
`sequence_tokens` ids, so only the final sequence can need padding. The sort and the running total shuffle only
narrow rows; the token ids are shuffled once, in the join with their positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import (
    build_binary_column,
    lengths_to_offsets,
    flatten_binary_column,
    limit_arrow_batches,
    iter_batch_chunks,
    offsets_to_row_indices,
)
from gaugeflow.llm.hilbert import hilbert_keys
from gaugeflow.llm.steps import select_id_and_text, store, with_running_total
from gaugeflow.llm.tokenization import TOKEN_ID_DTYPE, Vocabulary

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long, ids binary"

# Approximately 2**32 divided by the golden ratio, the standard constant for multiplicative integer hashing.
_GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CurveConfig:
    """Maps a vector of `features` hashed token counts to a grid of `dimensions` axes with 2**`bits` cells each."""

    features: int = 2048
    dimensions: int = 8
    bits: int = 7
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.features, self.dimensions, self.bits) < 1
            or self.dimensions * self.bits > 63
        ):
            raise ValueError(f"{self} does not give keys of 1 to 63 bits")

    @cached_property
    def _projection(self) -> np.ndarray:
        return np.random.default_rng(self.seed).choice(
            [-1.0, 1.0], (self.features, self.dimensions)
        )

    def keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the Hilbert key of each document from its own token ids only. Documents must be non-empty."""
        flat_indices = (
            offsets_to_row_indices(offsets) * self.features
            + ((ids * _GOLDEN_RATIO_MULTIPLIER) >> 12) % self.features
        )
        counts = np.bincount(
            flat_indices, minlength=(len(offsets) - 1) * self.features
        ).reshape(-1, self.features)
        # The square root down-weights frequent tokens. Rounding to integers keeps sums exact in any summation order.
        vectors = np.rint(16 * np.sqrt(counts))
        points = (
            vectors @ self._projection / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
        # A projected unit vector has roughly standard normal coordinates; an approximate CDF spreads them uniformly.
        quantiles = (1 + np.tanh(0.85 * points)) / 2
        return hilbert_keys(
            np.minimum(quantiles * 2**self.bits, 2**self.bits - 1), self.bits
        )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_tokens: int = 4096,
    curve: CurveConfig = CurveConfig(),
) -> DataFrame:
    """Return one row per piece: `length` ids from `start` in a document, placed at `offset` in sequence `sequence_id`.

    A document is the token ids of its full text followed by `end_id`, `doc_tokens` in total; `ids` holds the piece's
    ids as little-endian uint32. Each token is in exactly one piece, and the result is independent of partitioning.

    Null or empty text yields only the end id, and a long text spans multiple sequences. Documents with the same
    `curve_key` are ordered by doc_id, nulls first, and then by content hash. Duplicate rows are kept. Other
    columns are ignored, and empty input gives empty output.
    """
    if not 0 <= end_id < 1 << 32 or sequence_tokens < 1:
        raise ValueError(
            "The end id must fit 32 bits, and a sequence must hold at least one id"
        )
    limit_arrow_batches(documents.sparkSession)
    encoder = vocabulary.on_workers(documents.sparkSession)
    stored_type = np.min_scalar_type(max(vocabulary.largest_id(), end_id)).newbyteorder(
        "<"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches, "text"):
            ids, offsets = encoder.get().encode(chunk["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "curve_key": curve.keys(ids, offsets),
                    "doc_tokens": np.diff(offsets),
                    "ids": build_binary_column(ids.astype(stored_type), offsets),
                }
            )

    keyed_df = select_id_and_text(documents).mapInArrow(
        encode_batches, "doc_id long, curve_key long, doc_tokens long, ids binary"
    )
    encoded_df = store(
        keyed_df.withColumns(
            {"content": F.xxhash64("ids"), "row_no": F.monotonically_increasing_id()}
        )
    )
    sort_columns = ["curve_key", "doc_id", "content", "row_no"]
    positions_df = with_running_total(
        encoded_df.drop("ids"), [], sort_columns, "doc_tokens", "position"
    )
    positioned_df = encoded_df.drop("content").join(
        positions_df.select("row_no", "position"), "row_no"
    )
    return positioned_df.mapInArrow(
        partial(_split_into_pieces, stored_type, sequence_tokens), _PIECES_SCHEMA
    )


def _split_into_pieces(
    stored_type: np.dtype, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_batch_chunks(batches, "ids"):
        doc_starts = chunk["position"].to_numpy()
        doc_tokens = chunk["doc_tokens"].to_numpy()
        doc_ends = doc_starts + doc_tokens
        piece_offsets = lengths_to_offsets(
            (doc_ends - 1) // size - doc_starts // size + 1
        )
        row_indices = offsets_to_row_indices(piece_offsets)
        sequence_id = (
            doc_starts[row_indices] // size
            + np.arange(len(row_indices))
            - piece_offsets[row_indices]
        )
        position = np.maximum(doc_starts[row_indices], sequence_id * size)
        length = np.minimum(doc_ends[row_indices], (sequence_id + 1) * size) - position
        ids, _ = flatten_binary_column(chunk["ids"], stored_type)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "start": position - doc_starts[row_indices],
                "length": length,
                "doc_tokens": doc_tokens[row_indices],
                "sequence_id": sequence_id,
                "offset": position % size,
                "curve_key": chunk["curve_key"].take(row_indices),
                "ids": build_binary_column(
                    ids.astype(TOKEN_ID_DTYPE), lengths_to_offsets(length)
                ),
            }
        )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = 4096
) -> DataFrame:
    """Return one row per sequence: its `ids`, `n_tokens` excluding padding, and its pieces' `doc_ids` and `offsets`.

    A sequence is padded to `sequence_tokens` unless its length is already a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_padding.cast("int"))
    )
    unpadded_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.concat(unpadded_ids, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
