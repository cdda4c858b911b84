"""Sort each text's word shingles in a global order, rarest first, and split them into fragments of that order.

The ordering requires the document frequency of every shingle. Texts are hash-partitioned into blocks of bounded
size. A block sends each distinct shingle once, with its count, to the task that aggregates that hash range, and gets
a reply for the shingles that occur more than once. A shingle found in most texts thus costs one entry per block.

The numbers of blocks and ranges both grow with the corpus, so an all-to-all exchange would be quadratic. Each task
therefore writes to at most `fan_out` others. If there are more ranges, the counts take additional hops, as in a
butterfly network: a relay sums the counts of several senders over one wide range and splits the sums into narrower
ranges. Replies follow the same route back, and every hop has at most `fan_out` messages per block.

Frequencies are aggregated on truncated hashes. A collision can only overestimate a shingle's frequency, and does so
consistently across texts, so it affects the ordering but never the results.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gaugeflow.llm.batches import (
    build_binary_column,
    lengths_to_offsets,
    flatten_binary_column,
    offsets_to_row_indices,
    find_run_offsets,
)
from gaugeflow.llm.words import WHITESPACE, split_words
from gaugeflow.schemas import DOUBLE, LONG, record

_MESSAGES_SCHEMA = "sender long, receiver long, shingles binary, values binary"
_ORDERED_SHINGLES_SCHEMA = record(
    size=LONG,
    rank=DOUBLE,
    segments=ArrayType(record(fragment=LONG, shingles=ArrayType(LONG))),
)

# A shingle's sort key is a long: its frequency class (log2 of the frequency) in the high bits, followed by 57 bits
# of its hash. A new fragment starts wherever the class or either of the next two bits changes.
_CLASS_SHIFT = 57
_FRAGMENT_SHIFT = 55
_TAIL_BITS = 32
_BLOCKS_PER_HASH_RANGE = 2

# Relay counts saturate at this value. Like a hash collision, this can only affect the ordering.
_MAX_TEXTS = (1 << 32) - 1


def shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text as a flat array and per-text offsets."""
    words = split_words(texts, WHITESPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary), np.uint64
    )[words.codes]
    multipliers = np.array(
        [xxhash.xxh3_64_intdigest(b"", position) | 1 for position in range(n_words)],
        np.uint64,
    )
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        text_hashes = word_hashes[start:stop]
        if stop > start:
            text_hashes = np.sort(
                np.correlate(text_hashes, multipliers[: stop - start])
            )
        shingle_sets.append(text_hashes[find_run_offsets(text_hashes)[:-1]])
    return np.concatenate(shingle_sets), lengths_to_offsets(
        list(map(len, shingle_sets))
    )


@dataclass(frozen=True)
class _Hop:
    """Hop `number` of the `n_hops` that route counts from the blocks to the 2**`range_bits` hash ranges.

    A relay's ID is its senders' ID with the low bits replaced by the prefix of its hashes. On the last hop the ID is
    the prefix alone, so messages omit it from the hashes. A reply keeps the sender and receiver of its message.
    """

    range_bits: int
    n_hops: int
    number: int = 1

    @property
    def is_last(self) -> bool:
        return self.number == self.n_hops

    @property
    def following(self) -> "_Hop":
        return replace(self, number=self.number + 1)

    def shortened(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _TAIL_BITS - self.range_bits)).astype(np.int64)

    def _packed(self, short_hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return build_binary_column(
            short_hashes.astype("<u4" if self.is_last else "<i8"), offsets
        )

    def _unpacked(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        if not self.is_last:
            return flatten_binary_column(messages["shingles"], "<i8")
        low_bits, offsets = flatten_binary_column(messages["shingles"], "<u4")
        return (
            messages["receiver"].to_numpy()[offsets_to_row_indices(offsets)]
            << _TAIL_BITS
            | low_bits,
            offsets,
        )

    def send(
        self, sender: int, short_hashes: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build one message per receiver from sorted, distinct truncated hashes and their counts."""
        prefix_bits = self.range_bits * self.number // self.n_hops
        prefixes = short_hashes >> (_TAIL_BITS + self.range_bits - prefix_bits)
        offsets = find_run_offsets(prefixes)
        sender_group = 0 if self.is_last else sender >> prefix_bits
        return pa.table(
            {
                "sender": np.full(len(offsets) - 1, sender),
                "receiver": sender_group << prefix_bits | prefixes[offsets[:-1]],
                "shingles": self._packed(short_hashes, offsets),
                "values": build_binary_column(
                    np.minimum(counts, _MAX_TEXTS).astype("<u4"), offsets
                ),
            }
        )

    def _reply(self, messages: pa.Table, freq_classes: np.ndarray) -> pa.Table:
        (short_hashes, offsets), shared_indices = self._unpacked(
            messages
        ), np.flatnonzero(freq_classes)
        offsets = np.searchsorted(shared_indices, offsets)
        replies = {
            "sender": messages["sender"],
            "receiver": messages["receiver"],
            "shingles": self._packed(short_hashes[shared_indices], offsets),
            "values": build_binary_column(
                freq_classes[shared_indices].astype(np.uint8), offsets
            ),
        }
        return pa.table(replies).filter(np.diff(offsets) > 0)

    def _sums(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct truncated hashes, their total counts, and each message entry's index into them."""
        short_hashes, inverse = np.unique(
            self._unpacked(messages)[0], return_inverse=True
        )
        return (
            short_hashes,
            np.bincount(inverse, flatten_binary_column(messages["values"], "<u4")[0]),
            inverse,
        )

    def classes(self, short_hashes: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Look up each truncated hash's frequency class in the replies to its sender, defaulting to 0."""
        replies = replies.sort_by("receiver")
        shared_hashes = self._unpacked(replies)[0]
        indices = np.searchsorted(shared_hashes, short_hashes)
        freq_classes = np.append(
            flatten_binary_column(replies["values"])[0].astype(np.int64), 0
        )
        return np.where(
            np.append(shared_hashes, -1)[indices] == short_hashes,
            freq_classes[indices],
            0,
        )

    def _answer(self, messages: pa.Table) -> pa.Table:
        _, frequencies, inverse = self._sums(messages)
        return self._reply(messages, np.log2(frequencies).astype(np.uint8)[inverse])

    def _pass_on(self, messages: pa.Table) -> pa.Table:
        short_hashes, counts, _ = self._sums(messages)
        return self.following.send(
            messages["receiver"][0].as_py(), short_hashes, counts
        )

    def _pass_back(self, messages: pa.Table, replies: pa.Table) -> pa.Table:
        return self._reply(
            messages, self.following.classes(self._unpacked(messages)[0], replies)
        )

    def replies_to(self, messages_df: DataFrame) -> DataFrame:
        """For each message of this hop, return its shingles that occur in multiple texts, with their frequency class."""
        by_receiver = messages_df.groupBy("receiver")
        if self.is_last:
            return by_receiver.applyInArrow(
                lambda messages: self._answer(messages), _MESSAGES_SCHEMA
            )
        replies_df = self.following.replies_to(
            by_receiver.applyInArrow(
                lambda messages: self._pass_on(messages), _MESSAGES_SCHEMA
            )
        )
        cogrouped = by_receiver.cogroup(replies_df.groupBy("sender"))
        return cogrouped.applyInArrow(
            lambda messages, replies: self._pass_back(messages, replies),
            _MESSAGES_SCHEMA,
        )


@dataclass(frozen=True)
class _FrequencyExchange:
    """Per-block steps of the exchange: count the shingles, then sort them by their global frequencies."""

    n_words: int
    min_percent: int
    hop: _Hop

    def count_block(self, texts: pa.Table) -> pa.Table:
        hashes, _ = shingle_hashes(texts["text"], self.n_words)
        return self.hop.send(
            texts["block"][0].as_py(),
            *np.unique(self.hop.shortened(hashes), return_counts=True)
        )

    def order_block(self, texts: pa.Table, replies: pa.Table) -> pa.Table:
        hashes, offsets = shingle_hashes(texts["text"], self.n_words)
        freq_classes = self.hop.classes(self.hop.shortened(hashes), replies)
        row_indices = offsets_to_row_indices(offsets)
        sizes = np.diff(offsets)
        is_candidate = (
            100 * np.bincount(row_indices[freq_classes > 0], minlength=len(sizes))
            >= self.min_percent * sizes
        )
        rank = np.bincount(
            row_indices, 1 - 0.5**freq_classes, len(sizes)
        ) / np.maximum(sizes, 1)

        keep_mask = (freq_classes > 0) & is_candidate[row_indices]
        sort_keys = freq_classes[keep_mask] << _CLASS_SHIFT | (
            hashes[keep_mask] >> np.uint64(64 - _CLASS_SHIFT)
        ).astype(np.int64)
        row_indices = row_indices[keep_mask]
        sort_keys = sort_keys[np.lexsort((sort_keys, row_indices))]
        fragments = sort_keys >> _FRAGMENT_SHIFT
        segment_offsets = find_run_offsets(
            row_indices << (64 - _FRAGMENT_SHIFT) | fragments
        )
        segments = pa.StructArray.from_arrays(
            [
                fragments[segment_offsets[:-1]],
                pa.ListArray.from_arrays(segment_offsets, sort_keys),
            ],
            ["fragment", "shingles"],
        )
        text_segments = pa.ListArray.from_arrays(
            np.searchsorted(row_indices[segment_offsets[:-1]], np.arange(len(offsets))),
            segments,
        )
        passthrough = texts.drop_columns(["block", "text"])
        return pa.table(
            [*passthrough.columns, sizes, rank, text_segments],
            [*passthrough.column_names, *_ORDERED_SHINGLES_SCHEMA.names],
        )


def order_shingles_by_frequency(
    texts_df: DataFrame, n_words: int, min_percent: int, block_bytes: int, fan_out: int
) -> DataFrame:
    """Replace `text` with its ordered shingles. Expects materialized, distinct texts with a unique `node`.

    `size` is the total shingle count, and `rank` increases with how common the shingles are. `segments` holds the
    shingles shared with another text, grouped by fragment. It is empty if less than `min_percent` of the shingles
    are shared, since the text cannot match any other in that case.
    """
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(
        -(-n_bytes // block_bytes),
        int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    range_bits = min((n_blocks // _BLOCKS_PER_HASH_RANGE).bit_length(), 31)
    exchange = _FrequencyExchange(
        n_words,
        min_percent,
        _Hop(range_bits, max(-(-range_bits // (fan_out.bit_length() - 1)), 1)),
    )
    by_block = texts_df.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(n_blocks))
    ).groupBy("block")
    counts_df = by_block.applyInArrow(
        lambda block: exchange.count_block(block), _MESSAGES_SCHEMA
    )
    return by_block.cogroup(
        exchange.hop.replies_to(counts_df).groupBy("sender")
    ).applyInArrow(
        lambda block, replies: exchange.order_block(block, replies),
        StructType([*texts_df.drop("text").schema, *_ORDERED_SHINGLES_SCHEMA]),
    )
