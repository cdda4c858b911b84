"""Shard file format: token ids bit-packed at a fixed width, in independently readable blocks.

    block 0 | block 1 | ... | block offsets | block checksums | document offsets | doc ids | null flags | trailer

Each block stores `block_tokens` ids (the last may store fewer) as a little-endian bit stream. The fixed-size
trailer records where the index arrays start, so a reader needs two small reads before it can seek to any id.
"""

import os
import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from gaugeflow.llm.batches import lengths_to_offsets
from gaugeflow.llm.tokenization import TOKEN_ID_DTYPE

_MAGIC = b"GFTOKEN1"

# Bits per id, ids per block, block count, document count, index offset, magic bytes.
_TRAILER_FORMAT = "<IIQQQ8s"


def required_bit_width(max_id: int) -> int:
    return max(max_id.bit_length(), 1)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids. Eight ids fill exactly `bits` bytes, so each of the eight slots is vectorized across groups."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit {bits} bits")
    packed = np.zeros((-(-len(ids) // 8), bits), np.uint8)
    for slot in range(8):
        first_byte, shift = divmod(slot * bits, 8)
        shifted = ids[slot::8].astype(np.uint64) << np.uint64(shift)
        for byte in range(-(-(shift + bits) // 8)):
            packed[: len(shifted), first_byte + byte] |= (
                shifted >> np.uint64(8 * byte)
            ).astype(np.uint8)
    return packed.tobytes()[: -(-len(ids) * bits // 8)]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack ids written by `pack_bits`, using one strided view, shift and mask for each of the eight slots."""
    padded = packed + bytes(bits + 8)
    ids = np.empty((-(-count // 8), 8), TOKEN_ID_DTYPE)
    for slot in range(8):
        first_byte, shift = divmod(slot * bits, 8)
        words = np.ndarray(len(ids), "<u8", padded, first_byte, (bits,))
        ids[:, slot] = (words >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return ids.ravel()[:count]


class ShardWriter:
    """Streams documents into a shard, buffering only the index and less than one block of ids."""

    def __init__(self, stream: BinaryIO, bits: int, block_tokens: int) -> None:
        self._stream = stream
        self._bits = bits
        self._block_tokens = block_tokens
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._block_offsets, self._checksums = [0], []
        self._doc_ids, self._lengths = [], []
        self.n_documents = self.n_tokens = 0

    def append(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        # Copy the doc ids, since a slice would keep its entire batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_tokens:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        index_arrays = (
            (self._block_offsets, "<i8"),
            (self._checksums, "<u4"),
            (lengths_to_offsets(np.concatenate(self._lengths)), "<i8"),
            (doc_ids.fill_null(0), "<i8"),
            (doc_ids.is_null(), "?"),
        )
        for values, dtype in index_arrays:
            self._stream.write(np.asarray(values).astype(dtype).tobytes())
        sizes = self._bits, self._block_tokens, len(self._checksums), self.n_documents
        self._stream.write(
            struct.pack(_TRAILER_FORMAT, *sizes, self._block_offsets[-1], _MAGIC)
        )

    def _write_block(self) -> None:
        block = pack_bits(self._waiting[: self._block_tokens], self._bits)
        self._waiting = self._waiting[self._block_tokens :]
        self._stream.write(block)
        self._block_offsets.append(self._block_offsets[-1] + len(block))
        self._checksums.append(zlib.crc32(block))


class ShardReader:
    """Random-access reader for an open shard. Document i has id `doc_ids[i]` and token range `bounds[i:i + 2]`."""

    def __init__(self, file: BinaryIO) -> None:
        file.seek(-struct.calcsize(_TRAILER_FORMAT), os.SEEK_END)
        self.bits, self._block_tokens, n_blocks, n_documents, index_offset, magic = (
            struct.unpack(_TRAILER_FORMAT, file.read())
        )
        if magic != _MAGIC:
            raise ValueError("This is not a complete token shard")

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(file.read(count * np.dtype(dtype).itemsize), dtype)

        file.seek(index_offset)
        self._file = file
        self._block_offsets = read_array("<i8", n_blocks + 1).tolist()
        self._checksums = read_array("<u4", n_blocks)
        self.bounds = read_array("<i8", n_documents + 1)
        self.doc_ids = pa.array(
            read_array("<i8", n_documents), mask=read_array("?", n_documents)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [start, stop). Only the overlapping blocks are read and verified."""
        if not 0 <= start < stop <= self.bounds[-1]:
            raise IndexError(
                f"{start}:{stop} is not a range within {self.bounds[-1]} ids"
            )
        first_block, block_offset = divmod(int(start), self._block_tokens)
        blocks = map(
            self._read_block, range(first_block, -(-int(stop) // self._block_tokens))
        )
        return np.concatenate(list(blocks))[block_offset : block_offset + stop - start]

    def _read_block(self, block_index: int) -> np.ndarray:
        self._file.seek(self._block_offsets[block_index])
        block = self._file.read(
            self._block_offsets[block_index + 1] - self._block_offsets[block_index]
        )
        if zlib.crc32(block) != self._checksums[block_index]:
            raise ValueError(f"Block {block_index} of the token shard is damaged")
        count = min(
            self._block_tokens, int(self.bounds[-1]) - block_index * self._block_tokens
        )
        return unpack_bits(block, self.bits, count)
