"""Helpers for processing Arrow batches inside Spark tasks.

Variable-length rows are stored as a flat NumPy array plus `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike
from pyspark.sql import SparkSession

T = TypeVar("T")

_CHUNK_SIZE = 1 << 20
_CHUNK_ROWS = 512

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at twice the chunk size, unless the session already configures a limit.

    A default batch of full documents is tens of megabytes, and each task holds several copies of it off-heap.
    The setting is not restored afterwards, because Spark only reads it when a plan executes.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(2 * _CHUNK_SIZE))


def _release_unused_memory() -> None:
    """Return unused Arrow memory to the OS. Workers are reused across jobs, and their allocators retain freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class WorkerSingleton(Generic[T]):
    """An object built lazily from broadcast arguments, once per Python worker, and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            _release_unused_memory()
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_chunk_slices(offsets: np.ndarray) -> Iterator[slice]:
    """Yield row slices that keep intermediate arrays to a few megabytes. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + _CHUNK_SIZE, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + _CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def iter_batch_chunks(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches with `iter_chunk_slices`, based on the byte size of one string or binary column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_chunk_slices(flatten_binary_column(batch[column])[1])
        )
    _release_unused_memory()


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column as flat values and offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def build_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and offsets. Inverse of `flatten_binary_column`."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def build_byte_lookup(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))
