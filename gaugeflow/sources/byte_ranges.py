"""Read large text files in parallel byte ranges while preserving record positions.

A record belongs to the range in which it starts. The first line of a range either starts a record or continues a
quoted field, which depends on the preceding text. The first pass therefore scans each range under both assumptions,
counting the records that start in it and checking whether it ends inside quotes. A prefix scan over these summaries
resolves each range's initial quote state and the position of its first record. The second pass reads the ranges.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.execution import with_columns_no_pushdown, repartition_for_compute
from gaugeflow.functions.delimited import QUOTED_TEXT_PATTERN
from gaugeflow.sources.text_files import decode_utf8, map_files

_QUOTED_FIELD = re.compile(rf'"(?<![^;\n]"){QUOTED_TEXT_PATTERN}"?'.encode())
_RECORD_START = re.compile(rb"(?m)^(?!\r?\n|\Z)")
_READ_AHEAD_BYTES = 1 << 16

_RANGE_SCAN_TYPE = pa.list_(
    pa.struct({"n_records": pa.int64(), "ends_quoted": pa.bool_()})
)


def _read_lines_in_range(file: BinaryIO, start: int, stop: int | None) -> bytes:
    """Read the lines that start in a range. The last range has no `stop`, in case the file grew after listing."""
    file.seek(max(start - 1, 0))
    if start:
        file.readline(-1 if stop is None else stop - start + 1)
    if stop is None:
        return file.read()
    lines = file.read(max(stop - file.tell(), 0))
    return lines + file.readline() if lines and not lines.endswith(b"\n") else lines


def _mask_quoted_fields(lines: bytes, starts_quoted: bool) -> bytes:
    """Mask quoted fields with underscores. The result is one byte longer if `starts_quoted` is true."""
    return _QUOTED_FIELD.sub(
        lambda match: b"_" * len(match[0]), b'"' * starts_quoted + lines
    )


def scan_byte_range(
    file: BinaryIO, start: int, stop: int | None, has_quoting: bool
) -> Iterator[tuple[int, bool]]:
    """Yield (n_records, ends_quoted) for a range, first assuming it starts outside quotes, then inside.

    Without quoting, every line counts as a record, including empty lines.
    """
    lines = b"" if stop is None else _read_lines_in_range(file, start, stop)
    for starts_quoted in (False, True):
        if has_quoting:
            masked = _mask_quoted_fields(lines, starts_quoted)
            yield len(_RECORD_START.findall(masked)) - starts_quoted, masked.endswith(
                b"_"
            )
        else:
            yield lines.count(b"\n"), False


def read_range(
    file: BinaryIO, start: int, stop: int | None, starts_quoted: bool, has_quoting: bool
) -> bytes:
    """Read the complete records that start in a byte range."""
    chunks = [_read_lines_in_range(file, start, stop)]
    if starts_quoted:
        first_record_end = _mask_quoted_fields(chunks[0], True).find(b"\n")
        chunks = [chunks[0][first_record_end:] if first_record_end >= 0 else b""]
    is_incomplete = has_quoting and _mask_quoted_fields(chunks[0], False).endswith(b"_")
    while is_incomplete and (
        next_chunk := file.read(_READ_AHEAD_BYTES) + file.readline()
    ):
        record_end = _mask_quoted_fields(next_chunk, True).find(b"\n")
        is_incomplete = record_end < 0
        chunks.append(next_chunk if is_incomplete else next_chunk[:record_end])
    return b"".join(chunks)


def with_range_states(scanned_df: DataFrame) -> DataFrame:
    """Add `starts_quoted` and `position` to rows of (file_path, start, survey). The window has one row per range.

    Each range preserves, toggles or resets the quote state. A range's initial state is therefore the value of the
    most recent reset, flipped once for each toggle since then.
    """
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_if_unquoted, end_if_quoted = (
        F.col("survey")[start_state]["ends_quoted"] for start_state in (0, 1)
    )
    toggles_df = scanned_df.withColumn(
        "n_swaps", F.count_if(end_if_unquoted & ~end_if_quoted).over(preceding_window)
    )
    reset_offset = F.when(
        end_if_unquoted == end_if_quoted, end_if_unquoted.cast("int") - F.col("n_swaps")
    )
    quote_state = (
        F.coalesce(
            F.last(reset_offset, ignorenulls=True).over(preceding_window), F.lit(0)
        )
        + F.col("n_swaps")
    ) % 2
    n_records = F.get("survey", F.col("starts_quoted").cast("int"))["n_records"]
    states_df = toggles_df.withColumn("starts_quoted", quote_state == 1)
    return states_df.withColumn(
        "position", F.coalesce(F.sum(n_records).over(preceding_window), F.lit(0))
    ).drop("survey", "n_swaps")


def read_in_ranges(
    files: DataFrame, folder: str, part_bytes: int, has_quoting: bool
) -> DataFrame:
    """Read files (file_path, n_bytes) as parts (file_path, start, position, file_text).

    `start` is the byte offset of a part's range, and `position` is the number of records before it.
    """
    starts = F.explode(
        F.sequence(
            F.lit(0), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(part_bytes)
        )
    )
    stop = F.when(
        F.col("start") + part_bytes < F.col("n_bytes"), F.col("start") + part_bytes
    )
    ranges = repartition_for_compute(
        files.withColumn("start", starts).withColumn("stop", stop), "file_path", "start"
    )
    spark = files.sparkSession
    quoting_col = F.lit(has_quoting)
    range_scan = map_files(
        spark,
        folder,
        lambda *args: list(scan_byte_range(*args)),
        _RANGE_SCAN_TYPE,
        "start",
        "stop",
        quoting_col,
    )
    resolved_ranges = repartition_for_compute(
        with_range_states(with_columns_no_pushdown(ranges, survey=range_scan)),
        "file_path",
        "start",
    )
    content = map_files(
        spark,
        folder,
        read_range,
        pa.binary(),
        "start",
        "stop",
        "starts_quoted",
        quoting_col,
    )
    return resolved_ranges.select(
        "file_path", "start", "position", decode_utf8(content).alias("file_text")
    )
