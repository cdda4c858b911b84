"""Read and write folders of text files with exact file names, as DataFrames of (file_path, file_text).

Spark's built-in sinks generate their own file names. Its sources list files on the driver and skip those that are
empty or whose names start with `_` or `.`. Tasks therefore read and write these files through Arrow file systems,
and an `Inventory` tracks which files exist. Paths in DataFrames are relative to the folder.

File content is a column computed from the path. Spark therefore pushes any later filter on the path, or on a code
derived from it, below the read, so filtered-out files are never opened.
"""

import hashlib
import io
import posixpath
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gaugeflow.execution import (
    materialize,
    write_with_metrics,
    new_scratch_path,
    repartition_for_compute,
)
from gaugeflow.relational.skew import HotKeys, get_max_rows_per_task
from gaugeflow.sources import filesystem
from gaugeflow.sources.inventory import Inventory

ByteBlocks = Iterable[bytes | pa.Buffer]
FileContentsFn = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[str, ByteBlocks]]]

_BLOCK_BYTES = 1 << 20
_BATCH_BYTES = 16 << 20


def map_files(
    spark: SparkSession,
    folder: str,
    read: Callable[..., Sequence],
    result_type: pa.DataType,
    *arguments: str | Column,
) -> Column:
    """Return a column that opens each row's `file_path` and applies `read(file, *arguments)`.

    Results are emitted in small batches to limit memory use per task.
    """
    folder_uri = filesystem.qualify(spark, folder)

    @F.arrow_udf(from_arrow_type(result_type))
    def read_file(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_fs, root = filesystem.resolve_arrow_path(folder_uri)
        for batch in batches:
            results, size = [], 0
            for row_number, (file_path, *args) in enumerate(
                zip(*(field.to_pylist() for field in batch.flatten())), 1
            ):
                with io.BufferedReader(
                    arrow_fs.open_input_file(filesystem.inside(root, file_path))
                ) as file:
                    results.append(read(file, *args))
                size += len(results[-1])
                if size >= _BATCH_BYTES or row_number == len(batch):
                    yield pa.array(results, result_type)
                    results, size = [], 0

    return read_file(F.struct("file_path", *arguments))


def decode_utf8(content: Column) -> Column:
    return F.make_valid_utf8(content.cast("string"))


def read_text_files(paths: DataFrame, folder: str) -> DataFrame:
    """Read each `file_path` of a batch or streaming DataFrame into `file_text`, in the task that holds the path."""
    content = map_files(
        paths.sparkSession, folder, lambda file: file.read(), pa.binary()
    )
    return paths.select("file_path", decode_utf8(content).alias("file_text"))


def _iter_file_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return chain.from_iterable(batch["file_path"].to_pylist() for batch in batches)


def _iter_file_blocks(arrow_fs: fs.FileSystem, paths: Iterable[str]) -> Iterator[bytes]:
    for path in paths:
        with arrow_fs.open_input_file(path) as file:
            yield from iter(lambda: file.read(_BLOCK_BYTES), b"")


def _concat_file_pieces(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, ByteBlocks]]:
    """Concatenate the consecutive pieces of each file without creating a Python object per piece."""

    def concat_runs(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
        runs = pc.run_end_encode(batch["file_path"])
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["text"].cast(pa.string())), ""
        )
        return zip(runs.values.to_pylist(), (text.as_buffer() for text in texts))

    for file_path, runs in groupby(
        chain.from_iterable(map(concat_runs, batches)), key=itemgetter(0)
    ):
        yield file_path, map(itemgetter(1), runs)


def _content_matches(arrow_fs: fs.FileSystem, path: str, blocks: ByteBlocks) -> bool:
    with arrow_fs.open_input_file(path) as file:
        return all(
            file.read(len(block)) == bytes(block) for block in blocks
        ) and not file.read(1)


def _write_files(
    df: DataFrame,
    iter_contents: FileContentsFn,
    folder: str,
    inventoried: Sequence[str] = (),
) -> int:
    spark = df.sparkSession
    folder_uri = filesystem.qualify(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = filesystem.resolve_arrow_path(folder_uri)
        stats, created_dirs = Counter(), set()
        for file_path, blocks in iter_contents(batches):
            path = filesystem.inside(root, file_path)
            recorder = recorders.get(posixpath.dirname(file_path))
            if posixpath.dirname(path) not in created_dirs:
                created_dirs.add(posixpath.dirname(path))
                arrow_fs.create_dir(posixpath.dirname(path))
            n_bytes = arrow_fs.get_file_info(path).size
            if n_bytes is None:
                if recorder:
                    recorder.unseal()
                n_bytes = filesystem.write_atomically_in_task(arrow_fs, path, blocks)
                stats["written"] += 1
            elif not _content_matches(arrow_fs, path, blocks):
                stats["conflicting"] += 1
            if recorder:
                recorder.add(file_path, n_bytes)
                stats["largest"] = max(stats["largest"], n_bytes)
        for recorder in recorders.values():
            recorder.flush()
        yield pa.record_batch(
            {name: [stats[name]] for name in ("written", "conflicting", "largest")}
        )

    with ExitStack() as stack:
        opened = (
            (name, stack.enter_context(Inventory(spark, folder, name).recording()))
            for name in inventoried
        )
        recorders = {name: recorder for name, recorder in opened if recorder}
        task_stats = df.mapInArrow(
            write_partition, "written long, conflicting long, largest long"
        ).collect()
        for recorder in recorders.values():
            recorder.largest = max((task.largest for task in task_stats), default=0)
    if n_conflicts := sum(task.conflicting for task in task_stats):
        raise FileExistsError(
            f"{n_conflicts} files in {folder} exist with other content and were left alone"
        )
    return sum(task.written for task in task_stats)


def write_text_files(
    pieces: DataFrame, folder: str, inventoried: Sequence[str] = ()
) -> int:
    """Write rows of (file_path, position, text) as UTF-8 files and return the number of new files.

    Each file is the concatenation of its pieces, ordered by position. Pieces are computed across the cluster, sorted
    with spill to disk and streamed out, so no file is ever held in memory, and each file appears atomically.
    Existing files are never overwritten: a rerun or task retry skips identical content, and different content raises
    `FileExistsError`. The inventories of the `inventoried` directories are kept up to date.
    """
    sorted_df = repartition_for_compute(pieces, "file_path").sortWithinPartitions(
        "file_path", "position"
    )
    return _write_files(
        sorted_df.select("file_path", "text"), _concat_file_pieces, folder, inventoried
    )


def write_uneven_files(
    pieces: DataFrame, folder: str, inventoried: Sequence[str] = ()
) -> int:
    """Like `write_text_files`, but for skewed data where a file may have too many pieces for one task to sort.

    Such a file is range-partitioned and sorted into fragments in parallel. One task then concatenates them in order.
    """
    spark = pieces.sparkSession
    pieces, n_pieces = write_with_metrics(materialize, pieces, "count(*)")
    regular_df, skewed_df = HotKeys.of(pieces, ["file_path"], n_pieces).split(pieces)
    n_written = write_text_files(regular_df, folder, inventoried)
    if skewed_df is None:
        return n_written

    def concat_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, ByteBlocks]]:
        arrow_fs, root = filesystem.resolve_arrow_path(fragments_uri)
        for file_path in _iter_file_paths(batches):
            selector = fs.FileSelector(
                f"{root}/{hashlib.sha256(file_path.encode()).hexdigest()}"
            )
            committed_paths = (
                info.path
                for info in arrow_fs.get_file_info(selector)
                if not filesystem.is_temp_file(info.base_name)
            )
            yield file_path, _iter_file_blocks(arrow_fs, sorted(committed_paths))

    with filesystem.new_subfolder(
        spark, new_scratch_path(spark, "steps/fragments")
    ) as fragments_dir:
        fragments_uri = filesystem.qualify(spark, fragments_dir)
        sort_keys = ["file_path", "position"]
        sorted_df = skewed_df.repartitionByRange(
            n_pieces // get_max_rows_per_task(spark) + 1, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        fragment_path = F.format_string(
            "%s/%09d", F.sha2("file_path", 256), F.spark_partition_id()
        )
        _write_files(
            sorted_df.select(fragment_path.alias("file_path"), "text"),
            _concat_file_pieces,
            fragments_dir,
        )
        paths = repartition_for_compute(
            skewed_df.select("file_path").distinct(), "file_path"
        )
        return n_written + _write_files(paths, concat_fragments, folder, inventoried)


def copy_files(
    paths: DataFrame, source_folder: str, folder: str, inventoried: Sequence[str] = ()
) -> int:
    """Copy each distinct `file_path` byte for byte, with the same guarantees as `write_text_files`."""
    source_uri = filesystem.qualify(paths.sparkSession, source_folder)

    def iter_contents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, ByteBlocks]]:
        arrow_fs, root = filesystem.resolve_arrow_path(source_uri)
        return (
            (path, _iter_file_blocks(arrow_fs, [filesystem.inside(root, path)]))
            for path in _iter_file_paths(batches)
        )

    return _write_files(
        repartition_for_compute(paths.select("file_path"), "file_path"),
        iter_contents,
        folder,
        inventoried,
    )
