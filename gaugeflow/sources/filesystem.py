"""File utilities for any file system that the Spark session can access."""

import posixpath
import re
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyarrow import Buffer, fs
from pyspark.sql import SparkSession

# File systems that update a directory's modification time when an entry is added or removed.
_WITH_DIRECTORY_TIMES = ("file:", "hdfs:", "viewfs:")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # Use the fully qualified class name: chained attribute access costs one failed class lookup per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way on every node."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path from `qualify` to an Arrow file system and the path within it. Needs no Spark session."""
    if qualified_path.startswith("file:"):
        return fs.LocalFileSystem(), qualified_path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", qualified_path))


def inside(root: str, file_path: str) -> str:
    if {"", ".", ".."} & set(file_path.split("/")):
        raise ValueError(f"{file_path!r} is not a plain path inside the folder")
    return f"{root}/{file_path}"


def exists_in_task(qualified_path: str) -> bool:
    arrow_fs, path = resolve_arrow_path(qualified_path)
    return arrow_fs.get_file_info(path).is_file


def write_atomically_in_task(
    arrow_fs: fs.FileSystem, path: str, blocks: Iterable[bytes | Buffer]
) -> int:
    """Write to a hidden temp file unique to this attempt, rename it to `path`, and return its size in bytes."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.tmp"
    with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
        n_bytes = sum(map(stream.write, blocks))
    arrow_fs.move(temp_path, path)
    return n_bytes


def is_temp_file(name: str) -> bool:
    return name.endswith(".tmp")


def directory_stamp(spark: SparkSession, path: str) -> int | None:
    """Return a directory's modification time for change detection: None if it is missing, always 0 in an object store.

    Blocks until the file system's clock has advanced, so that no later change can have the same timestamp.
    """
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return None
    if not qualify(spark, path).startswith(_WITH_DIRECTORY_TIMES):
        return 0
    mtime_ms = hadoop_fs.getFileStatus(hadoop_path).getModificationTime()
    resolution_secs = 0.02 if mtime_ms % 1000 else 2.0
    time.sleep(
        min(max(mtime_ms / 1000 + resolution_secs - time.time(), 0), resolution_secs)
    )
    return mtime_ms


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


@contextmanager
def new_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary path under `parent` and delete it recursively on exit."""
    path = f"{parent}/{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
        hadoop_fs.delete(hadoop_path, True)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def signature(spark: SparkSession, path: str) -> tuple[str, int, int, int]:
    """Return (qualified path, size in bytes, file count, modification time) for detecting changes to an input."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = hadoop_fs.getContentSummary(hadoop_path)
    status = hadoop_fs.getFileStatus(hadoop_path)
    return (
        qualify(spark, path),
        summary.getLength(),
        summary.getFileCount(),
        status.getModificationTime(),
    )


def read_small_file(spark: SparkSession, path: str) -> str:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically. If it already exists, leave it unchanged and raise `FileExistsError`."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = hadoop_fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if hadoop_fs.exists(hadoop_path) or not hadoop_fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
