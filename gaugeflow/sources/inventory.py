"""A file index that avoids listing directories.

Tasks that write files also record their paths and sizes in small Parquet part files:

    <folder>/inventory/<directory>/parts/<edition>-<id>.parquet
    <folder>/inventory/<directory>/manifests/000001.json

The files are the source of truth, and the inventory is used only while it is *sealed*, meaning that its latest
manifest is valid. A task invalidates the manifest before writing its first file, and the job publishes a new one once
all tasks have finished. The manifest also stores the directory's modification time, so adding or removing a file
externally invalidates it too. Object stores have no such timestamp, so call `take_stock` after external changes there.

An invalid manifest does not affect correctness. Files requested by path are then looked up individually, in parallel
across tasks, and only jobs that need every file fall back to a full directory listing.
"""

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.execution import materialize, write_with_metrics, repartition_for_compute
from gaugeflow.relational.rows import create_empty_df, union_all
from gaugeflow.schemas import LONG, TEXT, record
from gaugeflow.sources import filesystem
from gaugeflow.sources.releases import Release, find_release, publishing

FILE_SIZES_SCHEMA = record(file_path=TEXT, n_bytes=LONG)

# A part is flushed once the files it lists reach this count or total size.
_PART_FILES, _PART_BYTES = 100_000, 128 << 20

# On a mounted file system, each worker reads all entry names, which is cheap, and stats only its own shard of files.
_MAX_LISTING_WORKERS = 16


@dataclass(frozen=True)
class Listing:
    """Distinct `files` (file_path, n_bytes) partitioned across tasks. `largest` is an upper bound on their size."""

    files: DataFrame
    largest: int

    @classmethod
    def of(cls, files: DataFrame, max_file_bytes: int | None = None) -> "Listing":
        """Build a listing. Without a size bound, materialize `files` first so that all readers see the same files."""
        if max_file_bytes is None:
            files, max_file_bytes = write_with_metrics(
                materialize, files, "coalesce(max(n_bytes), 0)"
            )
        return cls(
            repartition_for_compute(files, "file_path")
            .groupBy("file_path")
            .agg(F.max("n_bytes").alias("n_bytes")),
            max_file_bytes,
        )


@dataclass
class InventoryWriter:
    """Per-task writer of inventory parts under `prefix`. The `unsealed` marker file signals that parts are needed."""

    prefix: str
    unsealed: str | None = None
    part_bytes: int = _PART_BYTES
    largest: int = 0
    _files: list[tuple[str, int]] = field(default_factory=list)
    _n_bytes: int = 0
    _has_unsealed: bool = False

    def unseal(self) -> None:
        if not self._has_unsealed:
            filesystem.write_atomically_in_task(
                *filesystem.resolve_arrow_path(self.unsealed), []
            )
            self._has_unsealed = True

    def add(self, file_path: str, n_bytes: int) -> None:
        self._files.append((file_path, n_bytes))
        self._n_bytes += n_bytes
        if len(self._files) >= _PART_FILES or self._n_bytes >= self.part_bytes:
            self.flush()

    def flush(self) -> None:
        """Flush the buffer. Once any task has written, record existing files too, as a failed attempt may have left them."""
        if self._files and (
            self.unsealed is None or filesystem.exists_in_task(self.unsealed)
        ):
            pq.write_table(
                pa.Table.from_batches(_to_record_batches(self._files)),
                buffer := pa.BufferOutputStream(),
            )
            arrow_fs, prefix = filesystem.resolve_arrow_path(self.prefix)
            filesystem.write_atomically_in_task(
                arrow_fs, f"{prefix}{uuid.uuid4().hex}.parquet", [buffer.getvalue()]
            )
        self._files, self._n_bytes = [], 0


def _to_record_batches(files: Iterable[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    files = iter(files)
    while batch := list(islice(files, _PART_FILES)):
        yield pa.record_batch(list(zip(*batch)), FILE_SIZES_SCHEMA.names)


def _write_inventory_parts(files: DataFrame, writer: InventoryWriter) -> int:
    """Write inventory parts for a DataFrame of files and return the largest file size."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in zip(*batch.to_pydict().values()):
                writer.add(*file)
            yield batch.select(["n_bytes"])
        writer.flush()

    return (
        files.mapInArrow(write_partition, "n_bytes long")
        .agg(F.max("n_bytes"))
        .first()[0]
        or 0
    )


@dataclass(frozen=True)
class Inventory:
    """Non-recursive index of the files in one `directory` of a folder. Neither needs to exist."""

    spark: SparkSession
    folder: str
    directory: str

    def is_sealed(self) -> bool:
        return self._seal() is not None

    def listing(self) -> Listing:
        """List all files without opening them."""
        manifest = self._seal()
        return (
            Listing.of(self._walk())
            if manifest is None
            else Listing.of(self._recorded(manifest), manifest.notes["largest"])
        )

    def locate(self, paths: DataFrame) -> Listing:
        """Return the files that exist among the given `file_path` values, without listing the directory."""
        if self._stamp() is None:
            return Listing(create_empty_df(self.spark, FILE_SIZES_SCHEMA), 0)
        manifest = self._seal()
        paths = paths.select("file_path").distinct()
        if manifest is None:
            return Listing.of(self._look_up(paths))
        return Listing.of(
            self._recorded(manifest).join(paths, "file_path", "left_semi"),
            manifest.notes["largest"],
        )

    def take_stock(self) -> None:
        """Rebuild the inventory from a full directory listing and publish it as a new edition."""
        edition, mtime = uuid.uuid4().hex, self._stamp()
        self._publish(
            edition,
            mtime,
            _write_inventory_parts(
                self._walk(), InventoryWriter(self._prefix(self._home, edition))
            ),
        )

    @contextmanager
    def recording(self) -> Iterator[InventoryWriter | None]:
        """Yield a writer for tasks that write files. On exit, its `largest` must be an upper bound on their sizes.

        Yields None if the directory has no valid manifest. The inventory is then rebuilt on exit, except in object stores.
        """
        manifest = self._seal()
        if self._stamp() is None:
            filesystem.make_folder(self.spark, f"{self.folder}/{self.directory}")
            manifest = self._publish(uuid.uuid4().hex, self._stamp(), 0)
        if manifest is None:
            yield None
            if self._stamp():
                self.take_stock()
            return
        edition = manifest.notes["edition"]
        marker_path = filesystem.qualify(self.spark, self._unsealed(manifest))
        yield (
            writer := InventoryWriter(self._prefix(self._home, edition), marker_path)
        )
        if filesystem.exists(self.spark, marker_path):
            self._publish(
                edition, self._stamp(), max(writer.largest, manifest.notes["largest"])
            )

    def arrivals(self, untracked_dir: str, batch_bytes: int) -> DataFrame:
        """Stream the non-empty files, deduplicated by path, as parts appear in the inventory or in `untracked_dir`."""
        options = {
            "maxFilesPerTrigger": max(batch_bytes // _PART_BYTES, 1),
            "maxFileAge": "36500d",
        }
        reader = self.spark.readStream.schema(FILE_SIZES_SCHEMA).options(**options)
        indexed_files = union_all(
            *(
                reader.parquet(self._parts_in(base_dir))
                for base_dir in (self._home, untracked_dir)
            )
        )
        return indexed_files.filter("n_bytes > 0").dropDuplicates(["file_path"])

    def note_strays(self, untracked_dir: str, batch_bytes: int) -> None:
        """Record files missing from all parts in `untracked_dir`. Runs a Spark job only after external changes."""
        if self.is_sealed():
            return
        # Read the mtime after checking the manifest, so it covers the invalidating change and that is listed only once.
        mtime = self._stamp()
        last_release = find_release(self.spark, untracked_dir)
        if mtime is None or (
            mtime and last_release and last_release.notes["stamp"] == mtime
        ):
            return
        indexed_files = self.spark.read.schema(FILE_SIZES_SCHEMA).parquet(
            *map(self._parts_in, (self._home, untracked_dir))
        )
        new_files = (
            self._walk()
            .join(indexed_files.filter("n_bytes > 0"), "file_path", "left_anti")
            .filter("n_bytes > 0")
        )
        with publishing(self.spark, untracked_dir) as release:
            _write_inventory_parts(
                new_files,
                InventoryWriter(
                    self._prefix(untracked_dir, "stray"),
                    part_bytes=min(batch_bytes, _PART_BYTES),
                ),
            )
            release.notes["stamp"] = mtime

    @property
    def _home(self) -> str:
        return f"{self.folder}/inventory/{self.directory}"

    def _parts_in(self, base_dir: str) -> str:
        filesystem.make_folder(self.spark, f"{base_dir}/parts")
        return f"{base_dir}/parts"

    def _prefix(self, base_dir: str, edition: str) -> str:
        return f"{filesystem.qualify(self.spark, self._parts_in(base_dir))}/{edition}-"

    def _stamp(self) -> int | None:
        return filesystem.directory_stamp(self.spark, f"{self.folder}/{self.directory}")

    def _unsealed(self, manifest: Release) -> str:
        return f"{self._home}/manifests/{manifest.number:06d}.unsealed"

    def _seal(self) -> Release | None:
        manifest = find_release(self.spark, self._home)
        is_current = manifest is not None and manifest.notes["stamp"] == self._stamp()
        return (
            manifest
            if is_current
            and not filesystem.exists(self.spark, self._unsealed(manifest))
            else None
        )

    def _publish(self, edition: str, mtime: int | None, max_file_bytes: int) -> Release:
        self._parts_in(self._home)
        with publishing(self.spark, self._home) as manifest:
            manifest.notes.update(edition=edition, stamp=mtime, largest=max_file_bytes)
        return manifest

    def _recorded(self, manifest: Release) -> DataFrame:
        reader = self.spark.read.schema(FILE_SIZES_SCHEMA).option(
            "pathGlobFilter", f"{manifest.notes['edition']}-*"
        )
        return reader.parquet(f"{self._home}/parts")

    def _look_up(self, paths: DataFrame) -> DataFrame:
        qualified_path = filesystem.qualify(self.spark, self.folder)

        def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, root = filesystem.resolve_arrow_path(qualified_path)
            for batch_paths in (batch["file_path"].to_pylist() for batch in batches):
                infos = arrow_fs.get_file_info(
                    [filesystem.inside(root, path) for path in batch_paths]
                )
                yield from _to_record_batches(
                    (path, info.size)
                    for path, info in zip(batch_paths, infos)
                    if info.is_file
                )

        return repartition_for_compute(paths, "file_path").mapInArrow(
            stat_files, FILE_SIZES_SCHEMA
        )

    def _walk(self) -> DataFrame:
        """List the directory. Non-mounted file systems use a single task because Arrow cannot list them by prefix."""
        if self._stamp() is None:
            return create_empty_df(self.spark, FILE_SIZES_SCHEMA)
        directory = self.directory
        qualified_path = filesystem.qualify(
            self.spark, f"{self.folder}/{self.directory}"
        )
        is_mounted = qualified_path.startswith("file:")
        n_shards = (
            min(self.spark.sparkContext.defaultParallelism, _MAX_LISTING_WORKERS)
            if is_mounted
            else 1
        )

        def list_shard(shard_id: int) -> Iterator[tuple[str, int]]:
            arrow_fs, path = filesystem.resolve_arrow_path(qualified_path)
            if not is_mounted:
                infos = arrow_fs.get_file_info(fs.FileSelector(path))
                yield from (
                    (f"{directory}/{info.base_name}", info.size)
                    for info in infos
                    if info.is_file
                )
                return
            with os.scandir(path) as entries:
                shard_entries = (
                    entry
                    for entry in entries
                    if zlib.crc32(os.fsencode(entry.name)) % n_shards == shard_id
                )
                completed_files = (
                    entry
                    for entry in shard_entries
                    if not filesystem.is_temp_file(entry.name) and entry.is_file()
                )
                yield from (
                    (f"{directory}/{entry.name}", entry.stat().st_size)
                    for entry in completed_files
                )

        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id in (
                row_id for batch in batches for row_id in batch["id"].to_pylist()
            ):
                yield from _to_record_batches(list_shard(shard_id))

        return self.spark.range(0, n_shards, numPartitions=n_shards).mapInArrow(
            list_partition, FILE_SIZES_SCHEMA
        )
