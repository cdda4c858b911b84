"""Read and write a tokenized corpus as bit-packed shard files, in ascending doc_id order.

Each task streams its doc_id range into uniquely named shards. A manifest table, published last, commits the
shards to the corpus, so files left by failed or duplicate task attempts are never read.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import repartition_for_compute
from gaugeflow.llm.batches import (
    build_binary_column,
    iter_chunk_slices,
    iter_batch_chunks,
)
from gaugeflow.llm.bit_packing import ShardReader, ShardWriter, required_bit_width
from gaugeflow.llm.steps import select_id_and_text, store, with_running_total
from gaugeflow.llm.tokenization import Vocabulary
from gaugeflow.schemas import LONG, TEXT, record
from gaugeflow.sources import filesystem
from gaugeflow.sources.releases import Release, publishing

_SHARDS_SCHEMA = record(
    task=LONG, number=LONG, file=TEXT, n_documents=LONG, n_tokens=LONG
)

# Caps the size of a writer's in-memory index, even when documents are very short.
_DOCUMENTS_PER_SHARD = 1 << 20


def get_shard_dir(release: Release) -> str:
    """Return the directory containing the files listed in the release's `shards` table."""
    return filesystem.qualify(
        release.spark, f"{release.folder}/{release.directory}/tokens"
    )


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int = 1 << 28,
    block_tokens: int = 1 << 16,
) -> Release:
    """Tokenize each text, append `end_id`, and write the token IDs at the minimum bit width for the vocabulary.

    Publishes a `shards` table listing each `file` with its counts and `start`, the token count of all earlier files.
    A file is closed shortly after reaching `shard_tokens` tokens; documents are never split across files.

    A null or empty text is written as `end_id` alone. Null doc IDs sort first, ties on doc ID are broken by a hash
    of the text, and duplicate rows are preserved. Other columns are ignored. Empty input produces no files.
    """
    if not 0 <= end_id < 1 << 32 or min(shard_tokens, block_tokens) < 1:
        raise ValueError(
            "The end id must fit 32 bits, and shards and blocks must hold at least one id"
        )
    spark = documents_df.sparkSession
    encoder = vocabulary.on_workers(spark)
    bit_width = required_bit_width(max(vocabulary.largest_id(), end_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem.resolve_arrow_path(shard_dir)
        encode = encoder.get().encode
        encoded_chunks = (
            (rows["doc_id"], *encode(rows["text"], end_id))
            for rows in iter_batch_chunks(batches, "text")
        )
        for shard_index, first_chunk in enumerate(encoded_chunks):
            partition_id = TaskContext.get().partitionId()
            file_name = (
                f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.tokens"
            )
            with fs.open_output_stream(f"{root}/{file_name}") as stream:
                writer = ShardWriter(stream, bit_width, block_tokens)
                for chunk in chain([first_chunk], encoded_chunks):
                    writer.append(*chunk)
                    if (
                        writer.n_tokens >= shard_tokens
                        or writer.n_documents >= _DOCUMENTS_PER_SHARD
                    ):
                        break
                writer.finish()
            yield pa.record_batch(
                [
                    [partition_id],
                    [shard_index],
                    [file_name],
                    [writer.n_documents],
                    [writer.n_tokens],
                ],
                _SHARDS_SCHEMA.names,
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(documents_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with publishing(spark, folder) as release:
        shard_dir = get_shard_dir(release)
        filesystem.make_folder(spark, shard_dir)
        shard_stats_df = store(sorted_df.mapInArrow(write_partition, _SHARDS_SCHEMA))
        shards_df = with_running_total(
            shard_stats_df, [], ["task", "number"], "n_tokens", "start"
        )
        release.write("shards", shards_df.drop("task", "number"))
        release.notes.update(bits=bit_width, end_id=end_id)
    return release


def read_token_files(release: Release) -> DataFrame:
    """Return each document's `doc_id`, `start` offset in the corpus, `n_tokens` and `ids` (little-endian uint32)."""
    shard_dir = get_shard_dir(release)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem.resolve_arrow_path(shard_dir)
        for shard_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{shard_info['file']}") as file:
                reader = ShardReader(file)
                for row_slice in iter_chunk_slices(reader.bounds):
                    offsets = reader.bounds[row_slice.start : row_slice.stop + 1]
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[row_slice],
                            "start": shard_info["start"] + offsets[:-1],
                            "n_tokens": offsets[1:] - offsets[:-1],
                            "ids": build_binary_column(
                                reader.read(offsets[0], offsets[-1]),
                                offsets - offsets[0],
                            ),
                        }
                    )

    shards_df = repartition_for_compute(release.read("shards"), "start")
    return shards_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
