"""Digests of formatted conversations, computed only from the formatted text and its loss spans.

Matching digests before and after formatting verify that the chat template is lossless and the loss mask is aligned.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gaugeflow.llm.batches import iter_batch_chunks
from gaugeflow.llm.chat_format import parse_turns, unescape
from gaugeflow.schemas import LONG, TEXT, record

_DIGESTS_SCHEMA = record(
    conv_id=LONG,
    n_turns=LONG,
    turns_sha256=TEXT,
    loss_chars=LONG,
    loss_sha256=TEXT,
    formatted_chars=LONG,
    n_tokens=LONG,
    n_attachments=LONG,
)
_ROWS_PER_BATCH = 4096


def _digest_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    totals = dict.fromkeys(_DIGESTS_SCHEMA.names, 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for segment in segments:
        formatted = segment["formatted"]
        segment_start = segment["start"]
        for role, content in parse_turns(formatted):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(
                formatted[span["start"] - segment_start : span["end"] - segment_start]
            )
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted)
        totals["n_tokens"] += segment["n_tokens"]
        totals["n_attachments"] += len(segment["attachments"])
    return totals | {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segments = chain.from_iterable(
        chunk.to_pylist() for chunk in iter_batch_chunks(batches, "formatted")
    )
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(segments, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(_DIGESTS_SCHEMA))


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Return counts and SHA-256 digests of the turns and loss text per conversation from `format_conversations`.

    Each turn is hashed as role, newline, content, newline. Partial SHA-256 results cannot be merged, so a single
    task streams a conversation's rows in order, without holding the whole conversation in memory.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "start"
    )
    return sorted_df.mapInArrow(_digest_sorted_batches, _DIGESTS_SCHEMA)
