"""Apply a chat template to conversations of typed content parts for training.

    <turn>user<content>What is this? <image></turn>
    <turn>assistant<content>A weir.</turn>

Text is written inline. Each image, audio clip or document becomes a placeholder. The n-th placeholder maps to the
n-th attachment, which records the URI and the number of tokens the placeholder expands to. Control tokens that
appear in the text itself are escaped with a backslash after the `<`; the text is otherwise unchanged.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from gaugeflow.llm.batches import flatten_binary_column, iter_chunk_slices
from gaugeflow.llm.steps import store, sum_preceding, with_running_total
from gaugeflow.llm.tokenization import Encoder, Vocabulary
from gaugeflow.relational.skew import HotKeys
from gaugeflow.schemas import DOUBLE, INT, LONG, TEXT, record

PART = record(
    type=TEXT, text=TEXT, uri=TEXT, width=INT, height=INT, seconds=DOUBLE, pages=INT
)
TURNS_SCHEMA = record(conv_id=LONG, turn=LONG, role=TEXT, parts=ArrayType(PART))

_FORMATTED_TURNS_SCHEMA = record(
    conv_id=LONG,
    turn=LONG,
    formatted=TEXT,
    n_tokens=LONG,
    loss_spans=ArrayType(record(start=LONG, end=LONG)),
    attachments=ArrayType(
        record(start=LONG, end=LONG, type=TEXT, uri=TEXT, n_tokens=LONG)
    ),
)

_TURN = "<turn>"
_CONTENT = "<content>"
_END_TURN = "</turn>\n"
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:/?turn|content|image|audio|document)>)"
_TO_ESCAPE = re.compile(f"<{_CONTROL_TOKEN_LOOKAHEAD}")
_ESCAPED = re.compile(rf"<\\{_CONTROL_TOKEN_LOOKAHEAD}")


def escape(text: str) -> str:
    """Escape control tokens, including ones that already look escaped, so that `unescape` is an exact inverse."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return the unescaped (role, content) of each turn. Placeholders are left in the content."""
    turns = (
        turn.removeprefix(_TURN).split(_CONTENT)
        for turn in formatted.split(_END_TURN)[:-1]
    )
    return [(unescape(role), unescape(content)) for role, content in turns]


@dataclass(frozen=True)
class ChatFormat:
    """Configures which roles contribute to the loss and how many tokens each attachment type expands to.

    A size that is null, non-positive or implausibly large is treated as unknown and uses the `default_` value.
    """

    learned_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    default_pixels: int = 448
    tokens_per_second: int = 25
    default_seconds: float = 30.0
    tokens_per_page: int = 256
    default_pages: int = 1


def _size_or_default(size: float | None, default: float) -> float:
    return size if size is not None and 0 < size < 1e6 else default


def _infer_part_type(part: dict) -> str:
    if part["type"] in ("text", "image", "audio", "document"):
        return part["type"]
    return "text" if part["uri"] is None else "document"


class _TurnVisitor:
    """Formats a single turn. Each control token counts as one token; the caller counts the tokens in `texts`."""

    def __init__(
        self, role: str, parts: list[dict | None], chat_format: ChatFormat
    ) -> None:
        self._format = chat_format
        self._is_learned = role in chat_format.learned_roles
        self._pieces, self._length = [], 0
        self.texts = [escape(role)]
        self.loss_spans = []
        self.attachments = []
        self.n_other_tokens = len((_TURN, _CONTENT, _END_TURN))
        self._write(_TURN + self.texts[0] + _CONTENT)
        for part_type, group in groupby(filter(None, parts), _infer_part_type):
            if part_type == "text":
                # Merge adjacent text parts before escaping, since a control token could span a part boundary.
                group = [{"text": "".join(part["text"] or "" for part in group)}]
            for part in group:
                getattr(self, f"visit_{part_type}")(part)
        self._write(_END_TURN)
        self.formatted = "".join(self._pieces)

    def visit_text(self, part: dict) -> None:
        self.texts.append(escape(part["text"]))
        start, end = self._write(self.texts[-1])
        if self._is_learned and end > start:
            self.loss_spans.append((start, end))

    def visit_image(self, part: dict) -> None:
        dimensions = (
            _size_or_default(part[field], self._format.default_pixels)
            for field in ("width", "height")
        )
        self._attach(
            "image",
            part,
            math.prod(
                math.ceil(pixels / self._format.patch_pixels) for pixels in dimensions
            ),
        )

    def visit_audio(self, part: dict) -> None:
        seconds = _size_or_default(part["seconds"], self._format.default_seconds)
        self._attach("audio", part, math.ceil(seconds * self._format.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        pages = _size_or_default(part["pages"], self._format.default_pages)
        self._attach("document", part, pages * self._format.tokens_per_page)

    def _attach(self, part_type: str, part: dict, n_tokens: int) -> None:
        self.attachments.append(
            (*self._write(f"<{part_type}>"), part_type, part["uri"], n_tokens)
        )
        self.n_other_tokens += n_tokens

    def _write(self, text: str) -> tuple[int, int]:
        self._pieces.append(text)
        self._length += len(text)
        return self._length - len(text), self._length


def _count_tokens(encoder: Encoder, texts: list[str]) -> Iterator[int]:
    column = pa.array(texts, pa.large_string())
    for row_slice in iter_chunk_slices(flatten_binary_column(column)[1]):
        yield from np.diff(encoder.encode(column[row_slice])[1]).tolist()


def text_to_parts(text: Column) -> Column:
    """Build the `parts` array for a plain-text turn."""
    return F.array(
        F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"))
    )


def format_turns(
    turns: DataFrame, vocabulary: Vocabulary, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Format each `TURNS_SCHEMA` row independently, without a shuffle. Spans are code point offsets into the turn."""
    encoder = vocabulary.on_workers(turns.sparkSession)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_turns = zip(batch["role"].to_pylist(), batch["parts"].to_pylist())
            formatted_turns = [
                _TurnVisitor(role or "", parts or [], chat_format)
                for role, parts in raw_turns
            ]
            token_counts = _count_tokens(
                encoder.get(), [text for turn in formatted_turns for text in turn.texts]
            )
            columns = [
                [turn.formatted for turn in formatted_turns],
                [
                    turn.n_other_tokens + sum(islice(token_counts, len(turn.texts)))
                    for turn in formatted_turns
                ],
                [turn.loss_spans for turn in formatted_turns],
                [turn.attachments for turn in formatted_turns],
            ]
            yield pa.record_batch(
                [batch["conv_id"], batch["turn"], *columns],
                schema=to_arrow_schema(_FORMATTED_TURNS_SCHEMA),
            )

    return (
        turns.select(*TURNS_SCHEMA.names)
        .to(TURNS_SCHEMA)
        .mapInArrow(format_batches, _FORMATTED_TURNS_SCHEMA)
    )


def _concat_turns_into_segments(
    positioned_df: DataFrame, segment_chars: int
) -> DataFrame:
    """Concatenate a conversation's formatted turns whose `start` offsets fall in the same `segment_chars` bucket."""

    def shift_spans(column: str) -> Column:
        def shift_span(span: Column) -> Column:
            return span.withField("start", span["start"] + start).withField(
                "end", span["end"] + start
            )

        return F.transform(column, shift_span).alias(column)

    start = F.col("start")
    turn = F.struct(
        start, "formatted", shift_spans("loss_spans"), shift_spans("attachments")
    )
    segments_df = positioned_df.groupBy(
        "conv_id", F.expr(f"start div {segment_chars}")
    ).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return segments_df.select(
        "conv_id",
        F.col("turns")[0]["start"].alias("start"),
        F.array_join("turns.formatted", "").alias("formatted"),
        F.size("turns").cast("long").alias("n_turns"),
        "n_tokens",
        F.flatten("turns.loss_spans").alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
    )


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    chat_format: ChatFormat = ChatFormat(),
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Return each conversation's `formatted` text, `n_turns`, expanded `n_tokens`, `loss_spans` and `attachments`.

    Spans are code point offsets into the conversation. Each output row is a segment with the turns that begin in the
    same `segment_chars` bucket, and `start` is its offset, so arbitrarily long conversations are split across tasks.
    Only long conversations are materialized and range-sorted. The rest are shuffled once, with the same result.

    Turns are ordered by `turn`, nulls last, with ties broken by formatted text; duplicate rows are kept. A null role,
    text, part or parts list is treated as empty, and rows with a null conv_id form one conversation. A part of
    unknown type is a document if it has a uri and text otherwise. Other columns are ignored, and empty input gives
    empty output.
    """

    def format_with_lengths(df: DataFrame) -> DataFrame:
        formatted_df = format_turns(df, vocabulary, chat_format)
        return formatted_df.withColumns(
            {"n_chars": F.length("formatted"), "is_unnumbered": F.isnull("turn")}
        )

    turns = turns.select(*TURNS_SCHEMA.names).to(TURNS_SCHEMA)
    sort_columns = ["is_unnumbered", "turn", "formatted"]
    estimated_chars = F.length(
        F.concat_ws("", "role", "parts.text", "parts.uri")
    ) + len(_TURN + _CONTENT + _END_TURN)
    short_conv_df, long_conv_df = HotKeys.by_weight(
        turns, ["conv_id"], estimated_chars, segment_chars
    ).split(turns)
    start = sum_preceding(
        "n_chars", Window.partitionBy("conv_id").orderBy(*sort_columns)
    )
    segments_df = _concat_turns_into_segments(
        format_with_lengths(short_conv_df).withColumn("start", start), segment_chars
    )
    if long_conv_df is None:
        return segments_df
    positioned_df = with_running_total(
        store(format_with_lengths(long_conv_df)),
        ["conv_id"],
        sort_columns,
        "n_chars",
        "start",
    )
    return segments_df.unionByName(
        _concat_turns_into_segments(positioned_df, segment_chars)
    )
