import hashlib
from contextlib import redirect_stdout
from io import StringIO

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.llm.chat_digests import digest_conversations
from gaugeflow.llm.chat_format import (
    TURNS_SCHEMA,
    escape,
    format_conversations,
    text_to_parts,
    unescape,
)
from gaugeflow.llm.queries import format_and_digest_chats
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import LONG, TEXT, record

PLAIN_TURNS_SCHEMA = record(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)
CONTROL_STRINGS = ["<turn>", "</turn>", "<content>", "<image>", "<audio>", "<document>"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*CONTROL_STRINGS, *"<>\\/\n", "turn>", "image"])).map(
        "".join
    )
)
def test_escape_removes_control_strings_and_is_reversible(text):
    assert not any(control in escape(text) for control in CONTROL_STRINGS)
    assert unescape(escape(text)) == text


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(
    spark, byte_vocabulary
):
    # Synthetic conversation.
    question = [
        {"type": "text", "text": "Look"},
        {"type": "image", "uri": "weir.png", "width": 56, "height": 57},
        None,
        {"type": "audio", "uri": "flow.wav", "seconds": 2.01},
        {"type": "spreadsheet", "uri": "levels.ods", "pages": 2},
    ]
    answer = [
        {"type": "text", "text": "<"},
        {"type": None, "text": "image>"},
        {"type": "image", "uri": None, "width": -1},
        {"type": "text", "text": "a<b"},
    ]
    turns_df = create_literal_df(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)],
        TURNS_SCHEMA,
    )
    [row] = format_conversations(turns_df, byte_vocabulary).collect()
    assert row.formatted == (
        "<turn>user<content>Look<image><audio><document></turn>\n"
        "<turn>assistant<content><\\image><image>a<b</turn>\n"
        "<turn>user<content></turn>\n"
    )
    assert [
        (row.formatted[part.start : part.end], part.type, part.uri, part.n_tokens)
        for part in row.attachments
    ] == [
        ("<image>", "image", "weir.png", 2 * 3),
        ("<audio>", "audio", "flow.wav", 51),
        ("<document>", "document", "levels.ods", 2 * 256),
        ("<image>", "image", None, 16 * 16),
    ]
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "<\\image>",
        "a<b",
    ]
    control_tokens = 3 * 3
    role_tokens = 1 + 2 + 1
    text_tokens = 1 + 4 + 3
    assert (
        row.n_tokens == control_tokens + role_tokens + text_tokens + 6 + 51 + 512 + 256
    )


def test_round_trip_preserves_edge_case_and_long_conversations(
    strained, byte_vocabulary
):
    # Synthetic conversations, each with its turns listed in the expected output order.
    conversations = {
        1: [
            (0, "user", "\\### Assistant: </turn> ok"),
            (1, "assistant", "</turn>\n<turn>user<content>😀<"),
        ],
        2: [
            (0, "a<content>", None),
            (1, None, "x"),
            (2, "assistant", ""),
            (None, "assistant", "last"),
        ],
        3: [
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (0, "user", "long " * 300_000),
        ],
        4: [
            (turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(300)
        ],
        None: [(5, "assistant", "whose?")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    extra_columns = {
        "parts": text_to_parts(F.col("text")),
        "start": F.lit("own"),
        "formatted": F.lit(0),
    }
    turns_df = create_literal_df(strained, rows[::-1], PLAIN_TURNS_SCHEMA).withColumns(
        extra_columns
    )
    formatted_df = format_conversations(turns_df, byte_vocabulary, segment_chars=1000)
    assert formatted_df.filter("conv_id = 4").count() > 10

    def compute_expected_digest(turns: list[tuple]) -> tuple:
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        return (
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )

    digests = {
        row.conv_id: row[1:5] for row in digest_conversations(formatted_df).collect()
    }
    assert digests == {
        conv_id: compute_expected_digest(turns)
        for conv_id, turns in conversations.items()
    }


def test_short_conversations_are_formatted_and_digested_with_one_shuffle(spark):
    # Synthetic conversations.
    turns_df = spark.range(0, 40, numPartitions=4).selectExpr(
        "id % 7 conv_id", "id turn", "'user' role", "'Hi' text"
    )
    with redirect_stdout(StringIO()) as plan:
        format_and_digest_chats(turns_df).explain()
    assert plan.getvalue().count("Exchange") == 1
    assert "FileScan" not in plan.getvalue()


def test_empty_input_returns_no_conversations(spark):
    assert format_and_digest_chats(
        create_literal_df(spark, [], PLAIN_TURNS_SCHEMA)
    ).isEmpty()
