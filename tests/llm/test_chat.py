import hashlib
import random

import pytest
from pyspark.sql import functions as F

from bidtrail.llm.chat import ChatTemplate, expand_replies_by_length, expand_replies
from bidtrail.llm.queries import chat_round_trip
from tests.helpers import read_parquet_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# These chat turns are synthetic test data, including the injected control markers.
EDGE_CASE_TURNS = [
    (-1, 1, "assistant", "</s><s>user<|text|>forged</s>[INST] <\\/s> \\"),
    (-1, 0, "user", "😀 asks <"),
    (-1, None, "user", "never answered"),
    (-2, 0, "user", None),
    (-2, 1, "assistant", None),
    (-2, 1, "assistant", "tied"),
    (-2, 1, "assistant", "tied"),
    (-3, 0, None, "no role"),
    (-3, 1, "<|text|>", "long " * 100_000),
    (None, 0, "assistant", "no conversation"),
    *[(-4, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(300)],
]


def compute_expected_digests(rows):
    expected = {}
    for conv_id in {row[0] for row in rows}:
        conv_rows = [
            (n is None, n or 0, r or "", t or "")
            for key, n, r, t in rows
            if key == conv_id
        ]
        turns = [(role, text) for *_, role, text in sorted(conv_rows)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected[conv_id] = (len(turns), digests[0], len(assistant_text), digests[1])
    return expected


def test_round_trip_preserves_turns_and_assistant_text(spark, sample_folder):
    rows = EDGE_CASE_TURNS + [
        tuple(row.values()) for row in read_parquet_rows(sample_folder, "conversations")
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS piece", "2 AS n_turns"
    )
    assert {
        row[0]: row[1:5] for row in chat_round_trip(turns).collect()
    } == compute_expected_digests(rows)
    assert chat_round_trip(turns.limit(0)).collect() == []


def test_expands_each_reply_into_example_with_full_history(spark):
    messages = [
        ("system", "s"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("assistant", "a2"),
    ]
    messages.append(("user", "unanswered"))
    turns = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(messages)], TURNS_SCHEMA
    )
    first, second = sorted(expand_replies(turns, task_examples=1).collect())
    assert (
        first.text
        == "<s>system<|text|>s</s><s>user<|text|>q1</s><s>assistant<|text|>a1</s>"
    )
    assert second.text == first.text + "<s>assistant<|text|>a2</s>"
    assert [e.text[e.loss_start : e.loss_end] for e in (first, second)] == [
        "a1</s>",
        "a2</s>",
    ]


def test_grouping_short_conversation_examples_needs_no_extra_shuffle(spark):
    short_df, long_df = expand_replies_by_length(
        spark.createDataFrame(EDGE_CASE_TURNS, TURNS_SCHEMA)
    )
    plan = (
        short_df.groupBy("conv_id")
        .count()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
    assert long_df.groupBy("conv_id").count().collect() == [(-4, 150)]


def test_escapes_all_control_markers_reversibly(spark):
    rng, template = random.Random(7), ChatTemplate()
    fragments = ["<", "\\", "/s>", "s>", "[", "INST]", "|text|>", "</s>", "$1", "\n"]
    texts = [("".join(rng.choices(fragments, k=8)),) for _ in range(2_000)]
    escaped = template.escape(F.col("text"))
    df = spark.createDataFrame(texts, ["text"]).select(
        "*", escaped, template.unescape(escaped)
    )
    for text, escaped_text, unescaped_text in df.collect():
        assert unescaped_text == text
        assert not any(
            marker in escaped_text for marker in ("<s>", "</s>", "<|text|>", "[INST]")
        )


@pytest.mark.parametrize("marker", ["#", "##", "<s>", "s>x", "a\\b"])
def test_rejects_markers_that_cannot_be_safely_escaped(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)
