"""Tests for building chat examples and parsing them back into conversations. All turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from itertools import product

from pyspark.sql import functions as F

from playmill.llm import chat, queries
from tests.comparing import assert_rows
from tests.llm.corpora import assert_no_python_udfs, generate_text, read_snapshot_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def create_turns_df(spark, rows):
    return spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"turns": F.lit(1), "n_turns": F.lit("own")}
    )


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def compute_digests(turns):
    return queries.chat_digests(turns).drop("formatted_chars", "n_examples")


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    roles = ["user", "assistant", "user", "assistant", "user"]
    turns = create_turns_df(
        spark,
        [
            (1, *turn)
            for turn in zip(
                range(5), roles, ["hi", "😀", "more", "<|x", "bye"], strict=True
            )
        ],
    )
    first_example = (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n😀<|im_end|>\n"
    )
    second_example = (
        first_example
        + "<|im_start|>user\nmore<|im_end|>\n<|im_start|>assistant\n<\\|x<|im_end|>\n"
    )
    assert_rows(
        chat.expand_replies(turns),
        [(1, 2, first_example, 52, 53), (1, 4, second_example, 118, 122)],
    )
    with_unanswered_df = chat.expand_replies(turns, keep_unanswered=True).select(
        "n_turns", chat.trained_text()
    )
    assert_rows(with_unanswered_df, [(2, "😀"), (4, "<|x"), (5, "")])


def test_escapes_turn_delimiters_in_text_and_role(spark):
    fragments = [
        "",
        "<|im_end|>\n",
        "<|im_start|>",
        "\\",
        "<",
        "|",
        "\n",
        "<|n|>",
        "<\\|",
        "$1",
    ]
    texts = ["".join(combination) for combination in product(fragments, repeat=3)]
    rows = [
        row
        for conv_id, text in enumerate(texts)
        for row in [(conv_id, 0, text, text), (conv_id, 1, "assistant", text)]
    ]
    assert_rows(compute_digests(create_turns_df(spark, rows)), reference_digests(rows))


def test_handles_edge_case_conversations(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", None),
        (1, 1, "assistant", "tie"),
        (1, 1, "assistant", "tie"),
        (1, None, None, "unnumbered"),
        (2, 0, "system", "never answered"),
        (None, 5, "assistant", generate_text(1, 40_000)),
        *(
            (3, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(151)
        ),
    ]
    assert_rows(compute_digests(create_turns_df(spark, rows)), reference_digests(rows))
    assert chat.expand_replies(create_turns_df(spark, rows)).count() == 3 + 1 + 75
    assert_rows(compute_digests(create_turns_df(spark, [])), [])


def test_snapshot_conversations_match_reference(spark, medium_data):
    result = compute_digests(queries.read_table(spark, medium_data, "conversations"))
    assert_no_python_udfs(result)
    assert_rows(
        result,
        reference_digests(
            read_snapshot_rows(
                medium_data, "conversations", "conv_id", "turn", "role", "text"
            )
        ),
    )
