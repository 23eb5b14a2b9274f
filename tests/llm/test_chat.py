"""Tests for prefix-target expansion of conversations. All chat turns are synthetic."""

import hashlib
import random

import pytest

from pitchflow.llm.chat import ChatTemplate, expand_examples, extract_trainable_text
from pitchflow.llm.chat_audit import digest_conversations
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import collect_records, values

SAMPLE_CONVERSATION = [
    (1, 0, "system", "S"),
    (1, 1, "user", "U"),
    (1, 2, "assistant", "A</s>"),
    (1, 3, "tool", "T\\"),
]
SAMPLE_CONVERSATION += [(1, 4, "assistant", "B"), (1, 5, "user", "?")]


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def sha256(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    first_example = r"<<SYS>>S<</SYS>>[INST]U[/INST]<s>A<\/s></s>"
    examples = expand_examples(
        make_turns_df(spark, SAMPLE_CONVERSATION[::-1])
    ).withColumn("trainable", extract_trainable_text())
    assert values(
        examples, "n_turns", "text", "loss_start", "loss_length", "trainable"
    ) == [
        (3, first_example, 33, 6, "A</s>"),
        (5, first_example + r"[ROLE]tool[TEXT]T\\[/ROLE]<s>B</s>", 72, 1, "B"),
    ]


def test_splits_long_examples_into_parts(spark):
    template = ChatTemplate(
        {"user": ("<u>", "</u>"), "assistant": ("<a>", "</a>")}, ("<r>", "<t>", "</r>")
    )
    examples = expand_examples(
        make_turns_df(spark, SAMPLE_CONVERSATION[1:]), template, part_turns=2
    )
    assert values(examples, "n_turns", "n_parts", "part_no", "text", "loss_length") == [
        (2, 2, 0, "<u>U</u>", 0),
        (2, 2, 1, "<a>A</s></a>", 5),
        (4, 3, 0, "<u>U</u>", 0),
        (4, 3, 1, r"<a>A</s></a><r>tool<t>T\\</r>", 0),
        (4, 3, 2, "<a>B</a>", 1),
    ]


@pytest.mark.parametrize("number", [None, 7])
def test_part_size_is_bounded_with_duplicate_turn_numbers(spark, number):
    examples = expand_examples(
        make_turns_df(spark, [(1, number, "assistant", "ok")] * 10), part_turns=4
    )
    final_parts = values(examples.filter("is_final"), "part_no", "text")
    assert final_parts == [
        (0, 4 * "<s>ok</s>"),
        (1, 4 * "<s>ok</s>"),
        (2, 2 * "<s>ok</s>"),
    ]
    digests = values(
        digest_conversations(examples),
        "n_turns",
        "n_examples",
        "loss_chars",
        "formatted_chars",
    )
    assert digests == [(10, 10, 20, sum(range(1, 11)) * len("<s>ok</s>"))]


def test_edge_case_and_adversarial_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *"<>[]/\\\n$s🙂",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[TEXT]",
        "[/ROLE]",
        "SYS",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", None, "[TEXT]\\"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(50_000, 1),
        *("".join(rng.choices(fragments, k=6)) for _ in range(500)),
    ]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(-3, 12)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += [*rows[20:30], (50, 0, "user", "never answered")]
    examples = expand_examples(
        with_conflicting_columns(make_turns_df(spark, rows)),
        keep_unanswered=True,
        part_turns=4,
    )
    digests = collect_records(digest_conversations(examples))

    assert sorted((row["conv_id"] for row in digests), key=str) == sorted(
        {row[0] for row in rows}, key=str
    )
    for digest in digests:
        conv_rows = [row for row in rows if row[0] == digest["conv_id"]]
        turns = [
            turn[2:]
            for turn in sorted(
                (turn_no is None, turn_no or 0, role or "", text or "")
                for _, turn_no, role, text in conv_rows
            )
        ]
        replies = [text for role, text in turns if role == "assistant"]
        assert digest["n_turns"] == len(turns)
        assert digest["turns_sha256"] == sha256(
            f"{role}\n{text}\n" for role, text in turns
        )
        assert (digest["loss_chars"], digest["loss_sha256"]) == (
            sum(map(len, replies)),
            sha256(replies),
        )
        assert digest["n_examples"] == len(replies) + (turns[-1][0] != "assistant")


def test_empty_table(spark):
    assert (
        digest_conversations(expand_examples(make_turns_df(spark, []))).collect() == []
    )


def test_rejects_delimiters_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="two or more characters"):
        ChatTemplate({"assistant": ("<a>", "\n")})
