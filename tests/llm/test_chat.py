"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from feedflow.llm.chat import ChatTemplate, format_chats, extract_loss_text
from tests.llm.corpus import get_query_plan, with_conflicting_columns
from tests.support import frame, collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse(template, formatted):
    """Parse a formatted chat character by character, as an independent reference implementation."""
    pos = 0

    def read_until(delimiter):
        nonlocal pos
        characters = []
        while not formatted.startswith(delimiter, pos):
            pos += formatted[pos] == "\\"
            characters.append(formatted[pos])
            pos += 1
        pos += len(delimiter)
        return "".join(characters)

    turns = []
    while pos < len(formatted):
        assert read_until(template.open) == ""
        turns.append((read_until(template.separator), read_until(template.close)))
        assert read_until("\n") == ""
    return turns


def test_escapes_only_content_that_conflicts_with_delimiters(spark):
    rows = [(1, 0, "user", "Hi: <b>#1"), (1, 1, "assistant", "😀 ok")]
    chats = format_chats(
        frame(spark, TURNS_SCHEMA, [*rows, (2, 0, "user", r"\### </turn>")])
    )
    plain, conflicting = chats.orderBy("conv_id").collect()
    assert (
        plain.formatted == "### user: Hi: <b>#1</turn>\n### assistant: 😀 ok</turn>\n"
    )
    assert conflicting.formatted == r"### user: \\#\## <\/turn></turn>" + "\n"
    assert (plain.loss_spans, conflicting.loss_spans) == ([(42, 4)], [])


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|start|>", "\n", "<|end|>"),
        ChatTemplate("#", "$$", "##"),
    ],
)
def test_adversarial_content_round_trips(spark, template):
    rng = random.Random(1)
    delimiters = [template.open, template.separator, template.close]
    fragments = [
        *delimiters,
        *(delim[:-1] for delim in delimiters),
        *"\\\\\n\r#$a😀",
        "$1",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + n % 4)
        ]
        for n in range(500)
    ]
    rows = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    formatted = F.col("formatted")
    result = format_chats(frame(spark, TURNS_SCHEMA, rows), template).select(
        "conv_id",
        formatted,
        template.parse(formatted).alias("parsed"),
        extract_loss_text(formatted, F.col("loss_spans")).alias("learned"),
    )
    for (_, text, parsed, loss_text), chat in zip(
        collect_sorted_rows(result), chats, strict=True
    ):
        assert (
            parse(template, text) == [tuple(turn.values()) for turn in parsed] == chat
        )
        assert loss_text == "".join(
            content for role, content in chat if role == "assistant"
        )


def test_handles_edge_case_rows(spark, capsys):
    long_text = "<a\\ ### " * 100_000
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 5, "user", "b"),
            (1, 5, "user", "a"),
            (1, 5, "user", "a"),
        ],
        *[(1, -3, None, None), (1, 2_000, "user", ""), (None, 0, "user", "?")],
        (2, 0, "user", long_text),
    ]
    turns = with_conflicting_columns(frame(spark, TURNS_SCHEMA, rows)).withColumn(
        "part", F.lit(9)
    )
    chats = format_chats(turns)
    parts = collect_sorted_rows(chats, "conv_id", "part", "formatted")
    assert [
        (conv_id, part, parse(ChatTemplate(), text)) for conv_id, part, text in parts
    ] == [
        (None, 0, [("user", "?")]),
        (1, None, [("user", "last")]),
        (1, -1, [("", "")]),
        (1, 0, [("user", "a"), ("user", "a"), ("user", "b")]),
        (1, 2, [("user", "")]),
        (2, 0, [("user", long_text)]),
    ]
    plan = get_query_plan(chats, capsys)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert format_chats(frame(spark, TURNS_SCHEMA, [])).collect() == []


def test_rejects_template_containing_backslash():
    with pytest.raises(ValueError, match="backslash"):
        ChatTemplate(close="\\end")
