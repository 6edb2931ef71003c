"""Render conversations as training text that is verified to parse back to the same turns.

The rendered text follows a small grammar in which a backslash escapes the next character:

    chat    = turn*
    turn    = OPEN role SEPARATOR content CLOSE NEWLINE
    role    = (escaped character | character that begins no OPEN, CLOSE or SEPARATOR)*
    content = (escaped character | character that begins no OPEN or CLOSE)*

Each conversation is rendered, parsed and compared with its original turns. A mismatch means the
content conflicts with the grammar, so it is re-rendered with stricter escaping until it round-trips.
All logic is written as Spark expressions, so rows never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.columns import evaluate_once, floor_div

EscapeFunction = Callable[[Column, Sequence[str]], Column]

_ESCAPE_CHAR = "\\"


def _regex_escape(text: str) -> str:
    """Escape text for literal use in a Java regex, including inside a character class."""
    return "".join(f"\\x{{{ord(char):x}}}" for char in text)


def _regex_alternation(controls: Sequence[str]) -> str:
    return "|".join(map(_regex_escape, controls))


def _no_escape(text: Column, _: Sequence[str]) -> Column:
    return text


def _escape_control_strings(text: Column, controls: Sequence[str]) -> Column:
    """Double each backslash and break up each control string by inserting a backslash into it."""
    return F.regexp_replace(
        text, f"(?s)(?={_regex_alternation([_ESCAPE_CHAR, *controls])}).", r"$0\\"
    )


def _escape_control_characters(text: Column, controls: Sequence[str]) -> Column:
    """Escape every character used in a control string, so none can start at any position."""
    return F.regexp_replace(
        text, f"[{_regex_escape(_ESCAPE_CHAR + ''.join(controls))}]", r"\\$0"
    )


_ESCAPE_STRATEGIES: tuple[EscapeFunction, ...] = (
    _no_escape,
    _escape_control_strings,
    _escape_control_characters,
)


def unescape(text: Column) -> Column:
    """Remove backslash escapes from a rendered role or content."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit a turn. They must be non-empty and contain no backslash."""

    open: str = "### "
    separator: str = ": "
    close: str = "</turn>"

    def __post_init__(self) -> None:
        if any(
            not control or _ESCAPE_CHAR in control for control in self._role_controls
        ):
            raise ValueError("a control string must not be empty or hold a backslash")

    def parse(self, formatted: Column) -> Column:
        """Parse text into structs of `role` and `text`, stopping at the first malformed turn."""
        role_pattern, content_pattern = map(
            _field_pattern, (self._role_controls, self._content_controls)
        )
        opening, separator, closing = map(
            _regex_escape, (self.open, self.separator, self.close + "\n")
        )
        turn_pattern = F.lit(
            f"(?s)\\G{opening}({role_pattern}){separator}({content_pattern}){closing}"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                unescape(role).alias("role"), unescape(text).alias("text")
            ),
        )

    def render(self, turns: Column) -> Column:
        """Render each turn as [prefix, content, suffix], using the least escaping that round-trips."""

        def try_render(escape: EscapeFunction) -> Column:
            rendered = F.transform(turns, lambda turn: self._render_turn(turn, escape))
            verified = F.filter(
                F.array(rendered), lambda x: self.parse(_concat_turns(x)) == turns
            )
            return F.get(verified, 0)

        round_trip_error = F.raise_error("the chat template cannot be parsed back")
        return F.coalesce(*map(try_render, _ESCAPE_STRATEGIES), round_trip_error)

    def _render_turn(self, turn: Column, escape: EscapeFunction) -> Column:
        role = escape(turn["role"], self._role_controls)
        prefix = F.concat(F.lit(self.open), role, F.lit(self.separator))
        return F.array(
            prefix,
            escape(turn["text"], self._content_controls),
            F.lit(self.close + "\n"),
        )

    @property
    def _content_controls(self) -> tuple[str, ...]:
        return self.open, self.close

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return self.open, self.close, self.separator


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = 1_000,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training text.

    Returns `conv_id`, `part`, the `formatted` text and its `loss_spans`: the zero-based `start` and
    the `length`, in code points, of the content of each `loss_role` turn. Each part covers
    `turns_per_part` turn numbers, so long conversations are spread across tasks. Concatenating the
    parts in order, with the null part last, gives the full text.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role
    and text. Duplicate rows become duplicate turns. Rows with a null `conv_id` form one conversation.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    turn_number = F.col("turn").cast("long")
    parts_df = turns_df.groupBy(
        "conv_id", floor_div(turn_number, turns_per_part).alias("part")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct(turn_number, F.struct(role, text).alias("said")))
        )
        .getField("said")
        .alias("turns")
    )
    rendered_df = parts_df.withColumn(
        "rendered", evaluate_once(template.render(F.col("turns")))
    )
    loss_spans = F.filter(
        _content_spans(F.col("rendered")),
        lambda _, index: F.col("turns")[index]["role"] == loss_role,
    )
    formatted = _concat_turns(F.col("rendered")).alias("formatted")
    return rendered_df.select(
        "conv_id", "part", formatted, loss_spans.alias("loss_spans")
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(F.substring(formatted, span["start"] + 1, span["length"]))

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _field_pattern(controls: Sequence[str]) -> str:
    """Build the regex for a role or content field. Possessive quantifiers prevent backtracking."""
    plain_chars = f"[^{_regex_escape(_ESCAPE_CHAR + ''.join(control[0] for control in controls))}]++"
    return rf"(?:{plain_chars}|\\.|(?!{_regex_alternation(controls)})[^\\])*+"


def _concat_turns(rendered: Column) -> Column:
    return F.array_join(F.flatten(rendered), "")


def _content_spans(rendered: Column) -> Column:
    """Return the start and length of each turn's content in the concatenated text."""

    def append_span(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn[0])
        length = F.length(turn[1])
        span = F.struct(start.alias("start"), length.alias("length"))
        end = start + length + F.length(turn[2])
        return F.struct(
            end.alias("end"), F.array_append(acc["spans"], span).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start int, length int>>")
    initial_value = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(rendered, initial_value, append_span, lambda acc: acc["spans"])
