"""Compare JSON parsing with Python's json module on generated, deliberately corrupted input."""

import json
from collections import Counter
from typing import NamedTuple

from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedflow.reports.intake import validate_documents, detect_schema_drift
from feedflow.sources.documents import parse_documents
from feedflow.sources.records import (
    with_case_insensitive_fields,
    with_leading_objects,
    with_record_fields,
)
from tests.support import at, frame, collect_sorted_rows

KEYS = ["id", "id", "ID", "\\u0069d", "country", "Country", "_unread", 'a\\" b', ""]
VALUES = [
    *("7", "-12", "1.5", "123456789012345678901234567890", "true", "false", "null"),
    *(
        '"7"',
        '""',
        '" x "',
        '"{"',
        '"}"',
        '"\\u007b"',
        '"\\\\"',
        '"\\"{"',
        '"\\u0022 é"',
        '"null"',
    ),
    *(
        "1.10",
        "0.0001",
        "12345678.5",
        "1e400",
        "-0",
        "-2.50E-7",
        "1234567890.123456789012",
    ),
    *("9007199254740993.0", '[0.10, {"id": 1E2 }]', '", 1.50]"', '"\\": 1.50,"'),
    *("[]", "{}", '[1, {"id": "]"}]', '{"id": {"k": [null]}}'),
]
CORRUPTION_TOKENS = [
    "",
    "",
    ",",
    "{",
    "}",
    "[",
    "]",
    '"',
    "'",
    "\\",
    "\t",
    "\n",
    " ",
    "NaN",
    "0",
    "x",
    "/**/",
]
EDGE_CASES = [
    *(
        "{'id': 1}",
        '{"id": 1,}',
        '{"id": NaN}',
        '{"id": 01}',
        '{"id": "a\tb"}',
        '{"id": "x\\q}',
    ),
    *(
        '{"id": 1, "id": null}',
        '{"ID": null, "id": 2}',
        "\N{BYTE ORDER MARK}{}",
        '{"id": "}',
    ),
    *(
        '["{}", {}]',
        '["\\u007B}"]',
        "[1],[2]",
        "[1]]",
        "[1,]",
        "[] x",
        "null",
        "{}{} ,{}}{}",
    ),
    *(
        '{"id": 1.}',
        '{"id": 01.5}',
        '{"id": 1.2.3}',
        '{"id": 1e}',
        '{"id": 1.50, 2.5: 1}',
    ),
    *(
        '{"id": --1.5}',
        '{"id": .5}',
        '{"id": -0.0}',
        '[{"id": 1.10, "k": [1e400]}, 2.50]',
    ),
]


class JsonMembers(list):
    """A JSON object as a list of key-value pairs, preserving order and duplicate keys."""


class RawNumber(NamedTuple):
    """A JSON number stored as its original text."""

    token: str


def refuse(constant):
    raise ValueError(constant)


DECODER = json.JSONDecoder(
    object_pairs_hook=JsonMembers,
    parse_float=RawNumber,
    parse_int=RawNumber,
    parse_constant=refuse,
)


def parse_leading_object(text, skip_chars=" \t\r\n"):
    """Return the leading object's members and the remaining text, or (None, text) if there is none."""
    stripped = text.lstrip(skip_chars)
    try:
        value, end = DECODER.raw_decode(stripped)
    except ValueError:
        return None, text
    return (value, stripped[end:]) if isinstance(value, JsonMembers) else (None, text)


def compact(value):
    if isinstance(value, JsonMembers):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.token
        if isinstance(value, RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def as_text(value):
    return value if value is None or isinstance(value, str) else compact(value)


@st.composite
def damaged_texts(draw):
    rng = draw(st.randoms(use_true_random=True))

    def generate_object():
        count = rng.randrange(4)
        members = (f'"{rng.choice(KEYS)}": {rng.choice(VALUES)}' for _ in range(count))
        return "{" + ", ".join(members) + "}"

    def generate_text():
        parts = [
            rng.choice([generate_object()] * 3 + VALUES[::5] + ['"{"'])
            for _ in range(3)
        ]
        text = rng.choice(
            [
                generate_object(),
                generate_object() + " ".join(parts),
                f"[{','.join(parts)}]",
            ]
        )
        if rng.random() < 0.5:
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(CORRUPTION_TOKENS)
                + text[position + rng.randrange(2) :]
            )
        return text

    return [generate_text() for _ in range(1_500)]


def on_damaged_texts(test):
    batch_settings = settings(
        max_examples=3,
        deadline=None,
        derandomize=True,
        database=None,
        phases=[Phase.explicit, Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    return batch_settings(example(texts=EDGE_CASES)(given(texts=damaged_texts())(test)))


def make_numbered_df(spark, texts, column="line"):
    return frame(spark, f"n bigint, {column} string", enumerate(texts))


@on_damaged_texts
def test_case_sensitive_parsing_keeps_last_duplicate_key(spark, texts):
    parsed_df = with_record_fields(make_numbered_df(spark, texts), "line")
    for _, text, *actual in collect_sorted_rows(
        parsed_df, "n", "line", "readable", "id", "country"
    ):
        members, _ = parse_leading_object(text)
        values = dict(members or [])
        expected = [
            members is not None,
            as_text(values.get("id")),
            as_text(values.get("country")),
        ]
        assert actual == expected, text


@on_damaged_texts
def test_case_insensitive_parsing_keeps_first_duplicate_key(spark, texts):
    parsed_df = with_case_insensitive_fields(make_numbered_df(spark, texts), "line")
    for _, text, *actual in collect_sorted_rows(
        parsed_df, "n", "line", "readable", "id", "country"
    ):
        members, _ = parse_leading_object(text)
        values = {key.lower(): value for key, value in reversed(members or [])}
        expected = [
            members is not None,
            as_text(values.get("id")),
            as_text(values.get("country")),
        ]
        assert actual == expected, text


@on_damaged_texts
def test_document_must_be_single_json_array(spark, texts):
    parsed_df = parse_documents(make_numbered_df(spark, texts, "body"))
    for index, objects in collect_sorted_rows(parsed_df, "n", "objects"):
        try:
            value = DECODER.decode(texts[index])
        except ValueError:
            value = None
        expected = None
        if type(value) is list:
            expected = [
                compact(item) if isinstance(item, JsonMembers) else None
                for item in value
            ]
        assert objects == expected, texts[index]


@on_damaged_texts
def test_concatenated_objects_are_parsed_until_first_non_object(spark, texts):
    parsed_df = with_leading_objects(make_numbered_df(spark, texts))
    parsed_df = parsed_df.withColumn(
        "objects", F.transform("objects", lambda obj: F.map_values(obj))
    )
    for _, text, objects, read_to_end in collect_sorted_rows(
        parsed_df, "n", "line", "objects", "read_to_end"
    ):
        expected = []
        members, rest = parse_leading_object(text, " \t\r\n,")
        while members is not None:
            expected.append([as_text(value) for _, value in members])
            members, rest = parse_leading_object(rest, " \t\r\n,")
        assert (objects, read_to_end) == (expected, not rest.strip(" \t\r\n,")), text


def test_large_inputs_are_parsed_without_truncation(spark):
    long_name = 'a"{\\' * 100_000
    wide_json = json.dumps(
        {f"key {n}": n for n in range(20_000)} | {"first_name": long_name}
    )
    lines_df = frame(
        spark, "landing_lines", [(1, 1, at(0), "a", wide_json + "{}" * 3_000)]
    )
    assert with_record_fields(lines_df, "line").first().first_name == long_name
    assert (
        with_leading_objects(lines_df).select(F.array_size("objects")).first()[0]
        == 3_001
    )
    assert detect_schema_drift(lines_df).count() == 20_001

    body = json.dumps([{"id": n % 70_000} for n in range(100_000)] + ["{"])
    validated_df = validate_documents(
        frame(spark, "source_documents", [(1, 1, at(0), body)])
    )
    assert collect_sorted_rows(
        validated_df, "elements", "non_records", "repeated_ids"
    ) == [(100_001, 1, 30_000)]


@on_damaged_texts
def test_schema_drift_reports_type_of_last_value_per_key(spark, texts):
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        JsonMembers: "object",
    }
    expected = Counter(
        (key, type_names.get(type(value), "number"))
        for text in texts
        for key, value in dict(parse_leading_object(text)[0] or []).items()
    )
    lines_df = frame(
        spark, "landing_lines", [(0, 1, at(0), "a", text) for text in texts]
    )
    actual = collect_sorted_rows(
        detect_schema_drift(lines_df), "json_key", "json_type", "records"
    )
    assert {(key, json_type): count for key, json_type, count in actual} == expected
