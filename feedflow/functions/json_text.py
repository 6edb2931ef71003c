"""Strict JSON handling on top of `from_json` and `to_json`.

Values are parsed as text: strings are unescaped, JSON null becomes null, and anything else becomes
compact JSON. Numbers are preserved exactly as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflow.functions.columns import ColumnOrName, as_column

JSON_WHITESPACE = " \t\r\n"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_unread"

# The body of a string literal. Possessive quantifiers keep matching linear and avoid stack overflow.
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_UP_TO_NEXT_BRACE = rf'\G(?:[^"{{}}]++|"{_STRING_CONTENT}")*+[{{}}]'
_STRING_TAG = " "

# `from_json` would round-trip these numbers through a double or drop the sign of -0. They are quoted
# before parsing and prefixed with a marker built from Unicode noncharacters, reserved for such use.
_LOSSY_NUMBER = (
    r"(?:-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|-0)"
    rf"(?=[{JSON_WHITESPACE}]*+[,\]}}])"
)
_LOSSY_NUMBER_PREFILTER = rf"[:,\[][{JSON_WHITESPACE}]*+(?:-0|-?[0-9]++[.eE])"
_UP_TO_LOSSY_NUMBER = (
    rf'\G(?:[^"0-9-]++|"{_STRING_CONTENT}"|(?!{_LOSSY_NUMBER})[0-9-]++)*+'
)
_NUMBER_MARKER = "\ufdd0number\ufdd1"

# JSON type by the first character of a tagged value. Any other character indicates a number.
_TYPE_BY_FIRST_CHAR = {
    _STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def encode_json_message(fields: Sequence[ColumnOrName]) -> Column:
    """Serialize the given fields as a single line of JSON, including nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_fields(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse the given top-level keys of the leading JSON object into a struct.

    Keys are case-sensitive, duplicate keys resolve to the last value, and trailing content is
    ignored. Use `is_valid_object` to check that parsing succeeded and `get_field_text` for values.
    """
    schema = ", ".join(
        f"`{name}` string" for name in (*field_names, _CORRUPT_RECORD_COLUMN)
    )
    options = {
        **_STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return F.from_json(_protect_numbers(text), schema, options)


def get_field_text(parsed: ColumnOrName, name: str) -> Column:
    """Return the value of one key from the result of `parse_fields`."""
    return _restore_numbers(as_column(parsed)[name])


def is_valid_object(parsed: ColumnOrName) -> Column:
    """Check whether `parse_fields` found a complete, valid object."""
    parsed = as_column(parsed)
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def parse_members(text: ColumnOrName) -> Column:
    """Parse the top-level members of the leading JSON object into a map; null if there is none.

    The map preserves member order and duplicate keys.
    """
    members = F.from_json(
        _protect_numbers(text), "map<string,string>", _STRICT_JSON_OPTIONS
    )
    return F.transform_values(members, lambda _, value: _restore_numbers(value))


def parse_array(text: ColumnOrName) -> Column:
    """Parse text that is exactly one valid JSON array into its elements; otherwise return null.

    `from_json` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an outer array with its checksum as a sentinel second element. The sentinel is only
    parsed in that position if nothing else follows the array.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), _protect_numbers(text), F.lit(",["), checksum, F.lit("]]")
    )
    outer_array = F.from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(parts: Column) -> Column:
        is_valid = (F.array_size(parts) == 2) & (F.get(parts, 1) == F.array(checksum))
        return F.when(is_valid, F.transform(F.get(parts, 0), _restore_numbers))

    return F.transform(F.array(outer_array), unwrap_if_valid)[0]


def tag_strings(text: ColumnOrName) -> Column:
    """Prefix every string in JSON text with a tag, including keys.

    Parsed as text, `7` and `"7"` are identical. Tagging lets `json_type` distinguish them.
    """
    text = as_column(text)
    # The tag is a space, which is harmless after a closing quote. Unless strings contain escaped
    # quotes, every quote can therefore be tagged, avoiding the slow regex for opening quotes.
    has_escaped_quotes = text.contains('\\"') | text.contains("\\u0022")
    opening_quotes_tagged = F.regexp_replace(
        text, f'"({_STRING_CONTENT}"?)', f'"{_STRING_TAG}$1'
    )
    all_quotes_tagged = F.replace(text, F.lit('"'), F.lit(f'"{_STRING_TAG}'))
    return F.when(has_escaped_quotes, opening_quotes_tagged).otherwise(
        all_quotes_tagged
    )


def untag_string(tagged: ColumnOrName) -> Column:
    """Strip the tag that `tag_strings` added to a string or key."""
    return F.substr(tagged, F.lit(len(_STRING_TAG) + 1))


def json_type(tagged: ColumnOrName) -> Column:
    """Return a tagged value's type: `string`, `number`, `boolean`, `null`, `array` or `object`."""
    tagged = as_column(tagged)
    type_expr = F.when(tagged.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
        type_expr = type_expr.when(tagged.startswith(first_char), type_name)
    return type_expr.otherwise("number")


def nullify_non_objects(elements: ColumnOrName, text: ColumnOrName) -> Column:
    """Replace non-objects with null in `elements`, the result of `parse_array(text)`."""
    text = as_column(text)
    # Only a string starting with a brace can be mistaken for an object; reparse those with tags.
    is_ambiguous = text.contains('"{') | text.contains('"\\u007')
    type_probes = F.when(is_ambiguous, parse_array(tag_strings(text))).otherwise(
        as_column(elements)
    )
    return F.zip_with(
        elements, type_probes, lambda value, probe: F.when(probe.startswith("{"), value)
    )


def split_concatenated_objects(text: ColumnOrName) -> Column:
    """Split text after each top-level closing brace, dropping any incomplete remainder.

    Braces inside strings are ignored. The fragments are not validated, and each one includes any
    text between it and the previous fragment.
    """

    def scan_segment(state: Column, segment: Column) -> Column:
        depth = state["depth"] + F.when(segment.endswith("{"), 1).otherwise(-1)
        fragment = F.concat(state["piece"], segment)
        flushed_state = _scan_state(
            F.lit(0), F.lit(""), F.array_append(state["pieces"], fragment)
        )
        return F.when(depth <= 0, flushed_state).otherwise(
            _scan_state(depth, fragment, state["pieces"])
        )

    segments = F.regexp_extract_all(text, F.lit(_UP_TO_NEXT_BRACE), 0)
    initial_state = _scan_state(F.lit(0), F.lit(""), F.array().cast("array<string>"))
    fragments = F.aggregate(
        segments, initial_state, scan_segment, lambda state: state["pieces"]
    )
    # Fast path: almost every input has a single closing brace at the end and needs no scan.
    is_single_fragment = F.concat(
        F.substring_index(text, "}", 1), F.lit("}")
    ) == as_column(text)
    return F.when(is_single_fragment, F.array(text)).otherwise(fragments)


def _protect_numbers(text: ColumnOrName) -> Column:
    """Quote and mark numbers that would parse lossily, without changing the JSON's validity."""
    text = as_column(text)
    pattern = f"({_UP_TO_LOSSY_NUMBER})({_LOSSY_NUMBER})"
    marked = F.regexp_replace(text, pattern, f'$1"{_NUMBER_MARKER}$2"')
    return F.when(text.rlike(_LOSSY_NUMBER_PREFILTER), marked).otherwise(text)


def _restore_numbers(value: Column) -> Column:
    """Convert marked strings in a parsed value, including nested ones, back to number literals."""
    restored = F.regexp_replace(
        value, rf'"{_NUMBER_MARKER}([^"]*+)"|\A{_NUMBER_MARKER}', "$1"
    )
    return F.when(value.contains(_NUMBER_MARKER), restored).otherwise(value)


def _scan_state(depth: Column, fragment: Column, fragments: Column) -> Column:
    return F.struct(
        depth.alias("depth"), fragment.alias("piece"), fragments.alias("pieces")
    )
