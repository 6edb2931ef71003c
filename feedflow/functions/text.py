"""Column expressions for lines and plain text."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflow.functions.columns import ColumnOrName, as_column

_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"


def contains_only(text: ColumnOrName, characters: str) -> Column:
    """Check whether a string is empty or contains only the given characters."""
    return F.btrim(text, F.lit(characters)) == ""


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only spaces, tabs and carriage returns."""
    return contains_only(line, " \t\r")


def strip_carriage_return(line: ColumnOrName) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    text = as_column(text)
    return F.when(text != "", text)


def split_on_colons(line: ColumnOrName) -> Column:
    """Split a colon-delimited line into fields, with no quote handling or trimming."""
    return F.split(strip_carriage_return(line), ":")


def get_field_at(fields: ColumnOrName, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is missing or empty."""
    return null_if_empty(F.get(fields, index))


def count_word(text: ColumnOrName, word: str) -> Column:
    """Count case-sensitive matches of a word with no adjacent letter, digit or underscore."""
    escaped_word = re.escape(word)
    word_char = _WORD_CHARACTER
    # The lookbehind spans up to two UTF-16 code units to cover letters encoded as surrogate pairs.
    pattern = rf"{escaped_word}(?<!{word_char}{{1,2}}{escaped_word})(?!{word_char})"
    return F.regexp_count(text, F.lit(pattern))


def shape(text: ColumnOrName) -> Column:
    """Mask each ASCII digit as `9` and each ASCII letter as `a`."""
    mask_chars = "9" * len(string.digits) + "a" * len(string.ascii_letters)
    return F.translate(text, string.digits + string.ascii_letters, mask_chars)


def skeleton(text: ColumnOrName) -> Column:
    """Lowercase and drop non-letters, so spellings that differ in punctuation share a match key."""
    return F.regexp_replace(F.lower(text), r"\P{L}+", "")
