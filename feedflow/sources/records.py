"""Parse JSON text into records with eight string fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.columns import evaluate_once
from feedflow.functions.json_text import (
    JSON_WHITESPACE,
    get_field_text,
    parse_fields,
    parse_members,
    split_concatenated_objects,
    is_valid_object,
)
from feedflow.functions.text import contains_only, is_blank, strip_carriage_return
from feedflow.schemas import RAW_FIELDS

_SEPARATORS = JSON_WHITESPACE + ","


def with_record_fields(
    df: DataFrame, json_col: str, fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Extract `fields` from the leading JSON object in `json_col` and add a `readable` flag.

    Key matching is case-sensitive, and the last occurrence of a duplicate key is used. If the text
    does not start with a complete, valid object, `readable` is false and the fields are null.
    """
    parsed_df = df.withColumn("_parsed", evaluate_once(parse_fields(json_col, fields)))
    is_readable = is_valid_object("_parsed")
    field_cols = {
        name: F.when(is_readable, get_field_text("_parsed", name)) for name in fields
    }
    return parsed_df.withColumns({**field_cols, "readable": is_readable}).drop(
        "_parsed"
    )


def with_case_insensitive_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Extract fields like `with_record_fields`, but use the first case-insensitive key match."""
    parsed_df = df.withColumn("_members", evaluate_once(parse_members(json_col)))
    records_df = with_member_fields(parsed_df, "_members")
    return records_df.withColumn("readable", F.col("_members").isNotNull()).drop(
        "_members"
    )


def with_member_fields(df: DataFrame, members_col: str) -> DataFrame:
    """Extract the raw fields from a map of JSON members, using the first case-insensitive match."""
    keyed_df = df.withColumn(
        "_keys", F.transform(F.map_keys(members_col), lambda key: F.lower(key))
    )
    field_cols = {
        name: F.get(
            F.map_values(members_col), F.array_position("_keys", name).cast("int") - 1
        )
        for name in RAW_FIELDS
    }
    return keyed_df.withColumns(field_cols).drop("_keys")


def with_leading_objects(lines_df: DataFrame) -> DataFrame:
    """Parse each line's leading valid JSON objects into `objects` and add a `read_to_end` flag.

    Whitespace and commas around objects are skipped. Parsing stops at any other content.
    """

    def parse_fragment(fragment: Column) -> Column:
        return parse_members(F.btrim(fragment, F.lit(_SEPARATORS)))

    def add_length(acc: Column, fragment: Column) -> Column:
        return acc + F.length(fragment)

    split_df = lines_df.withColumn("_pieces", split_concatenated_objects("line"))
    parsed_df = split_df.withColumn("_parsed", F.transform("_pieces", parse_fragment))
    first_invalid_pos = F.array_position(
        F.transform("_parsed", lambda obj: obj.isNull()), True
    )
    validated_df = parsed_df.withColumn("_invalid_at", first_invalid_pos.cast("int"))

    all_valid = F.col("_invalid_at") == 0
    valid_prefix = F.slice("_parsed", 1, F.col("_invalid_at") - 1)
    trailing_text = F.substr("line", F.aggregate("_pieces", F.lit(1), add_length))
    return validated_df.withColumns(
        {
            "objects": F.when(all_valid, F.col("_parsed")).otherwise(valid_prefix),
            "read_to_end": all_valid & contains_only(trailing_text, _SEPARATORS),
        }
    ).drop("_pieces", "_parsed", "_invalid_at")


def scan_json_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank `line` into a record, keeping malformed lines in `corrupt_record`."""
    records_df = with_record_fields(lines_df.filter(~is_blank("line")), "line")
    corrupt_record = F.when(~F.col("readable"), strip_carriage_return("line"))
    return records_df.withColumn("corrupt_record", corrupt_record)
