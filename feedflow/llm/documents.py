"""Helpers for selecting document ids and text, and joining results back without altering other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.columns import evaluate_once

# Composite key that distinguishes rows even when `doc_id` is null or shared by different texts.
ROW_KEY = ("doc_id", "text_hash")


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` columns and the sanitized `text`."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs_df.select(
        doc_id, F.hash("text").alias("text_hash"), sanitize_text().alias("text")
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is not a prefix of any existing column name."""
    name = "_working"
    while any(column.lower().startswith(name) for column in df.columns):
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct only once."""
    temp_name = temp_column_name(df)
    struct_df = df.withColumn(temp_name, evaluate_once(struct))
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_results(
    docs_df: DataFrame, results_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join `results_df`, which must be unique on `ROW_KEY`, as the struct column `output_col`."""
    # Compute the hash as a separate column so the text is not shuffled unless it is needed downstream.
    result = F.col(output_col)
    hash_col = f"{output_col}_hash"
    hashed_df = docs_df.withColumn(hash_col, F.hash("text"))
    join_condition = [
        F.col("doc_id").eqNullSafe(result["doc_id"]),
        F.col(hash_col) == result["text_hash"],
    ]
    return hashed_df.join(
        results_df.select(F.struct("*").alias(output_col)), join_condition, "left"
    ).drop(hash_col)
