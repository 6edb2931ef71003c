"""Source documents: files that each contain one JSON array of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.columns import evaluate_once
from feedflow.functions.json_text import (
    JSON_WHITESPACE,
    nullify_non_objects,
    parse_array,
)
from feedflow.functions.text import contains_only
from feedflow.schemas import RAW_FIELDS
from feedflow.sources.records import with_record_fields


def has_no_body() -> Column:
    """Check whether a document's `body` is null or contains only whitespace."""
    return F.coalesce(contains_only("body", JSON_WHITESPACE), F.lit(True))


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each document, replacing `body` with `verdict` and `objects` columns.

    `verdict` is `ok` for exactly one valid array, `missing` for a blank body, else `unreadable`.
    `objects` has one entry per element: single-line JSON for an object, null for anything else.
    It is null unless the verdict is `ok`, so a truncated document is never partially ingested.
    """
    parsed = documents.withColumn("_elements", evaluate_once(parse_array("body")))
    verdict = F.when(F.col("_elements").isNotNull(), "ok").when(
        has_no_body(), "missing"
    )
    return parsed.withColumns(
        {
            "verdict": verdict.otherwise("unreadable"),
            "objects": nullify_non_objects("_elements", "body"),
        }
    ).drop("_elements", "body")


def explode_elements(
    parsed: DataFrame, fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Explode parsed documents into one row per element, with `element_no`, `message` and fields.

    A document with no elements produces one row with a null `element_no`.
    """
    elements = parsed.select(
        "*", F.posexplode_outer("objects").alias("element_no", "message")
    )
    records = with_record_fields(elements.drop("objects"), "message", fields)
    return records.withColumnRenamed("readable", "is_record")


def scan_json_array(
    documents: DataFrame, fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Return the elements of all valid documents, parsed with the fixed schema."""
    elements = explode_elements(parse_documents(documents), fields)
    return elements.filter(F.col("element_no").isNotNull()).drop("verdict")
