"""Validation and schema drift checks on raw source JSON, before the fixed schema is applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.columns import evaluate_once
from feedflow.functions.json_text import (
    get_field_text,
    json_type,
    parse_fields,
    parse_members,
    tag_strings,
    untag_string,
)
from feedflow.functions.times import utc_day
from feedflow.operators.skew import skew_aware_join
from feedflow.schemas import RAW_FIELDS
from feedflow.sources.documents import has_no_body, parse_documents
from feedflow.storage.scratch import materialize


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return each document's verdict, invalid element counts and the earlier document it duplicates.

    Bodies are read once and compared by SHA-256 digest, so they are never shuffled.
    """
    digest = F.when(~has_no_body(), F.unhex(F.sha2("body", 256)))
    parsed = parse_documents(documents.withColumn("digest", digest))
    records = F.transform(
        F.array_compact("objects"), lambda text: parse_fields(text, ["id"])
    )
    ids = F.transform(records, lambda record: get_field_text(record, "id"))
    non_null_ids = F.array_compact("ids")
    validated = parsed.withColumn("ids", ids).select(
        "document_id",
        "feed_id",
        "verdict",
        _size("objects").alias("elements"),
        (_size("objects") - _size("ids")).alias("non_records"),
        (_size("ids") - _size(non_null_ids)).alias("without_id"),
        (_size(non_null_ids) - _size(F.array_distinct(non_null_ids))).alias(
            "repeated_ids"
        ),
        "digest",
    )
    validated = materialize(validated, "checked-documents")

    dedup_keys = ["feed_id", "digest"]
    digest_counts = validated.groupBy(*dedup_keys).agg(
        F.min("document_id").alias("original"), F.count("*").alias("times_sent")
    )
    duplicates = digest_counts.filter(F.col("times_sent") > 1)
    joined = skew_aware_join(validated, duplicates, dedup_keys, spread_by="document_id")
    copy_of = F.when(F.col("original") < F.col("document_id"), F.col("original"))
    return joined.select(*validated.drop("digest").columns, copy_of.alias("copy_of"))


def _size(array: Column | str) -> Column:
    return F.array_size(array).cast("long")


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return every top-level key and JSON type in landed lines, with its counts and date range."""
    parsed = lines.select(
        "feed_id",
        utc_day("landed_at").alias("day"),
        evaluate_once(parse_members(tag_strings("line"))).alias("members"),
    )
    # Nearly all lines share a few schemas, so aggregate by schema before exploding the keys.
    schema_counts = parsed.groupBy(
        "feed_id",
        F.map_keys("members").alias("keys"),
        F.transform(F.map_values("members"), json_type).alias("types"),
    ).agg(
        F.count("*").alias("lines"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    )

    exploded = schema_counts.withColumn(
        "member", F.explode(_deduplicate_json_keys())
    ).withColumns(
        {"json_key": untag_string("member.keys"), "json_type": F.col("member.types")}
    )
    is_declared = F.col("json_key").isin(*RAW_FIELDS).alias("declared")
    return exploded.groupBy("json_key", "json_type", is_declared).agg(
        F.sum("lines").alias("records"),
        F.count_distinct("feed_id").alias("feeds"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


def _deduplicate_json_keys() -> Column:
    """Zip `keys` with `types`, keeping only the last occurrence of each key."""
    members = F.arrays_zip("keys", "types")
    num_keys = F.array_size("keys")

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice("keys", index + 2, num_keys), member["keys"])

    has_duplicates = F.array_size(F.array_distinct("keys")) < num_keys
    return F.when(has_duplicates, F.filter(members, is_last_occurrence)).otherwise(
        members
    )
