"""Data quality reports on raw records: missing values and values that cleansing changes or rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.cleansing import is_day_first_date, is_ipv4, normalize_country
from feedflow.functions.columns import zero_if_null
from feedflow.functions.text import contains_only, shape
from feedflow.operators.cleanse import cleanse_records
from feedflow.operators.ranking import top_n_per_group
from feedflow.schemas import RAW_FIELDS


def summarize_cleansing_effects(records: DataFrame) -> DataFrame:
    """Count the values per feed and day that are missing, or get normalized, nulled or replaced."""
    flagged = records.withColumns(
        {"good_date": is_day_first_date("date"), "good_ip": is_ipv4("ip_address")}
    )
    return flagged.groupBy("feed_id", "ingest_date").agg(
        F.count("*").alias("records"),
        F.count_if(F.isnull("country")).alias("missing_country"),
        F.count_if(normalize_country("country") != F.col("country")).alias(
            "recased_country"
        ),
        F.count_if(F.isnull("date")).alias("missing_date"),
        F.count_if(F.isnotnull("date") & ~F.col("good_date")).alias("invalid_date"),
        F.count_if(F.isnull("ip_address")).alias("missing_ip"),
        F.count_if(F.isnotnull("ip_address") & ~F.col("good_ip")).alias("invalid_ip"),
        (F.count_if(F.col("good_date") & F.col("good_ip")) / F.count("*")).alias(
            "intact_share"
        ),
    )


def summarize_rejected_patterns(records: DataFrame) -> DataFrame:
    """Group rejected dates and IP addresses by format pattern, with the first example of each."""
    rejected = records.select(
        "seq",
        "feed_id",
        F.when(~is_day_first_date("date"), F.col("date")).alias("date"),
        F.when(~is_ipv4("ip_address"), F.col("ip_address")).alias("ip_address"),
    ).unpivot(["seq", "feed_id"], ["date", "ip_address"], "field", "value")
    with_pattern = rejected.filter(F.isnotnull("value")).withColumn(
        "shape", shape("value")
    )
    return with_pattern.groupBy("field", "shape").agg(
        F.count("*").alias("records"),
        F.count_distinct("feed_id").alias("feeds"),
        F.min_by("value", "seq").alias("example"),
    )


def profile_field_completeness(records: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the length range of each raw field, per day."""
    values = records.unpivot("ingest_date", list(RAW_FIELDS), "field", "value")
    value_counts = values.groupBy("ingest_date", "field", "value").agg(
        F.count("*").alias("times")
    )
    frequency = F.col("times")
    return value_counts.groupBy("ingest_date", "field").agg(
        F.sum(frequency).alias("records"),
        zero_if_null(F.sum(F.when(F.isnull("value"), frequency))).alias("null_values"),
        zero_if_null(F.sum(F.when(contains_only("value", " "), frequency))).alias(
            "blank_values"
        ),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )


def draw_audit_sample(
    records: DataFrame, per_group: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample per feed and day, with raw and cleansed values side by side.

    Rows are selected by a hash of `seq`, so the sample does not depend on how data is partitioned.
    """
    group_keys = ["feed_id", "ingest_date"]
    raw_to_field = {
        "raw_country": "country",
        "raw_date": "date",
        "raw_ip": "ip_address",
    }
    group_sizes = records.groupBy(*group_keys).agg(F.count("*").alias("group_records"))
    hashed = records.select(
        "seq",
        *group_keys,
        *raw_to_field.values(),
        F.xxhash64("seq", F.lit(seed)).alias("lot"),
    )
    sampled = top_n_per_group(
        hashed, group_keys, ["lot", "seq"], per_group, "place"
    ).join(group_sizes, group_keys)
    cleansed = cleanse_records(
        sampled.withColumns({raw: F.col(name) for raw, name in raw_to_field.items()})
    )
    comparison_cols = [column for pair in raw_to_field.items() for column in pair]
    return cleansed.select("seq", *group_keys, "group_records", *comparison_cols)
