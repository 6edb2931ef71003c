"""Data quality reports on source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedflow.reports import estimates, intake, quality
from feedflow.sources.tables import Tables


def cleansing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are missing, or recased, nulled or replaced by cleansing, per feed and day.

    `intact_share` is the share of records that retain both their date and their IP address.
    """
    return quality.summarize_cleansing_effects(Tables(spark, data_dir).records())


def rejected_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group invalid dates and IP addresses by format pattern, such as `9999-99-99`, with examples.

    A frequent pattern suggests a format to support or an upstream source to fix.
    """
    return quality.summarize_rejected_patterns(Tables(spark, data_dir).records())


def field_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and lengths of each raw field per day.

    A sudden shift in any of these metrics indicates an upstream change.
    """
    return quality.profile_field_completeness(Tables(spark, data_dir).records())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each top-level key and JSON type in the landing data, with when it was first seen.

    On read, keys that are not `declared` are dropped and non-string values are cast to strings.
    """
    return intake.detect_schema_drift(Tables(spark, data_dir).read("landing_lines"))


def sample_records_for_audit(
    spark: SparkSession, data_dir: str, *, per_group: int = 5, seed: int = 0
) -> DataFrame:
    """Sample records per feed and day, with raw and cleansed values, for manual review.

    Sampling is uniform within each group and deterministic for a given `seed`.
    """
    return quality.draw_audit_sample(Tables(spark, data_dir).records(), per_group, seed)


def approx_frequent_values(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find cleansed ids, emails, IP addresses and countries with a frequency of at least `share`.

    Except for countries, these usually indicate placeholder values or a stuck source.
    """
    fields = ("id", "email", "ip_address", "country")
    return estimates.find_frequent_values(
        Tables(spark, data_dir).cleansed_records(), fields, share
    )
