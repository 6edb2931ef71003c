"""Reports on customers' countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedflow.reports import countries
from feedflow.sources.tables import Tables


def country_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per country and day, with the `seq` of each group's first record."""
    return countries.count_by_country(
        Tables(spark, data_dir).cleansed_records(), ["ingest_date"]
    )


def country_ranking_per_feed(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Rank each feed's most and least frequent countries, labeled `most` and `least`.

    In both rankings, ties are broken by earliest arrival.
    """
    return countries.rank_countries_per_feed(
        Tables(spark, data_dir).cleansed_records(), places
    )


def country_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table for country names that differ only in whitespace or punctuation.

    Each `variant` maps to the most frequent spelling with the same letters.
    """
    return countries.find_spelling_variants(Tables(spark, data_dir).cleansed_records())


def country_mix_drift(
    spark: SparkSession, data_dir: str, *, baseline_days: int = 7
) -> DataFrame:
    """Score each day's country distribution drift against the preceding days, from 0 (none) to 1.

    `top_gainer` is the country whose share increased the most.
    """
    return countries.compute_distribution_drift(
        Tables(spark, data_dir).cleansed_records(), baseline_days
    )


def country_gender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of record and distinct id counts over day, country and gender.

    `total_level` is a bitmask of the rolled-up dimensions (4 for day, 2 for country, 1 for gender),
    which distinguishes subtotal nulls from nulls in the data.
    """
    return countries.totals_by_day_country_gender(
        Tables(spark, data_dir).cleansed_records()
    )
