"""The customer profile: distinct ids and countries, most/least frequent country, gender counts.

A profile is computed from partial profiles, which have one row per group and country. These are
mergeable, so batch reports and live reports share one definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.columns import zero_if_null

PROFILE_SCHEMA = (
    "records bigint, distinct_ids bigint, distinct_countries bigint, "
    "most_frequent_country string, least_frequent_country string, "
    "male_count bigint, female_count bigint"
)

_ADDITIVE_COLUMNS = ("records", "processed", "male_count", "female_count")


def partial_profile_schema(seq_type: str) -> str:
    """Return the DDL schema of a partial profile, excluding the grouping columns."""
    count_fields = ", ".join(
        f"{name} bigint" for name in (*_ADDITIVE_COLUMNS, "distinct_ids")
    )
    return f"country string, first_seq {seq_type}, {count_fields}"


def record_contribution(is_record: Column | None = None) -> list[Column]:
    """Return the columns one record contributes to a partial profile, except `distinct_ids`.

    A row that fails `is_record` must have null fields; it is only a placeholder for its group.
    """
    return [
        F.col("country"),
        F.col("seq").alias("first_seq"),
        (F.lit(1) if is_record is None else is_record.cast("int")).alias("records"),
        F.col("id").isNotNull().cast("int").alias("processed"),
        (F.col("gender") == "Male").cast("int").alias("male_count"),
        (F.col("gender") == "Female").cast("int").alias("female_count"),
    ]


def merge_partial_profile_exprs() -> list[Column]:
    """Return the aggregate expressions that merge partial profiles of one group and country."""
    return [*_merge_contribution_exprs(), F.sum("distinct_ids").alias("distinct_ids")]


def _merge_contribution_exprs() -> list[Column]:
    sums = (F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    return [F.min("first_seq").alias("first_seq"), *sums]


def compute_partial_profiles(
    records: DataFrame, group_cols: Sequence[str], is_record: Column | None = None
) -> DataFrame:
    """Compute partial profiles in one pass over records with `seq`, `id`, `country` and `gender`.

    Grouping sets pre-aggregate by (group, country) and by (group, id) before the shuffle, so the
    distinct id count of a large group is distributed across many tasks.
    """
    contributions = records.select(*group_cols, "id", *record_contribution(is_record))
    aggregated = contributions.groupingSets(
        [[*group_cols, "country"], [*group_cols, "id"]], *group_cols, "country", "id"
    ).agg(
        F.grouping("id").cast("boolean").alias("of_country"),
        *_merge_contribution_exprs(),
    )
    partials = aggregated.select(
        *group_cols,
        "country",
        *(
            F.when(F.col("of_country"), F.col(name)).alias(name)
            for name in ("first_seq", *_ADDITIVE_COLUMNS)
        ),
        F.col("id").isNotNull().cast("int").alias("distinct_ids"),
    )
    return partials.groupBy(*group_cols, "country").agg(*merge_partial_profile_exprs())


def final_profile_exprs() -> list[Column]:
    """Return the aggregate expressions that compute a group's profile from its partial profiles.

    Ties for both the most and the least frequent country go to the one seen first, so the same
    country can be both.
    """

    def first_country_by(sort_key: Column) -> Column:
        ordering = F.struct(sort_key.alias("rank"), "first_seq")
        return F.min_by("country", F.when(F.col("country").isNotNull(), ordering))

    return [
        zero_if_null(F.sum("records")).alias("records"),
        zero_if_null(F.sum("distinct_ids")).alias("distinct_ids"),
        F.count("country").alias("distinct_countries"),
        first_country_by(-F.col("records")).alias("most_frequent_country"),
        first_country_by(F.col("records")).alias("least_frequent_country"),
        zero_if_null(F.sum("male_count")).alias("male_count"),
        zero_if_null(F.sum("female_count")).alias("female_count"),
    ]


def compute_customer_profile(
    records: DataFrame, group_cols: Sequence[str] = (), is_record: Column | None = None
) -> DataFrame:
    """Compute the profile of each group, or of all records if `group_cols` is empty."""
    return (
        compute_partial_profiles(records, group_cols, is_record)
        .groupBy(*group_cols)
        .agg(*final_profile_exprs())
    )
