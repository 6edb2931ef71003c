"""The transfer status: attempts published, succeeded and failed, and records processed.

As with the customer profile, the metrics come from mergeable partial aggregates. Those of different
inputs are unioned and summed rather than joined, so a missing input simply adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.columns import zero_if_null
from feedflow.schemas import FAILURE, SUCCESS

TRANSFER_SCHEMA = (
    "published bigint, succeeded bigint, failed bigint, latest_published_at timestamp, "
    "processed bigint, etl_started boolean"
)

_COUNT_COLUMNS = ("attempts", "published", "succeeded", "failed")


def attempt_stats_schema(seq_type: str) -> str:
    """Return the DDL schema of the attempt stats, excluding the grouping columns."""
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return f"{count_fields}, latest_seq {seq_type}, latest_published_at timestamp"


def attempt_stats_columns() -> list[Column]:
    """Return the columns one parsed log line contributes to the attempt stats."""
    return [
        F.lit(1).alias("attempts"),
        F.col("id").isNotNull().cast("int").alias("published"),
        (F.col("status") == SUCCESS).cast("int").alias("succeeded"),
        (F.col("status") == FAILURE).cast("int").alias("failed"),
        F.when(F.col("published_at").isNotNull(), F.col("seq")).alias("latest_seq"),
        F.col("published_at").alias("latest_published_at"),
    ]


def attempt_stats_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge attempt stats.

    The latest publish is the last line written that has a timestamp. Clocks drift and many lines
    share a second, so this is not necessarily the maximum timestamp.
    """
    return [
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("latest_seq").alias("latest_seq"),
        F.max_by("latest_published_at", "latest_seq").alias("latest_published_at"),
    ]


def aggregate_attempts(log: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate parsed log lines into attempt stats per group."""
    return (
        log.select(*group_cols, *attempt_stats_columns())
        .groupBy(*group_cols)
        .agg(*attempt_stats_aggregates())
    )


def count_processed(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the records or ledger entries that have an `id`, by group."""
    return df.groupBy(*group_cols).agg(F.count("id").alias("processed"))


def transfer_status_aggregates() -> list[Column]:
    """Return the expressions that compute a group's transfer status from its partial aggregates."""
    processed = zero_if_null(F.sum("processed"))
    return [
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in ("published", "succeeded", "failed")
        ),
        F.max_by("latest_published_at", "latest_seq").alias("latest_published_at"),
        processed.alias("processed"),
        (processed > 0).alias("etl_started"),
    ]


def compute_transfer_status(
    log: DataFrame, processed: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the transfer status per group in either input, or overall without `group_cols`."""
    partials = aggregate_attempts(log, group_cols).unionByName(
        count_processed(processed, group_cols), allowMissingColumns=True
    )
    return partials.groupBy(*group_cols).agg(*transfer_status_aggregates())
