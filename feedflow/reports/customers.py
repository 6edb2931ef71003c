"""Customer reports: deduplication, change history, churn and shared IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.functions.cleansing import is_ipv4, normalize_country
from feedflow.functions.columns import zero_if_null
from feedflow.operators.ordered import (
    BlockPartitioner,
    count_after,
    next_row_value,
    last_before,
    sum_before,
)
from feedflow.schemas import RAW_FIELDS

_TRACKED_COLUMNS = ("first_name", "last_name", "email", "gender", "country")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate raw records per feed, keeping the first arrival and counting its `copies`."""
    return records.groupBy("feed_id", *RAW_FIELDS).agg(
        F.min("seq").alias("seq"),
        F.min_by("ingest_ts", "seq").alias("ingest_ts"),
        F.count("*").alias("copies"),
    )


def build_change_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from cleansed records, with a validity range per id version."""
    snapshots = records.filter(F.col("id") != "").select(
        "id", "ingest_ts", "seq", F.struct(*_TRACKED_COLUMNS).alias("details")
    )
    partitioner = BlockPartitioner.by_sample(snapshots, ["id"], ["ingest_ts", "seq"])
    with_previous = partitioner.scan(
        snapshots, previous=last_before("details"), later=count_after()
    )
    changes = with_previous.filter(
        ~F.col("details").eqNullSafe(F.col("previous"))
    ).drop("previous")
    versions = partitioner.scan(
        changes,
        earlier=sum_before(F.lit(1)),
        following=next_row_value(F.struct("ingest_ts", "later")),
    )
    records_after_version = F.coalesce(F.col("following.later") + 1, F.lit(0))
    return versions.select(
        "id",
        (F.col("earlier") + 1).alias("version_no"),
        "details.*",
        F.col("ingest_ts").alias("valid_from"),
        F.col("following.ingest_ts").alias("valid_to"),
        (F.col("later") + 1 - records_after_version).alias("records"),
    )


def compute_daily_churn(records: DataFrame) -> DataFrame:
    """Count active, new, returning and lapsed ids per day, with a running total of distinct ids."""
    active = records.filter(F.isnotnull("id")).select("id", "ingest_date").distinct()
    # Both windows hold at most one row per day: first per id, then for the whole report.
    last_active = F.lag("ingest_date").over(
        Window.partitionBy("id").orderBy("ingest_date")
    )
    activity_gaps = active.withColumn(
        "days_away", F.date_diff("ingest_date", last_active)
    )
    daily_counts = activity_gaps.groupBy("ingest_date").agg(
        F.count("*").alias("active_ids"),
        F.count_if(F.isnull("days_away")).alias("new_ids"),
        F.count_if(F.col("days_away") == 1).alias("stayed"),
    )
    date_window = Window.orderBy(F.unix_date("ingest_date"))
    previous_day_active = zero_if_null(
        F.sum("active_ids").over(date_window.rangeBetween(-1, -1))
    )
    return daily_counts.select(
        "ingest_date",
        "active_ids",
        "new_ids",
        (F.col("active_ids") - F.col("new_ids")).alias("returning_ids"),
        (previous_day_active - F.col("stayed")).alias("lapsed_ids"),
        F.sum("new_ids").over(date_window).alias("total_ids"),
    )


def find_shared_ip_addresses(records: DataFrame) -> DataFrame:
    """Find valid IPv4 addresses in raw records that are used by more than one id."""
    valid = records.filter(is_ipv4("ip_address")).withColumn(
        "country", normalize_country("country")
    )
    ip_stats = valid.groupBy("ip_address").agg(
        F.count_distinct("id").alias("distinct_ids"),
        F.count("*").alias("records"),
        F.count_distinct("country").alias("distinct_countries"),
        F.min("ingest_ts").alias("first_seen"),
        F.max("ingest_ts").alias("last_seen"),
    )
    return ip_stats.filter(F.col("distinct_ids") > 1)
