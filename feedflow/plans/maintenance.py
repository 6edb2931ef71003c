"""Maintenance jobs for the daily partitions: export, compaction, backfill and archiving."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.text import strip_carriage_return
from feedflow.functions.times import instant
from feedflow.operators.cleanse import cleanse_records
from feedflow.schemas import CLEAN_RECORD_SCHEMA
from feedflow.sources.daily import filter_data_lines
from feedflow.storage.partitioned import PartitionedDataset

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Each compaction task writes this many full files, so at most 1 file in 9 is undersized.
_FILES_PER_SHARD = 8


def export_days(lines: DataFrame, path: str) -> PartitionedDataset:
    """Export each `line` to its `folder_date` partition, overwriting that day's previous export.

    Lines are exported as rows rather than bytes, so the last line of a file without a trailing
    newline is not concatenated with the next file.
    """
    export = PartitionedDataset(
        lines.sparkSession,
        path,
        "folder_date date, line string",
        ("folder_date",),
        format="text",
        # Text readers strip a byte order mark at the start of a file, so sort such lines last.
        sort_by=(F.col("line").startswith(_BYTE_ORDER_MARK),),
    )
    export.replace_touched(lines.withColumn("line", strip_carriage_return("line")))
    return export


def compact_days(
    lines: DataFrame, path: str, lines_per_file: int = 10_000
) -> PartitionedDataset:
    """Compact each day's data files into fewer files of at most `lines_per_file` lines."""
    if lines_per_file < 1:
        raise ValueError("lines_per_file must be at least 1")
    compacted = PartitionedDataset(
        lines.sparkSession,
        path,
        "seq bigint, feed_id bigint, folder_date date, line string",
        ("folder_date",),
        rows_per_file=lines_per_file,
        rebalance=False,
    )
    lines = filter_data_lines(lines)
    shard_counts = lines.groupBy("folder_date").agg(
        F.ceil(F.count("*") / (lines_per_file * _FILES_PER_SHARD)).alias("shards")
    )
    # `shard_counts` has one row per calendar day, so it is small enough to broadcast.
    joined = lines.join(F.broadcast(shard_counts), "folder_date")
    compacted.replace_touched(
        joined.repartition("folder_date", F.pmod(F.xxhash64("seq"), "shards"))
    )
    return compacted


def backfill_days(
    records: DataFrame, daily: PartitionedDataset, start_date: date, end_date: date
) -> None:
    """Rebuild an inclusive date range from raw records. Days without records are cleared."""
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    ingest_ts = F.col("ingest_ts")
    in_range = (ingest_ts >= instant(start_date)) & (
        ingest_ts < instant(end_date + timedelta(days=1))
    )
    daily.replace_days(days, cleanse_records(records.filter(in_range)))


def archive_by_month(records: DataFrame, base_path: str) -> PartitionedDataset:
    """Overwrite the archive with the cleansed records, partitioned by the month of their `date`."""
    archive = PartitionedDataset(
        records.sparkSession,
        f"{base_path}/by_month",
        f"seq bigint, feed_id bigint, ingest_date date, {CLEAN_RECORD_SCHEMA}, record_month string",
        ("record_month",),
    )
    month = F.coalesce(F.substring("date", 1, 7), F.lit("unknown"))
    archive.replace_all(cleanse_records(records).withColumn("record_month", month))
    return archive


def summarize_archive(archived: DataFrame) -> DataFrame:
    """Return the record, distinct id and ingest day counts and date range of each archive month."""
    by_month = archived.groupBy("record_month")
    id_counts = by_month.agg(F.count_distinct("id").alias("distinct_ids"))
    record_date = F.col("date").cast("date")
    monthly_stats = by_month.agg(
        F.count("*").alias("records"),
        F.min(record_date).cast("string").alias("first_date"),
        F.max(record_date).cast("string").alias("last_date"),
        F.count_distinct("ingest_date").alias("ingest_days"),
    )
    return monthly_stats.join(id_counts, "record_month").select(
        "record_month",
        "records",
        "distinct_ids",
        "first_date",
        "last_date",
        "ingest_days",
    )
