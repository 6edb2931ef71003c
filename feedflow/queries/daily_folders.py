"""Jobs that read, report on and maintain the daily folders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.text import strip_carriage_return
from feedflow.plans import maintenance
from feedflow.plans.repair import DailyRepair
from feedflow.reports import daily_files
from feedflow.schemas import CLEAN_FIELDS
from feedflow.sources import daily
from feedflow.sources.tables import Tables
from feedflow.storage.scratch import create_scratch_folder


def extract_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records in the daily folders, leaving their values as stored.

    Files mix cleansed lines with manually pasted raw ones, so keys are matched case-insensitively.
    Only the first object on each line is parsed.
    """
    records = Tables(spark, data_dir).stored_records()
    return records.select("seq", *daily.DAILY_FILE_KEYS, *CLEAN_FIELDS)


def scan_daily_partition(
    spark: SparkSession, data_dir: str, *, day: date, folder: str | None = None
) -> DataFrame:
    """Return the unparsed lines of one day's data files, with their file names.

    A new `folder` is first populated with all days. In a populated folder, only the partition for
    `day` is refreshed. In both cases, only that partition is read.
    """
    folder = folder or create_scratch_folder(spark, "daily")
    dataset = daily.daily_lines_dataset(spark, f"{folder}/lines")
    all_lines = Tables(spark, data_dir).read("daily_lines")
    if not dataset.create(all_lines):
        dataset.replace_day(day, all_lines)
    lines = daily.filter_data_lines(dataset.read_day(day))
    return lines.withColumn("line", strip_carriage_return("line")).drop("folder_date")


def profile_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer profile of each data file to help isolate bad batches."""
    return daily_files.profile_files(Tables(spark, data_dir).read("daily_lines"))


def daily_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each daily folder for data the monitor skips, to identify folders that need repair."""
    return daily_files.audit_daily_folders(Tables(spark, data_dir).read("daily_lines"))


def count_word_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whole-word matches of `Male` and `Female` in each data file, without parsing JSON.

    This covers malformed and concatenated lines, but also counts names that match those words.
    """
    return daily_files.word_matches(Tables(spark, data_dir).read("daily_lines"))


def export_consolidated(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Consolidate each day's data files into a single text export for downstream use.

    Lines are neither parsed nor repaired. Returns the exported contents.
    """
    lines = daily.filter_data_lines(Tables(spark, data_dir).read("daily_lines"))
    folder = folder or create_scratch_folder(spark, "export")
    return maintenance.export_days(lines, f"{folder}/export").read()


def compact_daily_files(
    spark: SparkSession,
    data_dir: str,
    *,
    lines_per_file: int = 10_000,
    folder: str | None = None,
) -> DataFrame:
    """Compact each day's data files into files of at most `lines_per_file` lines.

    Returns daily file counts before and after, plus line and character counts for the new files.
    """
    lines = Tables(spark, data_dir).read("daily_lines")
    folder = folder or create_scratch_folder(spark, "compaction")
    compacted = maintenance.compact_days(lines, f"{folder}/compacted", lines_per_file)
    return daily_files.summarize_compaction(lines, compacted.read())


def repair_daily_files(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Repair manually edited files by splitting concatenated lines and cleansing raw records.

    Returns the rewritten records with their position in the source line. Lines with unparseable
    trailing content are also stored separately.
    """
    repair = DailyRepair(spark, folder or create_scratch_folder(spark, "repair"))
    repair.run(Tables(spark, data_dir).read("daily_lines"))
    return repair.repaired.read()


def backfill_daily_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date,
    last: date,
    folder: str | None = None,
) -> DataFrame:
    """Backfill the daily partitions from `first` to `last` with freshly cleansed records.

    Returns the full dataset, with each row marked `stored` or `rebuilt`. A new dataset is first
    populated from the daily folders.
    """
    tables = Tables(spark, data_dir)
    folder = folder or create_scratch_folder(spark, "backfill")
    key_schema = "origin string, seq bigint, feed_id bigint"
    dataset = daily.daily_dataset(spark, f"{folder}/daily", key_schema)
    if not dataset.exists():
        stored = tables.stored_records().withColumnRenamed("folder_date", "ingest_date")
        dataset.create(stored.withColumn("origin", F.lit("stored")))
    rebuilt = tables.records().withColumn("origin", F.lit("rebuilt"))
    maintenance.backfill_days(rebuilt, dataset, first, last)
    return dataset.read()


def archive_by_record_month(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Archive records partitioned by the month of their `date`, falling back to `unknown`.

    Returns a monthly summary of records, ids, date range and processing days.
    """
    records = Tables(spark, data_dir).records()
    archive = maintenance.archive_by_month(
        records, folder or create_scratch_folder(spark, "archive")
    )
    return maintenance.summarize_archive(archive.read())
