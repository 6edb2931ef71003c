"""Reports on individual files in the daily folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.text import count_word, is_blank, strip_carriage_return
from feedflow.operators.profile import compute_customer_profile
from feedflow.sources.daily import DAILY_FILE_KEYS, filter_data_lines, is_data_file
from feedflow.sources.records import with_case_insensitive_fields, with_leading_objects


def profile_files(lines: DataFrame) -> DataFrame:
    """Compute the customer profile of each data file, including files with no parsable lines."""
    records = with_case_insensitive_fields(lines.filter(is_data_file()), "line")
    return compute_customer_profile(
        records, DAILY_FILE_KEYS, is_record=F.col("readable")
    )


def word_matches(
    lines: DataFrame, words: Sequence[str] = ("Male", "Female")
) -> DataFrame:
    """Count the occurrences of each word in the raw text of each data file."""
    counts = [
        F.sum(count_word("line", word)).alias(f"{word.lower()}_matches")
        for word in words
    ]
    return lines.filter(is_data_file()).groupBy(*DAILY_FILE_KEYS).agg(*counts)


def audit_daily_folders(lines: DataFrame) -> DataFrame:
    """Count the data that readers silently skip in each daily folder.

    Among non-blank lines, `ignored_lines` are in non-data files and `broken_lines` cannot be fully
    parsed. `fused_records` counts records that follow another record on the same line.
    """
    parsed = with_leading_objects(lines.filter(~is_blank("line")))
    extra_record_count = F.greatest(F.array_size("objects") - 1, F.lit(0))
    return parsed.groupBy("feed_id", "folder_date").agg(
        F.count("*").alias("line_count"),
        F.count_if(~is_data_file()).alias("ignored_lines"),
        F.count_if(is_data_file() & ~F.col("read_to_end")).alias("broken_lines"),
        F.sum(F.when(is_data_file(), extra_record_count).otherwise(0)).alias(
            "fused_records"
        ),
    )


def summarize_compaction(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count files per day before and after compaction, plus the output's lines and characters."""
    before_stats = (
        filter_data_lines(before)
        .groupBy("folder_date")
        .agg(F.count_distinct("feed_id", "file_name").alias("files_before"))
    )
    with_file_name = after.withColumn("file", F.input_file_name())
    after_stats = with_file_name.groupBy("folder_date").agg(
        F.count("*").alias("line_count"),
        F.sum(F.length(strip_carriage_return("line"))).alias("characters"),
        F.count_distinct("file").alias("files_after"),
    )
    return before_stats.join(after_stats, "folder_date")
