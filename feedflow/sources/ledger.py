"""Ledgers: optional colon-delimited files that list the ids a feed has processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.columns import zero_if_null
from feedflow.functions.text import get_field_at, is_blank, split_on_colons
from feedflow.operators.skew import hot_key_hashes_from_counts, salted_join
from feedflow.storage.scratch import materialize

ID_HEADER = "ID"

LEDGER_FILE_KEYS = ("feed_id", "ledger_date", "file_name")


def summarize_ledger_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its count of non-blank `lines`, the first being the header.

    `header_seq` is the header's `seq`, and `id_at` is the 1-based position of the id column in the
    header, or 0 if there is none.
    """
    id_position = F.when(
        F.col("line").contains(ID_HEADER),
        F.array_position(split_on_colons("line"), ID_HEADER),
    )
    by_file = lines.filter(~is_blank("line")).groupBy(*LEDGER_FILE_KEYS)
    return by_file.agg(
        F.count("*").alias("lines"),
        F.min("seq").alias("header_seq"),
        F.min_by(zero_if_null(id_position.cast("int")), "seq").alias("id_at"),
    )


def scan_processed_ledger(lines: DataFrame) -> DataFrame:
    """Extract the `id` from each line after the header, skipping files with no id column."""
    headers = materialize(
        summarize_ledger_files(lines).filter(F.col("id_at") > 0), "ledger-headers"
    )
    hot_keys = hot_key_hashes_from_counts(headers, LEDGER_FILE_KEYS, "lines")
    entries = salted_join(
        lines.filter(~is_blank("line")),
        headers,
        LEDGER_FILE_KEYS,
        "seq",
        hot_keys,
        "inner",
    )
    return entries.filter(F.col("seq") > F.col("header_seq")).select(
        "seq",
        *LEDGER_FILE_KEYS,
        get_field_at(split_on_colons("line"), F.col("id_at") - 1).alias("id"),
    )
