"""Read text files as DataFrames, for feeds with existing text logs, ledgers and daily folders.

A file's date is the last yyyyMMdd in its name, falling back to the name of its parent folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.functions.text import null_if_empty
from feedflow.operators.ordered import BlockPartitioner, sum_before
from feedflow.session import empty_dataframe
from feedflow.storage import filesystem
from feedflow.storage.scratch import materialize

_LINES_SCHEMA = (
    "seq bigint, file_name string, file_date date, modified_at timestamp, line string"
)
_LAST_DATE_PATTERN = r".*(?<![0-9A-Za-z-])([0-9]{8})(?![0-9A-Za-z-])"
_LINE_BITS = 33


def read_documents(
    spark: SparkSession, path: str, feed_id: int, name_glob: str = "*"
) -> DataFrame:
    """Read each matching file under `path` as a document, with its mtime as `received_at`."""
    files_df = spark.read.text(
        path, wholetext=True, pathGlobFilter=name_glob, recursiveFileLookup=True
    )
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("document_id"),
        F.lit(feed_id).cast("long").alias("feed_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )


def read_lines(spark: SparkSession, path: str, name_glob: str = "*") -> DataFrame:
    """Read lines from files under `path` matching `name_glob`; empty if `path` does not exist.

    `seq` is ordered by file path, then line number. Large files are read in input splits: lines
    are numbered within each split, and splits are numbered with a distributed prefix sum.
    """
    if not filesystem.exists(spark, path):
        return empty_dataframe(spark, _LINES_SCHEMA)
    text_df = spark.read.text(
        path, lineSep="\n", pathGlobFilter=name_glob, recursiveFileLookup=True
    )
    lines_df = text_df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    split_keys = ["path", "start"]
    splits_df = materialize(lines_df.select(*split_keys).distinct(), "splits")
    splits_df = splits_df.withColumns({"all": F.lit(0), "split": F.struct(*split_keys)})
    ranked_df = BlockPartitioner.by_sample(splits_df, ["all"], ["split"]).scan(
        splits_df, before=sum_before(F.lit(1))
    )
    split_metadata_df = ranked_df.select(
        *split_keys,
        (F.col("before") + 1).alias("split_no"),
        _path_segment(-1).alias("file_name"),
        F.coalesce(
            _extract_date(_path_segment(-1)), _extract_date(_path_segment(-2))
        ).alias("file_date"),
    )
    numbered_df = lines_df.withColumn(
        "read_order", F.monotonically_increasing_id()
    ).withColumn(
        "line_no",
        F.row_number().over(Window.partitionBy(*split_keys).orderBy("read_order")),
    )
    return numbered_df.join(split_metadata_df, split_keys).select(
        (F.shiftleft("split_no", _LINE_BITS) + F.col("line_no")).alias("seq"),
        "file_name",
        "file_date",
        "modified_at",
        "line",
    )


def _path_segment(position: int) -> Column:
    """Return a URL-decoded segment of the file URI, treating "+" as a literal, not a space."""
    segment = F.split_part("path", F.lit("/"), F.lit(position))
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def _extract_date(name: Column) -> Column:
    return F.try_to_date(
        null_if_empty(F.regexp_extract(name, _LAST_DATE_PATTERN, 1)), "yyyyMMdd"
    )
