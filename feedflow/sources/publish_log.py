"""The publish log: one line per attempt to publish a record, stored by day and feed."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.columns import evaluate_once
from feedflow.functions.log_lines import strip_id_prefix
from feedflow.functions.text import (
    get_field_at,
    is_blank,
    split_on_colons,
    strip_carriage_return,
)
from feedflow.functions.times import parse_publish_stamp
from feedflow.schemas import COMPOSITE_SEQ_TYPE, FAILURE, SUCCESS
from feedflow.storage.feed_days import FeedDayDataset


def scan_publish_log(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Parse `id`, `status`, `stamp` and `published_at` from log lines. Missing fields are null."""
    lines = lines if keep_blank else lines.filter(~is_blank("line"))
    split_lines = lines.withColumn(
        "_fields", evaluate_once(split_on_colons(strip_id_prefix("line")))
    )
    parsed = split_lines.withColumns(
        {
            name: get_field_at("_fields", index)
            for index, name in enumerate(("id", "status", "stamp"))
        }
    )
    return parsed.withColumn("published_at", parse_publish_stamp("stamp")).drop(
        "_fields"
    )


def succeeded() -> Column:
    """Check whether an attempt's status is exactly SUCCESS."""
    return F.col("status") == SUCCESS


def failed() -> Column:
    """Check whether an attempt's status is exactly FAILURE."""
    return F.col("status") == FAILURE


def with_status(log: DataFrame, *statuses: str) -> DataFrame:
    """Return the attempts whose status exactly matches one of `statuses`."""
    return log.filter(F.col("status").isin(*statuses))


def filter_known_outcome(log: DataFrame) -> DataFrame:
    """Return the attempts whose status is SUCCESS or FAILURE."""
    return with_status(log, SUCCESS, FAILURE)


def filter_valid_time(log: DataFrame) -> DataFrame:
    """Return the attempts that have a valid publish timestamp."""
    with_timestamp = log.withColumn("published_at", evaluate_once("published_at"))
    return with_timestamp.filter(F.col("published_at").isNotNull())


def imported_seq(seq_col: str) -> Column:
    """Return the original `seq` of an imported attempt, or null if it was not imported."""
    return F.when(F.get(seq_col, 0).isNull(), F.get(seq_col, 1))


class PublishLog:
    """The persisted publish log, partitioned by day and sorted by feed and publish order.

    Each line is stored with its parsed fields, so readers do not need to parse it again and a
    colon in an id cannot shift the status field.
    """

    SCHEMA = (
        f"seq {COMPOSITE_SEQ_TYPE}, feed_id bigint, log_date date, id string, status string, "
        "stamp string, published_at timestamp, line string"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._dataset = FeedDayDataset(
            spark, path, self.SCHEMA, "log_date", sort_by=("seq",)
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the attempts for the given days, or for all days by default."""
        return self._dataset.read(days)

    def read_stream(self) -> DataFrame:
        """Stream attempts as they are logged, including those that a later publish clears."""
        return self._dataset.read_stream()

    def import_lines(self, lines: DataFrame) -> None:
        """Initialize a new log from external lines, which sort before all attempts logged here."""
        import_columns = {
            "seq": F.array(F.lit(None), "seq"),
            "line": strip_carriage_return("line"),
        }
        self._dataset.begin_with(scan_publish_log(lines).withColumns(import_columns))

    def append(self, attempts: DataFrame) -> None:
        """Append attempts to the log."""
        self._dataset.append(attempts)

    def replace(self, feed_days: DataFrame, attempts: DataFrame) -> None:
        """Overwrite the log of each given `feed_id` and `log_date`, even if it has no new attempts."""
        self._dataset.clear(feed_days)
        self._dataset.append(attempts)

    def replace_day(self, day: date, attempts: DataFrame) -> None:
        """Overwrite one day's partition for all feeds, even if `attempts` is empty."""
        self._dataset.replace_day(day, attempts)
