"""Expressions for UTC dates, hours and publish timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflow.functions.columns import ColumnOrName, as_column, floor_div

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Matches yyyyMMddHHmmss with each field range-checked. The day of the month is validated separately.
_PUBLISH_STAMP_PATTERN = r"\A(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])[0-3][0-9](?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"


def instant(moment: date | datetime) -> Column:
    """Build a timestamp literal. A date maps to its start of day, and naive values are UTC."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))


def next_timestamp_at_or_after(
    timestamp: ColumnOrName, candidates: Collection[datetime]
) -> Column:
    """Return the earliest candidate at or after `timestamp`, or null if there is none."""
    timestamp, sorted_candidates = as_column(timestamp), map(
        instant, sorted(candidates)
    )
    return F.coalesce(
        *(F.when(timestamp <= moment, moment) for moment in sorted_candidates)
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours from the Unix epoch to a timestamp."""
    return floor_div(F.unix_seconds(timestamp), SECONDS_PER_HOUR)


def hour_start(hour: ColumnOrName) -> Column:
    """Return the timestamp at which an `epoch_hour` starts."""
    return F.timestamp_seconds(as_column(hour) * SECONDS_PER_HOUR)


def end_of_day(day: ColumnOrName) -> Column:
    """Return the exclusive end of a day, i.e. the following UTC midnight."""
    return F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * SECONDS_PER_DAY)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed total of whole seconds from `start` to `end`, including full days."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def format_publish_stamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyyMMddHHmmss in UTC, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.translate(utc_ntz.cast("string"), "- :", "")


def parse_publish_stamp(stamp: ColumnOrName) -> Column:
    """Parse exactly 14 digits, yyyyMMddHHmmss, as a UTC timestamp; return null if invalid.

    Most jobs parse every timestamp, and arithmetic is over twice as fast as a datetime pattern.
    """
    stamp = as_column(stamp)
    numeric_stamp = F.when(stamp.rlike(_PUBLISH_STAMP_PATTERN), stamp.cast("long"))

    def extract_digits(right_offset: int, width: int = 2) -> Column:
        return (
            F.call_function("div", numeric_stamp, F.lit(10**right_offset)) % 10**width
        ).cast("int")

    day = F.date_add(
        F.make_date(extract_digits(10, width=4), extract_digits(8), F.lit(1)),
        extract_digits(6) - 1,
    )
    valid_day = F.when(F.dayofmonth(day) == extract_digits(6), day)
    time_of_day = (
        extract_digits(4) * SECONDS_PER_HOUR
        + extract_digits(2) * 60
        + extract_digits(0)
    )
    return F.timestamp_seconds(
        time_of_day + F.unix_date(valid_day).cast("long") * SECONDS_PER_DAY
    )
