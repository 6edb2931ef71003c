"""Expressions for publish log lines (`[id]=<id>:<status>:<stamp>`) and age-based feed liveness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflow.config import FRESH_THRESHOLD, STALE_THRESHOLD
from feedflow.functions.columns import ColumnOrName, as_column

ID_PREFIX = "[id]="

# Liveness labels used in reports.
STREAMING = "Streaming Now"
NOT_STREAMING = "Not Streaming Now"


def format_log_line(
    record_id: ColumnOrName, status: ColumnOrName, stamp: ColumnOrName
) -> Column:
    """Format the log line for one publish attempt. A null id is written as an empty string."""
    return F.concat_ws(":", F.concat_ws("", F.lit(ID_PREFIX), record_id), status, stamp)


def strip_id_prefix(line: ColumnOrName) -> Column:
    """Strip the leading `[id]=` from a log line, if present."""
    line = as_column(line)
    stripped = F.substr(line, F.lit(len(ID_PREFIX) + 1))
    return F.when(line.startswith(ID_PREFIX), stripped).otherwise(line)


def liveness(age_seconds: ColumnOrName, stale_after: int = STALE_THRESHOLD) -> Column:
    """Label a feed by the age of its last publish. A negative age is live; a null age is not."""
    return F.when(as_column(age_seconds) <= stale_after, STREAMING).otherwise(
        NOT_STREAMING
    )


def gate_open(
    age_seconds: ColumnOrName,
    fresh_within: int = FRESH_THRESHOLD,
    stale_after: int = STALE_THRESHOLD,
) -> Column:
    """Check that no send is imminent: the producer has either just published or is idle."""
    return ~as_column(age_seconds).between(fresh_within, stale_after)
