"""Delivery reports that reconcile the publish log, delivered records and the ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.functions.columns import zero_if_null
from feedflow.functions.times import utc_day
from feedflow.operators.ordered import BlockPartitioner, max_before
from feedflow.operators.ranking import duration_quantiles
from feedflow.sources.ledger import (
    LEDGER_FILE_KEYS,
    summarize_ledger_files,
    scan_processed_ledger,
)
from feedflow.sources.publish_log import succeeded, filter_valid_time


def reconcile(log: DataFrame, records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each feed and id whose successful send, record and ledger entry counts differ."""
    has_id = F.col("id") != ""
    counts = _count_by_source(
        ["feed_id", "id"],
        succeeded=log.filter(succeeded() & has_id),
        delivered=records.filter(has_id),
        processed=ledger,
    )
    differences = counts.withColumns(
        {
            "undelivered": F.col("succeeded") - F.col("delivered"),
            "unprocessed": F.col("delivered") - F.col("processed"),
        }
    )
    is_mismatch = (F.col("undelivered") != 0) | (F.col("unprocessed") != 0)
    return differences.filter(has_id & is_mismatch)


def backlog(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count successful sends not yet in the ledger, for every day in each feed's date range."""
    daily_counts = _count_by_source(
        ["feed_id", "day"],
        succeeded=log.filter(succeeded()).withColumnRenamed("log_date", "day"),
        processed=ledger.filter(F.col("id").isNotNull()).withColumnRenamed(
            "ledger_date", "day"
        ),
    )
    date_window = Window.partitionBy("feed_id").orderBy("day")
    running_totals = daily_counts.withColumns(
        {
            "backlog": F.sum(F.col("succeeded") - F.col("processed")).over(date_window),
            "holds_until": F.coalesce(
                F.date_sub(F.lead("day").over(date_window), 1), "day"
            ),
        }
    )
    forward_filled = running_totals.withColumn(
        "report_date", F.explode(F.sequence("day", "holds_until"))
    )
    has_activity = (F.col("report_date") == F.col("day")).cast("long")
    return forward_filled.select(
        "feed_id",
        "report_date",
        (F.col("succeeded") * has_activity).alias("succeeded"),
        (F.col("processed") * has_activity).alias("processed"),
        "backlog",
    )


def compute_delivery_latency(log: DataFrame, records: DataFrame) -> DataFrame:
    """Compute quantiles of send-to-arrival latency in seconds, per feed and day.

    Each record is matched to the latest preceding successful send for its feed and id. This as-of
    join is a union and one ordered scan, so a hot key costs O(n + m) rows rather than O(n * m).
    """
    keys = ["feed_id", "id"]
    sends = filter_valid_time(log.filter(succeeded() & F.col("id").isNotNull())).select(
        *keys,
        F.unix_seconds("published_at").alias("second"),
        F.lit(False).alias("arrival"),
        "seq",
    )
    arrivals = records.select(
        *keys,
        F.unix_seconds("ingest_ts").alias("second"),
        F.lit(True).alias("arrival"),
        "seq",
    )
    events = _with_tie_breaker(sends).unionByName(_with_tie_breaker(arrivals))
    timeline = BlockPartitioner.by_sample(
        events, keys, ["second", "arrival", "tie"]
    ).scan(events, sent=max_before(F.when(~F.col("arrival"), F.col("second"))))
    latencies = timeline.filter("arrival").select(
        "feed_id",
        utc_day(F.timestamp_seconds("second")).alias("ingest_date"),
        (F.col("second") - F.col("sent")).alias("seconds"),
        F.lit(1).alias("weight"),
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    quantiles = duration_quantiles(latencies, ["feed_id", "ingest_date"], percentiles)
    return quantiles.withColumnsRenamed(
        {"measured": "matched", "unmeasured": "unmatched"}
    )


def summarize_late_arrivals(records: DataFrame) -> DataFrame:
    """Count each feed's out-of-order records and compute quantiles of their lateness."""
    arrivals = records.select(
        "feed_id", "seq", F.unix_seconds("ingest_ts").alias("second")
    )
    with_running_max = BlockPartitioner.by_sample(arrivals, ["feed_id"], ["seq"]).scan(
        arrivals, newest=max_before("second")
    )
    lateness = F.col("newest") - F.col("second")
    delays = with_running_max.withColumns(
        {"seconds": F.when(lateness > 0, lateness), "weight": F.lit(1)}
    )
    percentiles = {"p50_seconds": 50, "p99_seconds": 99, "max_seconds": 100}
    quantiles = duration_quantiles(delays, ["feed_id"], percentiles)
    return quantiles.withColumnsRenamed({"measured": "late", "unmeasured": "in_order"})


def find_ledger_gaps(lines: DataFrame) -> DataFrame:
    """Find ledger files with entries that are not counted as processed because they have no id."""
    id_counts = (
        scan_processed_ledger(lines)
        .groupBy(*LEDGER_FILE_KEYS)
        .agg(F.count("id").alias("ids"))
    )
    files = summarize_ledger_files(lines).join(
        id_counts, list(LEDGER_FILE_KEYS), "left"
    )
    entry_count = F.col("lines") - 1
    file_stats = files.select(
        *LEDGER_FILE_KEYS,
        (F.col("id_at") > 0).alias("has_id_column"),
        entry_count.alias("entries"),
        (entry_count - zero_if_null("ids")).alias("uncounted"),
    )
    return file_stats.filter(F.col("uncounted") > 0)


def _with_tie_breaker(events: DataFrame) -> DataFrame:
    """Replace `seq` with a hashed `tie` column so that bursts can be split across blocks.

    Events of the same type in the same second are interchangeable, so their order is irrelevant.
    """
    return events.withColumn("tie", F.hash("seq")).drop("seq")


def _count_by_source(keys: list[str], **inputs: DataFrame) -> DataFrame:
    """Count rows per key in a single shuffle, with one count column named after each input."""
    tagged = [
        df.select(*keys, F.lit(i).alias("input"))
        for i, df in enumerate(inputs.values())
    ]
    counts = [
        F.count_if(F.col("input") == i).alias(name) for i, name in enumerate(inputs)
    ]
    return reduce(DataFrame.union, tagged).groupBy(*keys).agg(*counts)
