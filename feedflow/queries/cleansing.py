"""Jobs that read landing lines and cleanse records."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.config import (
    CLEANSE_INTERVAL,
    FRESH_THRESHOLD,
    PREVIEW_ROWS,
    STALE_THRESHOLD,
)
from feedflow.functions.text import is_blank
from feedflow.operators import cleanse
from feedflow.plans import etl
from feedflow.plans.gated_etl import GatedEtl
from feedflow.plans.quarantine import QuarantineRelease
from feedflow.schemas import CLEAN_FIELDS, RAW_FIELDS
from feedflow.sources import records
from feedflow.sources.daily import daily_dataset
from feedflow.sources.tables import Tables
from feedflow.storage.scratch import create_scratch_folder
from feedflow.streaming.etl import IncrementalEtl
from feedflow.streaming.replay import arrivals


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the eight raw fields from every non-blank landing line.

    A line that does not start with a valid object has null fields and appears in `corrupt_record`.
    """
    parsed = records.scan_json_lines(Tables(spark, data_dir).read("landing_lines"))
    return parsed.select("seq", "feed_id", *RAW_FIELDS, "corrupt_record")


def cleanse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize delivered records to their storage format, one row per record.

    Countries are title-cased, day/month/year dates become yyyy-MM-dd or null, and invalid IP
    addresses become `000.00.00.000`.
    """
    cleansed = cleanse.cleanse_records(Tables(spark, data_dir).records())
    return cleansed.select("seq", "feed_id", "ingest_date", *CLEAN_FIELDS)


def etl_landing_to_daily(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Run the cleansing job once, appending landing lines to the daily JSON folders.

    Records are partitioned by ingest date, not by their own date field. Returns the contents of
    the daily dataset.
    """
    folder = folder or create_scratch_folder(spark, "etl")
    daily = daily_dataset(spark, f"{folder}/daily")
    etl.cleanse_and_append(Tables(spark, data_dir).read("landing_lines"), daily)
    return daily.read()


def stream_incremental_etl(
    spark: SparkSession, data_dir: str, *, batches: int = 3, folder: str | None = None
) -> DataFrame:
    """Run the streaming cleansing job, which appends each landing line exactly once.

    With a `folder`, processes the files added to the table since the last run in that folder.
    Otherwise, replays the table in `batches`, restarting between them. Returns the daily dataset,
    which matches the output of `etl_landing_to_daily`.
    """
    job = IncrementalEtl(spark, folder or create_scratch_folder(spark, "etl"))
    replay_batches = None if folder else batches
    for streams in arrivals(Tables(spark, data_dir), ["landing_lines"], replay_batches):
        job.catch_up(*streams)
    return job.read()


def etl_gated_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    runs: int = 1,
    every: int = CLEANSE_INTERVAL,
    fresh_within: int = FRESH_THRESHOLD,
    stale_after: int = STALE_THRESHOLD,
    folder: str | None = None,
) -> DataFrame:
    """Run the cleansing job, deferring a feed's lines while its producer is about to publish again.

    Runs `runs` times at intervals of `every` seconds, ending at `as_of` (default: now). Returns
    each line with its release time, publish age at release, `previewed` flag and stored record.
    Pending lines have only `seq` and `feed_id` populated.
    """
    tables = Tables(spark, data_dir)
    log = tables.log()
    lines = tables.read("landing_lines")
    job = GatedEtl(
        spark,
        folder or create_scratch_folder(spark, "gated-etl"),
        fresh_within,
        stale_after,
    )
    last_run = as_of or datetime.now(UTC)
    run_times = [
        last_run - timedelta(seconds=runs_left * every)
        for runs_left in reversed(range(runs))
    ]
    job.run(log, lines, run_times)

    line_keys = lines.filter(~is_blank("line")).select("seq", "feed_id")
    line_releases = line_keys.join(
        job.releases.read().drop("feed_id", "release_no"), "seq", "left"
    )
    return line_releases.join(job.daily.read().drop("feed_id"), "seq", "left")


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Cleanse records, writing valid ones to the daily dataset and quarantining the rest.

    Returns each line's `destination` and, if quarantined, its `reasons`: `unreadable`, or any
    of `no_id`, `bad_date` and `bad_ip`.
    """
    folder = folder or create_scratch_folder(spark, "strict-etl")
    daily = daily_dataset(spark, f"{folder}/daily")
    quarantine = etl.quarantine_dataset(spark, f"{folder}/quarantine")
    etl.cleanse_with_quarantine(
        Tables(spark, data_dir).read("landing_lines"), daily, quarantine
    )

    key_cols = ("seq", "feed_id", "ingest_date")
    accepted = daily.read().select(*key_cols, F.lit("clean").alias("destination"))
    rejected = quarantine.read().select(
        *key_cols, F.lit("quarantine").alias("destination"), "reasons"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def release_quarantined_records(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Revalidate quarantined records to recover those with ISO dates or padded values.

    Records that now pass are appended to their original day's partition. Returns every line that
    was quarantined, either `released` with its stored fields or with its remaining `reasons`. A
    new `folder` is first populated as in `quarantine_bad_records`.
    """
    release = QuarantineRelease(
        spark, folder or create_scratch_folder(spark, "strict-etl")
    )
    if not release.has_stores():
        lines = Tables(spark, data_dir).read("landing_lines")
        etl.cleanse_with_quarantine(lines, release.daily, release.quarantine)
    release.run()
    return release.outcomes()


def preview_batch(
    spark: SparkSession, data_dir: str, *, rows_shown: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview the first records of each landing file in their cleansed form.

    `batch_records` is the total number of records in the file.
    """
    return etl.preview_batches(
        Tables(spark, data_dir).read("landing_lines"), rows_shown
    )
