"""Recovery of quarantined records that failed validation only because of value formatting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.columns import is_in
from feedflow.functions.json_text import JSON_WHITESPACE
from feedflow.operators.cleanse import cleanse_records
from feedflow.operators.slices import collect_distinct_days
from feedflow.plans.etl import quarantine_dataset, rejection_reasons
from feedflow.schemas import CLEAN_FIELDS, CLEAN_RECORD_SCHEMA
from feedflow.sources.daily import daily_dataset
from feedflow.sources.records import with_record_fields
from feedflow.storage.merge_table import MergeTable, keep_all
from feedflow.storage.scratch import Workspace


class QuarantineRelease:
    """Moves records from the quarantine of a strict cleansing run into its daily dataset.

    Validation results for all lines of the affected days go to a write-ahead journal before either
    dataset is modified. If a release is interrupted, the next run completes it from the journal.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.daily = daily_dataset(spark, f"{folder}/daily")
        self.quarantine = quarantine_dataset(spark, f"{folder}/quarantine")
        journal_schema = (
            f"{self.quarantine.schema}, {CLEAN_RECORD_SCHEMA}, release_no bigint"
        )
        self._journal = MergeTable(
            spark, f"{folder}/releases", journal_schema, keep_all, ["release_no"]
        )

    def has_stores(self) -> bool:
        """Return whether a strict cleansing run has quarantined any records in this folder."""
        return self.quarantine.exists() or self._journal.next_load() > 0

    def run(self) -> None:
        """Revalidate quarantined lines, accepting ISO dates and padded dates and IP addresses."""
        self._complete_last_release()
        with Workspace(self.spark, "recheck") as workspace:
            revalidated = workspace.step(_revalidate(self.quarantine.read()))
            if not (
                affected_days := collect_distinct_days(
                    revalidated.filter("changed"), "ingest_date"
                )
            ):
                return
            journal_entries = revalidated.withColumn(
                "release_no", F.lit(self._journal.next_load())
            )
            self._journal.load(
                journal_entries.filter(is_in("ingest_date", affected_days))
            )
        self._complete_last_release()

    def outcomes(self) -> DataFrame:
        """Return every line ever quarantined, with its stored fields or rejection `reasons`."""
        released_entries = self._journal.read().filter(F.isnull("reasons"))
        released_records = self.daily.read_days(
            collect_distinct_days(released_entries, "ingest_date")
        ).join(released_entries, "seq", "left_semi")
        combined = self.quarantine.read().unionByName(
            released_records, allowMissingColumns=True
        )
        is_released = F.isnull("reasons").alias("released")
        return combined.select(
            "seq", "feed_id", "ingest_date", is_released, "reasons", *CLEAN_FIELDS
        )

    def _complete_last_release(self) -> None:
        release_no = self._journal.next_load() - 1
        if release_no < 0 or self.daily.last_appended() == release_no:
            return
        journal_entries = self._journal.read().filter(F.col("release_no") == release_no)
        is_valid = F.isnull("reasons")
        self.quarantine.replace_days(
            collect_distinct_days(journal_entries, "ingest_date"),
            journal_entries.filter(~is_valid),
        )
        self.daily.append_once(journal_entries.filter(is_valid), release_no)


def _revalidate(lines: DataFrame) -> DataFrame:
    """Add cleansed fields to each line, recompute its `reasons` and flag whether they `changed`."""
    records = with_record_fields(lines.withColumnRenamed("reasons", "earlier"), "line")
    trimmed_columns = {
        name: F.btrim(name, F.lit(JSON_WHITESPACE)) for name in ("date", "ip_address")
    }
    cleansed = cleanse_records(
        records.withColumns(trimmed_columns), keep_iso_dates=True
    )
    revalidated = cleansed.withColumn("reasons", rejection_reasons())
    return revalidated.withColumn(
        "changed", ~F.col("reasons").eqNullSafe(F.col("earlier"))
    )
