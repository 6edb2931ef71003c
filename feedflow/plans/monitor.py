"""Daily monitoring report covering liveness, transfer counts and the customer profile."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.config import STALE_THRESHOLD
from feedflow.functions.columns import zero_if_null
from feedflow.functions.log_lines import liveness
from feedflow.functions.times import elapsed_seconds, end_of_day, instant
from feedflow.operators import profile, transfer
from feedflow.operators.slices import collect_distinct_days
from feedflow.storage.partitioned import PartitionedDataset
from feedflow.storage.scratch import materialize


class Monitor:
    """Maintains the report and its two chart series in one folder, partitioned by day.

    Attributes:
        report: One row per day and feed, or per day if `per_feed` is False.
        status_series: Log line counts by status.
        country_series: Record counts by country.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stale_after: int = STALE_THRESHOLD,
        per_feed: bool = True,
    ) -> None:
        self.stale_after = stale_after
        self._by: Sequence[str] = (
            ("feed_id", "report_date") if per_feed else ("report_date",)
        )
        key_schema = (
            "feed_id bigint, report_date date" if per_feed else "report_date date"
        )

        def build_dataset(name: str, value_schema: str) -> PartitionedDataset:
            return PartitionedDataset(
                spark,
                f"{folder}/{name}",
                f"{key_schema}, {value_schema}",
                ("report_date",),
            )

        metrics_schema = f"{transfer.TRANSFER_SCHEMA}, {profile.PROFILE_SCHEMA}"
        self.report = build_dataset("report", f"liveness string, {metrics_schema}")
        self.status_series = build_dataset(
            "status_series", "status string, attempts bigint"
        )
        self.country_series = build_dataset(
            "country_series", "country string, records bigint"
        )

    def refresh(
        self,
        log: DataFrame,
        records: DataFrame,
        ledger: DataFrame | None = None,
        as_of: datetime | None = None,
    ) -> None:
        """Overwrite the partitions for days present in any input, leaving other days unchanged.

        Args:
            log: Parsed publish attempts with a `log_date` column.
            records: Stored records with an `ingest_date` column.
            ledger: Entries with a `ledger_date` column. If omitted, stored ids count as processed.
            as_of: The time at which liveness is evaluated. Defaults to the end of each day.
        """
        partial_aggs = aggregate_report_inputs(
            log.withColumnRenamed("log_date", "report_date"),
            records.withColumnRenamed("ingest_date", "report_date"),
            (
                None
                if ledger is None
                else ledger.withColumnRenamed("ledger_date", "report_date")
            ),
            self._by,
        )
        partial_aggs = materialize(partial_aggs, "tallies")
        report = with_liveness(
            compute_report_metrics(partial_aggs, self._by), as_of, self.stale_after
        )
        self.report.replace_touched(report)

        days = collect_distinct_days(partial_aggs, "report_date")
        self.status_series.replace_days(
            days, partial_aggs.filter(zero_if_null("attempts") > 0)
        )
        self.country_series.replace_days(
            days, partial_aggs.filter(F.col("country").isNotNull())
        )

    def series(self, days: Collection[date] | None = None) -> DataFrame:
        """Return both chart series and the processed count as `series`, `label`, `total` rows."""

        def read_series(
            dataset: PartitionedDataset, name: str, label: Column, total_col: str
        ) -> DataFrame:
            df = dataset.read_days(days).select(
                *self._by, F.lit(name), label, total_col
            )
            return df.toDF(*self._by, "series", "label", "total").filter(
                F.col("total") > 0
            )

        return (
            read_series(self.status_series, "status", F.col("status"), "attempts")
            .union(
                read_series(self.country_series, "country", F.col("country"), "records")
            )
            .union(read_series(self.report, "processed", F.lit(None), "processed"))
        )


def aggregate_report_inputs(
    log: DataFrame,
    records: DataFrame,
    ledger: DataFrame | None,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute the partial aggregates for the report and charts in a single pass over each input."""
    partial_aggs = profile.compute_partial_profiles(records, group_cols)
    if ledger is not None:
        processed_counts = transfer.count_processed(ledger, group_cols)
        partial_aggs = partial_aggs.drop("processed").unionByName(
            processed_counts, allowMissingColumns=True
        )
    attempt_aggs = transfer.aggregate_attempts(log, [*group_cols, "status"])
    return partial_aggs.unionByName(attempt_aggs, allowMissingColumns=True)


def compute_report_metrics(
    partial_aggs: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's transfer status and customer profile from `aggregate_report_inputs`."""
    return partial_aggs.groupBy(*group_cols).agg(
        *transfer.transfer_status_aggregates(), *profile.final_profile_exprs()
    )


def with_liveness(
    report: DataFrame, as_of: datetime | None = None, stale_after: int = STALE_THRESHOLD
) -> DataFrame:
    """Add the `liveness` column, evaluated at `as_of` or by default the end of each row's day."""
    reference_ts = end_of_day("report_date") if as_of is None else instant(as_of)
    age_seconds = elapsed_seconds("latest_published_at", reference_ts)
    return report.withColumn("liveness", liveness(age_seconds, stale_after))
