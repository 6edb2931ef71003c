"""Incrementally updated data series for the dashboard's charts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedflow.functions.columns import is_in
from feedflow.functions.text import is_blank, split_on_colons
from feedflow.operators.slices import collect_distinct_days
from feedflow.session import cached
from feedflow.sources.ledger import ID_HEADER
from feedflow.storage.merge_table import MergeTable
from feedflow.storage.partitioned import PartitionedDataset
from feedflow.streaming.job import StreamJob

STATUS = "status"
COUNTRY = "country"
PROCESSED = "processed"

_SERIES_KEYS = ["feed_id", "report_date", "series", "label"]
_SERIES_SCHEMA = (
    "feed_id bigint, report_date date, series string, label string, total bigint"
)
_LEDGER_COLUMN_SCHEMA = (
    "file_name string, place int, first_seq bigint, heading_seq bigint"
)


class DashboardSeries(StreamJob):
    """Counts log lines by status, records by country, and processed ids, per feed and day.

    A ledger's header may arrive in a later batch than its entries, so a line that looked like the
    header may turn out to be an entry. The job therefore keeps order-independent counts for every
    column of every ledger file, and resolves the id column only when writing the series.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._series = PartitionedDataset(
            spark, f"{folder}/series", _SERIES_SCHEMA, ("report_date",)
        )
        self._tallies = MergeTable(
            spark,
            f"{folder}/tallies",
            f"{_SERIES_SCHEMA}, {_LEDGER_COLUMN_SCHEMA}",
            _add_up,
            ["report_date"],
        )

    def writer(
        self, log: DataFrame, records: DataFrame, ledger: DataFrame
    ) -> DataStreamWriter:
        """Consume the parsed log, the stored records with their `ingest_date`, and ledger lines."""
        records_with_country = records.filter(F.col("country").isNotNull())
        increments = (
            _to_series_increments(log, "log_date", STATUS)
            .unionByName(
                _to_series_increments(records_with_country, "ingest_date", COUNTRY)
            )
            .unionByName(_to_ledger_increments(ledger), allowMissingColumns=True)
        )
        return increments.writeStream.foreachBatch(self._store)

    def read(self, day: date | None = None) -> DataFrame:
        """Return one row per feed, `series` and `label` for the given day, or for every day."""
        return self._series.read_days(None if day is None else [day])

    def _store(self, shares: DataFrame, batch_id: int) -> None:
        with cached(_add_up(shares)) as batch_counts:
            affected_days = collect_distinct_days(batch_counts, "report_date")
            self._tallies.load(batch_counts, batch_id)
        affected_counts = self._tallies.read().filter(
            is_in("report_date", affected_days)
        )
        self._series.replace_days(affected_days, _build_series(affected_counts))


def _to_series_increments(df: DataFrame, date_col: str, series: str) -> DataFrame:
    """Map each row to an increment of 1, labelled with its value in the column named by `series`."""
    return df.select("feed_id", date_col, F.lit(series), series, F.lit(1)).toDF(
        *_SERIES_KEYS, "total"
    )


def _to_ledger_increments(lines: DataFrame) -> DataFrame:
    """Explode ledger lines into fields, flagging non-empty values and candidate id headers."""
    fields = split_on_colons("line")
    exploded_df = lines.filter(~is_blank("line")).select(
        "*",
        (F.array_position(fields, ID_HEADER) - 1).alias("id_place"),
        F.posexplode(fields).alias("place", "field"),
    )
    return exploded_df.select(
        "feed_id",
        F.col("ledger_date").alias("report_date"),
        F.lit(PROCESSED).alias("series"),
        (F.col("field") != "").cast("int").alias("total"),
        "file_name",
        "place",
        F.col("seq").alias("first_seq"),
        F.when(F.col("place") == F.col("id_place"), F.col("seq")).alias("heading_seq"),
    )


def _add_up(shares: DataFrame) -> DataFrame:
    return shares.groupBy(*_SERIES_KEYS, "file_name", "place").agg(
        F.sum("total").alias("total"),
        F.min("first_seq").alias("first_seq"),
        F.min("heading_seq").alias("heading_seq"),
    )


def _build_series(counts: DataFrame) -> DataFrame:
    """Roll up the counts into series totals.

    A ledger file contributes the count of the id column named in its first line, minus the header.
    """
    has_id_column = F.min("heading_seq") == F.min("first_seq")
    total = F.when(F.col("series") != PROCESSED, F.sum("total")).when(
        has_id_column, F.min_by("total", "heading_seq") - 1
    )
    file_totals = counts.groupBy(*_SERIES_KEYS, "file_name").agg(total.alias("total"))
    return (
        file_totals.groupBy(*_SERIES_KEYS)
        .agg(F.sum("total").alias("total"))
        .filter(F.col("total") > 0)
    )
