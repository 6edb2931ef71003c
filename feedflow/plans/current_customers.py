"""A stored table with the current version of every customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators.cleanse import cleanse_records
from feedflow.schemas import CLEAN_FIELDS, CLEAN_RECORD_SCHEMA
from feedflow.storage.merge_table import MergeTable

_ATTRIBUTE_COLUMNS = [name for name in CLEAN_FIELDS if name != "id"]


def get_latest_per_id(
    records: DataFrame, order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest record per id by `order_by`, keeping null fields, plus `extra_aggs`."""
    latest = F.max(F.struct(*order_by, *_ATTRIBUTE_COLUMNS)).alias("newest")
    return (
        records.groupBy("id")
        .agg(latest, *extra_aggs)
        .select("*", "newest.*")
        .drop("newest")
    )


class CurrentCustomers:
    """The latest record for each id. Upserts are idempotent and order-independent."""

    SCHEMA = f"{CLEAN_RECORD_SCHEMA}, first_seen timestamp, last_seen timestamp, last_seq bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeTable(spark, path, self.SCHEMA, self._merge)

    def upsert(self, records: DataFrame) -> None:
        """Upsert raw records. Readers see the previous snapshot until the upsert completes."""
        updates = records.filter(F.col("id") != "").select(
            *CLEAN_FIELDS,
            F.col("ingest_ts").alias("first_seen"),
            F.col("ingest_ts").alias("last_seen"),
            F.col("seq").alias("last_seq"),
        )
        # Deduplicate first so that only the latest record per id is cleansed.
        self._table.load(cleanse_records(self._merge(updates)))

    def read(self) -> DataFrame:
        """Return one row per id."""
        return self._table.read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        first_seen = F.min("first_seen").alias("first_seen")
        return get_latest_per_id(df, ["last_seen", "last_seq"], first_seen)
