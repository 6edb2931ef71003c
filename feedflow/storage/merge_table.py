"""Merge-on-read upserts on plain Parquet, for rows that can be merged in any order."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedflow.session import empty_dataframe
from feedflow.storage.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    ManagedFolder,
    list_committed_folders,
)


class _Segment(NamedTuple):
    """A folder containing the merged rows of batches `first` through `last`."""

    first: int
    last: int
    name: str


def _live(segments: Sequence[_Segment]) -> list[_Segment]:
    """Return the segments that have not been superseded by compaction, oldest first."""
    live_segments: list[_Segment] = []
    for segment in sorted(segments, key=lambda segment: (segment.first, -segment.last)):
        if not live_segments or segment.first > live_segments[-1].last:
            live_segments.append(segment)
    return live_segments


def keep_all(rows: DataFrame) -> DataFrame:
    """Return rows unchanged. Use as `merge` for tables where no key is loaded twice."""
    return rows


class MergeTable:
    """A merge-on-read table that loads numbered batches and combines rows by key with `merge`.

    Each batch is written as a new segment, and segments are merged on read. Write cost therefore
    scales with the batch rather than the table, a batch is visible only once committed, and
    replays are ignored. Tiered compaction limits the number of segments: every `fan_in`-th batch
    compacts the batches since the previous compaction, every `fan_in ** 2`-th batch compacts those
    results, and so on.

    `merge` must preserve the schema and be associative and commutative, like sum, max or
    latest-record-wins. Supports one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        sort_by: Sequence[str] = (),
        fan_in: int = 16,
    ) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge
        self.sort_by = sort_by
        self.fan_in = fan_in
        self._written: dict[_Segment, ManagedFolder] = {}

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        segments = self._live_parts()
        df = self._scan(segments)
        return self._conformed(self.merge(df)) if len(segments) > 1 else df

    def next_load(self) -> int:
        """Return the ID after that of the last committed batch, or 0 if there is none."""
        segments = self._live_parts()
        return segments[-1].last + 1 if segments else 0

    def superseded(self) -> list[str]:
        """List the paths of segments that have been compacted and are no longer read.

        A writer deletes only the segments it created. The table's owner must clean up those from
        earlier runs.
        """
        segments = self._finished_parts()
        live_segments = set(_live(segments))
        return [
            f"{self.path}/{segment.name}"
            for segment in segments
            if segment not in live_segments
        ]

    def load(self, rows: DataFrame, batch_id: int | None = None) -> bool:
        """Upsert `rows`, which must be unique by key, as batch `batch_id` or as the next batch.

        Returns False without evaluating `rows` if `batch_id` is the last committed batch.
        """
        segments = self._live_parts()
        next_batch_id = segments[-1].last + 1 if segments else 0
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id < next_batch_id - 1:
            raise ValueError(
                f"{self.path} is past load {batch_id}; was its checkpoint reset?"
            )
        if batch_id < next_batch_id:
            return False
        rows = self._conformed(rows)
        to_compact = [
            segment
            for segment in segments
            if segment.first > batch_id - self._span(batch_id)
        ]
        if to_compact:
            self._remove_superseded(segments)
            rows = self._conformed(self.merge(self._scan(to_compact).union(rows)))
        self._write(rows, to_compact[0].first if to_compact else batch_id, batch_id)
        return True

    def _span(self, batch_id: int) -> int:
        """Return how many batches are compacted at `batch_id`, including that batch itself."""
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _finished_parts(self) -> list[_Segment]:
        names = list_committed_folders(self.spark, self.path, "loads-*")
        return [_Segment(*map(int, name.split("-")[1:3]), name) for name in names]

    def _live_parts(self) -> list[_Segment]:
        return _live(self._finished_parts())

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            return empty_dataframe(self.spark, self.schema)
        paths = [f"{self.path}/{segment.name}" for segment in segments]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))

    def _write(self, rows: DataFrame, first_id: int, last_id: int) -> None:
        segment = _Segment(
            first_id,
            last_id,
            f"loads-{first_id:010d}-{last_id:010d}-{uuid.uuid4().hex}",
        )
        folder = ManagedFolder(self.spark, f"{self.path}/{segment.name}")
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.sort_by)
        rows.write.options(**SUCCESS_MARKER_OPTIONS).mode("append").parquet(folder.path)
        self._written[segment] = folder

    def _remove_superseded(self, live_segments: Sequence[_Segment]) -> None:
        """Delete this writer's segments that were superseded in the previous compaction cycle.

        The delay lets in-flight readers finish. Segments from earlier runs are not deleted.
        """
        for segment in [
            segment for segment in self._written if segment not in live_segments
        ]:
            self._written.pop(segment).remove()
