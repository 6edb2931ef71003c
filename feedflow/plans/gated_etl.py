"""The gated cleansing job, which defers a feed's lines while its next publish is imminent."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.config import FRESH_THRESHOLD, PREVIEW_ROWS, STALE_THRESHOLD
from feedflow.functions.text import is_blank
from feedflow.functions.times import instant, next_timestamp_at_or_after
from feedflow.operators.ranking import top_n_per_group
from feedflow.operators.skew import skew_aware_join
from feedflow.plans.etl import cleanse_landing_lines
from feedflow.reports.publishing import evaluate_gates_at, select_last_publishes
from feedflow.sources.daily import daily_dataset
from feedflow.storage.merge_table import MergeTable, keep_all
from feedflow.storage.scratch import Workspace

logger = logging.getLogger(__name__)

_GATE_SCHEMA = "feed_id bigint, run_at timestamp, age_seconds bigint"

# A feed's lines that land between the same two runs are released together, by the second or later.
_QUEUE_KEYS = ["feed_id", "due_at"]
_RUN_COLUMNS = ["run_no", "run_at", "age_seconds"]


class GatedEtl:
    """Releases each feed's pending lines as one batch whenever its gate is open.

    A run first records which lines it releases, and then appends them. The next run completes an
    interrupted append, so each line is written exactly once.

    Attributes:
        daily: The cleansed records.
        gates: Each feed's publish age and `gate_open` at each run.
        releases: The `seq` of each released line, with its run and whether it was `previewed`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fresh_within: int = FRESH_THRESHOLD,
        stale_after: int = STALE_THRESHOLD,
    ) -> None:
        self.spark = spark
        self.fresh_within = fresh_within
        self.stale_after = stale_after
        self.daily = daily_dataset(spark, f"{folder}/daily")
        self.gates = MergeTable(
            spark,
            f"{folder}/gates",
            f"{_GATE_SCHEMA}, gate_open boolean",
            DataFrame.distinct,
        )
        release_schema = (
            f"seq bigint, {_GATE_SCHEMA}, previewed boolean, release_no bigint"
        )
        self.releases = MergeTable(
            spark, f"{folder}/releases", release_schema, keep_all, ["release_no"]
        )

    def run(
        self,
        log: DataFrame,
        lines: DataFrame,
        as_of: datetime | Sequence[datetime] | None = None,
    ) -> None:
        """Evaluate every gate at `as_of` (default: now) and store the lines the open ones release.

        A sequence of timestamps triggers one run each, and those runs share their input scans.
        The gates, and each batch's schema and first records, are logged at INFO level.
        """
        requested_times = (
            as_of if isinstance(as_of, Sequence) else [as_of or datetime.now(UTC)]
        )
        if not (run_times := list(dict.fromkeys(requested_times))):
            return
        self._append_last_release(lines)
        if _is_seq_unique_key(lines):
            self._release(log, lines, run_times, self._record_and_append)
            return
        # Lines with a duplicate `seq` are released with the first, so runs cannot be planned ahead.
        for run_time in run_times:
            self._release(log, lines, [run_time], self._record)
            self._append_last_release(lines)

    def _release(
        self,
        log: DataFrame,
        lines: DataFrame,
        run_times: Sequence[datetime],
        write_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Store and log each run's gates; pass any batch and release number to `write_batch`."""
        landed = lines.filter(F.col("landed_at") <= instant(max(run_times)))
        landed = landed.withColumn(
            "due_at", next_timestamp_at_or_after("landed_at", run_times)
        )
        with Workspace(self.spark, "gated-run") as workspace:
            queue_heads = workspace.step(self._queue_heads(landed))
            publishes = workspace.step(select_last_publishes(log, run_times))
            gates_by_run = [
                workspace.step(self._judge(publishes, queue_heads, run_time))
                for run_time in run_times
            ]
            schedule = workspace.step(
                _schedule_batches(queue_heads.filter("waiting"), gates_by_run)
            )
            released = workspace.split(self._released(landed, schedule), "run_no")
            runs_with_batches = {
                run_no for (run_no,) in schedule.select("run_no").distinct().collect()
            }
            for run_no, gates in enumerate(gates_by_run):
                self.gates.load(gates)
                _log_rows("gates", gates.orderBy("feed_id"))
                if run_no in runs_with_batches:
                    write_batch(
                        released.filter(F.col("run_no") == run_no),
                        self.releases.next_load(),
                    )

    def _queue_heads(self, landed: DataFrame) -> DataFrame:
        """Return the first `waiting` lines of each queue, including all that a batch can preview.

        Released lines are ranked separately and kept too, so every feed with a line is represented.
        """
        lines = landed.filter(~is_blank("line"))
        joined = lines.join(
            self.releases.read().select("seq", "release_no"), "seq", "left"
        )
        queued = joined.select(
            *_QUEUE_KEYS, "seq", F.isnull("release_no").alias("waiting")
        )
        return top_n_per_group(
            queued, [*_QUEUE_KEYS, "waiting"], ["seq"], PREVIEW_ROWS, "place"
        )

    def _judge(
        self, log: DataFrame, queue_heads: DataFrame, as_of: datetime
    ) -> DataFrame:
        due = queue_heads.filter(F.col("due_at") <= instant(as_of))
        gates = evaluate_gates_at(
            log, as_of, self.fresh_within, self.stale_after, also_for=due
        )
        return gates.withColumn("run_at", instant(as_of))

    def _released(self, landed: DataFrame, schedule: DataFrame) -> DataFrame:
        """Return the pending lines that are scheduled for release, with their run and raw text."""
        lines = landed.filter(~is_blank("line"))
        scheduled = skew_aware_join(
            lines, schedule, _QUEUE_KEYS, "seq", "inner", sample_from=landed
        )
        # Lines before a batch's `first_seq` were already released, so drop them before the shuffle.
        candidates = scheduled.filter(
            (F.col("seq") >= F.col("first_seq")) | F.isnull("seq")
        )
        pending = candidates.join(self.releases.read(), "seq", "left_anti")
        previewed = (F.col("seq") <= F.col("last_shown")).alias("previewed")
        return pending.select(
            "seq",
            "feed_id",
            "landed_at",
            "line",
            "run_at",
            "age_seconds",
            previewed,
            "run_no",
        )

    def _record(self, batch: DataFrame, release_no: int) -> None:
        self.releases.load(batch.withColumn("release_no", F.lit(release_no)))

    def _record_and_append(self, batch: DataFrame, release_no: int) -> None:
        self._record(batch, release_no)
        self._append(batch, batch.filter("previewed"), release_no)

    def _append_last_release(self, lines: DataFrame) -> None:
        release_no = self.releases.next_load() - 1
        if release_no < 0 or self.daily.last_appended() == release_no:
            return
        release = self.releases.read().filter(F.col("release_no") == release_no)
        preview_lines = lines.join(release.filter("previewed"), "seq", "left_semi")
        self._append(lines.join(release, "seq", "left_semi"), preview_lines, release_no)

    def _append(
        self, batch: DataFrame, preview_lines: DataFrame, release_no: int
    ) -> None:
        preview = cleanse_landing_lines(preview_lines)
        _log_rows(
            "first records of each feed's batch", preview.orderBy("feed_id", "seq")
        )
        self.daily.append_once(cleanse_landing_lines(batch), release_no)


def _is_seq_unique_key(lines: DataFrame) -> bool:
    return (
        lines.groupBy("seq")
        .count()
        .filter((F.col("count") > 1) | F.isnull("seq"))
        .isEmpty()
    )


def _schedule_batches(
    queue_heads: DataFrame, gates_by_run: Sequence[DataFrame]
) -> DataFrame:
    """Return one row per released queue: its run, and its batch's `first_seq` and `last_shown`."""
    scheduled = _with_next_open_run(queue_heads, gates_by_run).filter(
        F.isnotnull("run_no")
    )
    batch_window = Window.partitionBy("feed_id", "run_no")
    in_preview = F.row_number().over(batch_window.orderBy("seq")) <= PREVIEW_ROWS
    bounds = {
        "first_seq": F.min("seq").over(batch_window),
        "last_shown": F.max(F.when(F.col("shown"), F.col("seq"))).over(batch_window),
    }
    with_bounds = scheduled.withColumn("shown", in_preview).withColumns(bounds)
    return with_bounds.filter(F.col("place") == 1).select(
        *_QUEUE_KEYS, *_RUN_COLUMNS, *bounds
    )


def _with_next_open_run(
    queue_heads: DataFrame, gates_by_run: Sequence[DataFrame]
) -> DataFrame:
    """Add the first run at or after `due_at` in which the feed's gate is open, or null if none."""
    # A line without a feed has no gate.
    timeline = queue_heads.filter(F.isnotnull("feed_id"))
    for run_no, gates in enumerate(gates_by_run):
        run_cols = {"run_no": F.lit(run_no), "due_at": F.col("run_at")}
        open_gates = gates.filter("gate_open").withColumns(run_cols)
        timeline = timeline.unionByName(open_gates, allowMissingColumns=True)
    lookahead_window = Window.partitionBy("feed_id").orderBy(F.desc("due_at"))
    next_run_cols = {
        name: F.min_by(name, "run_no").over(lookahead_window) for name in _RUN_COLUMNS
    }
    return timeline.withColumns(next_run_cols).filter(F.isnotnull("place"))


def _log_rows(title: str, df: DataFrame) -> None:
    """Log a DataFrame's schema and rows, fetching one partition at a time to the driver."""
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s:\n%s", title, df.schema.treeString())
        for (row_json,) in df.select(F.to_json(F.struct("*"))).toLocalIterator():
            logger.info("%s", row_json)
