"""Exact substring deduplication across documents by level-wise window doubling.

A window of words can be a duplicate only if every shorter window inside it is. The search starts
with short windows, doubles the length of those that occur in multiple documents, and repeats until
no candidates remain. Each level scans only the passages retained by the previous level.

Below the target length, each full window is represented by one short window inside it: first its
minimizer (the window with the smallest hash), then extensions of that minimizer. The selection
depends only on the full window's words, so all occurrences select the same representative and no
duplicate is missed. Adjacent windows usually share a minimizer, so the level that scans the whole
corpus emits about one row per twenty words. If a short window represents the same full windows at
every occurrence, as it does inside a long duplicate, all its extensions are known to be duplicates.
It is then marked as settled, and later levels skip it.

Windows are compared on a 128-bit key: their own hash and that of the parent window they extend.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.llm.arrays import sliding_window_reduce
from feedflow.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    temp_column_name,
    sanitize_text,
    join_results,
)
from feedflow.llm.tasks import ColumnBatch, map_batches
from feedflow.llm.words import WordBatch
from feedflow.operators.skew import hot_key_hashes_from_counts, salted_join
from feedflow.session import empty_dataframe
from feedflow.storage.scratch import Workspace

WINDOW_WORDS = 50

# Shorter windows repeat by chance too often to prune many candidates.
_MIN_LEVEL_WORDS = 8

_SPAN_SCHEMA = "doc_id long, text_hash int, passage int, begin int, end int"
_MATCHED_SPAN_SCHEMA = f"{_SPAN_SCHEMA}, is_later boolean, is_settled boolean"
_WINDOW_SCHEMA = f"{_SPAN_SCHEMA}, hash long, parent long, content long"
_WINDOW_KEY = ("hash", "parent")


class RepeatLevel(NamedTuple):
    """The candidate duplicate spans that remain at one window length.

    Attributes:
        spans: Byte ranges from `begin` to `end`, keyed by `ROW_KEY`. At or above the full window
            length, they cover exactly the duplicate windows, and `is_later` indicates that those
            windows also occur in a document with a smaller id.
    """

    length: int
    spans: DataFrame


def iter_repeat_levels(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> Iterator[RepeatLevel]:
    """Yield duplicate spans at doubling window lengths (e.g. 13, 25, 50, 100) until none remain.

    Levels are computed lazily. Duplicates shorter than `window` are not searched for.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    full_texts = texts.withColumn("passage", F.lit(0))
    passages = full_texts
    settled_spans = empty_dataframe(docs.sparkSession, _MATCHED_SPAN_SCHEMA)
    lengths = ()
    with Workspace(docs.sparkSession, "passages") as workspace:
        for length in _level_lengths(window):
            lengths += (length,)
            select_windows = partial(
                _select_windows, lengths=lengths, full=max(window, length)
            )
            windows = map_batches(passages, select_windows, _WINDOW_SCHEMA)
            spans = settled_spans.unionByName(_find_repeated_spans(windows))
            if spans.isEmpty():
                return
            yield RepeatLevel(length, spans)

            if length < window:
                settled_spans, spans = spans.filter("is_settled"), spans.filter(
                    "NOT is_settled"
                )
            elif length == window:
                # Longer windows may overlap settled spans, so those must be scanned again.
                passages, settled_spans = full_texts, settled_spans.limit(0)
                spans = spans.withColumn("passage", F.lit(0))
            passages = workspace.step(
                _trim_passages(passages, spans), replacing=passages
            )


def remove_duplicate_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, removed: str = "removed"
) -> DataFrame:
    """Remove from `text` every window of words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. All windows are matched
    against the original input, and whitespace around a removed passage is preserved. The column
    named by `removed` lists the removed passages in order; if it is empty, the text is unchanged.
    A null text stays null.

    Duplicates within a document are kept, as are those between rows with the same id, since neither
    row is earlier. Rows with a null id are left unchanged and never cause removals from other rows.
    """
    duplicate_spans = empty_dataframe(docs.sparkSession, _SPAN_SCHEMA)
    for level in iter_repeat_levels(docs, window):
        # Longer duplicates consist of windows of this length, so later levels remove nothing more.
        if level.length == window:
            duplicate_spans = level.spans.filter("is_later")
            break

    result_col = temp_column_name(docs)
    joined = join_results(docs, _merge_spans(duplicate_spans, ROW_KEY), result_col)
    cuts = F.col(result_col)["cuts"]
    text = sanitize_text()
    retained_parts = _slice_by_byte_offsets(
        text,
        F.array_prepend(cuts["end"], 0),
        F.array_append(cuts["begin"], F.octet_length(text)),
    )
    return joined.withColumns(
        {
            "text": F.when(cuts.isNull(), F.col("text")).otherwise(
                F.array_join(retained_parts, "")
            ),
            removed: F.coalesce(
                _slice_by_byte_offsets(text, cuts["begin"], cuts["end"]), F.array()
            ),
        }
    ).drop(result_col)


def find_longest_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the longest matching level length for each `doc_id` that shares a window with another.

    The document's longest shared passage has at least `repeat_words` words and fewer than twice that.
    """
    level_dfs = (
        level.spans.select("doc_id", F.lit(level.length))
        for level in iter_repeat_levels(docs, window)
        if level.length >= window
    )
    empty_df = empty_dataframe(docs.sparkSession, "doc_id long, words int")
    repeat_lengths = reduce(DataFrame.union, level_dfs, empty_df)
    return repeat_lengths.groupBy("doc_id").agg(F.max("words").alias("repeat_words"))


def _level_lengths(window: int) -> Iterator[int]:
    """Yield doubling window lengths, rounded so that the sequence includes `window`."""
    halved_lengths = [window]
    while (half := -(-halved_lengths[-1] // 2)) >= _MIN_LEVEL_WORDS:
        halved_lengths.append(half)
    yield from reversed(halved_lengths)
    yield from (window << doublings for doublings in count(1))


def _select_windows(
    batch: pa.RecordBatch, lengths: Sequence[int], full: int
) -> ColumnBatch:
    """Return one row per run of full windows that share a representative of length `lengths[-1]`.

    Below the full length, `content` is the sum of the hashes of the full windows in the run.
    """
    words = WordBatch.as_written(batch["text"])
    starts = words.window_starts(full)

    base_hashes = words.window_hashes(lengths[0])
    sort_keys = base_hashes >> 32 << 32 | np.arange(len(base_hashes), dtype=np.uint64)
    selected = (
        sliding_window_reduce(sort_keys, full - lengths[0] + 1, np.minimum)[
            starts
        ].view(np.int64)
        & 0xFFFFFFFF
    )
    hashes = base_hashes[selected]
    parent_hashes = np.zeros(len(selected), np.uint64)
    for prev_length, length in zip(lengths, lengths[1:]):
        extended_left = np.maximum(selected + prev_length - length, starts)
        selected = np.where(selected + length <= starts + full, selected, extended_left)
        hashes, parent_hashes = words.window_hashes(length)[selected], hashes

    rows = words.texts[starts]
    is_run_boundary = np.ones(len(starts) + 1, bool)
    is_run_boundary[1:-1] = (
        (np.diff(hashes) != 0) | (np.diff(parent_hashes) != 0) | (np.diff(rows) != 0)
    )
    run_boundaries = np.flatnonzero(is_run_boundary)
    run_first = run_boundaries[:-1]
    run_last = run_boundaries[1:] - 1
    rows = rows[run_first]
    content_hashes = np.zeros(len(run_first), np.uint64)
    if lengths[-1] < full:
        content_hashes = np.add.reduceat(words.window_hashes(full)[starts], run_first)
    byte_shift = (batch["passage"].to_numpy() - words.text_offsets[:-1])[rows]
    return {
        **{name: batch[name].take(rows) for name in (*ROW_KEY, "passage")},
        "begin": words.starts[starts[run_first]] + byte_shift,
        "end": words.ends[starts[run_last] + full - 1] + byte_shift,
        "hash": hashes[run_first].view(np.int64),
        "parent": parent_hashes[run_first].view(np.int64),
        "content": content_hashes.view(np.int64),
    }


def _find_repeated_spans(windows: DataFrame) -> DataFrame:
    """Return the merged spans of windows that occur under more than one `doc_id`."""
    with Workspace(windows.sparkSession, "windows") as workspace:
        windows = workspace.step(windows)
        window_stats = windows.groupBy(*_WINDOW_KEY).agg(
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            (F.min("content") == F.max("content")).alias("is_settled"),
            F.count("*").alias("count"),
        )
        duplicate_keys = workspace.step(
            window_stats.filter("first_doc < last_doc").drop("last_doc")
        )
        hot_key_hashes = hot_key_hashes_from_counts(
            duplicate_keys, _WINDOW_KEY, "count"
        )
        duplicate_windows = salted_join(
            windows, duplicate_keys, _WINDOW_KEY, "doc_id", hot_key_hashes, "inner"
        )
        flagged_windows = duplicate_windows.withColumn(
            "is_later", F.col("doc_id") > F.col("first_doc")
        )
        return workspace.result(
            _merge(flagged_windows, [*ROW_KEY, "passage", "is_later", "is_settled"])
        )


def _merge(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping spans per group. Each group is within one document, which bounds its size."""
    window_spec = Window.partitionBy(*keys).orderBy("begin", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.withColumn("after_gap", F.col("begin") > prev_max_end)
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_span_ids = with_gap_flags.withColumn(
        "span", F.count_if("after_gap").over(cumulative_spec)
    )
    span_bounds = F.min("begin").alias("begin"), F.max("end").alias("end")
    return with_span_ids.groupBy(*keys, "span").agg(*span_bounds).drop("span")


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's spans and collect them into the sorted array column `cuts`."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("begin", "end")))
    return _merge(spans, keys).groupBy(*keys).agg(sorted_spans.alias("cuts"))


def _trim_passages(passages: DataFrame, spans: DataFrame) -> DataFrame:
    """Trim passages to the given spans. Each passage is identified by its starting byte offset."""
    join_keys = [*ROW_KEY, "passage"]
    begins = F.col("cuts.begin")
    ends = F.col("cuts.end")
    texts = _slice_by_byte_offsets(F.col("text"), begins, ends, origin=F.col("passage"))
    trimmed_passages = F.arrays_zip(texts.alias("text"), begins.alias("passage"))
    return passages.join(_merge_spans(spans, join_keys), join_keys).select(
        *ROW_KEY, F.inline(trimmed_passages)
    )


def _slice_by_byte_offsets(
    text: Column, begins: Column, ends: Column, origin: Column | int = 0
) -> Column:
    """Return the substrings between pairs of byte offsets, casting the text to binary only once."""

    def extract_slices(data: Column) -> Column:
        def extract_slice(begin: Column, end: Column) -> Column:
            return F.substring(data, begin - origin + 1, end - begin).cast("string")

        return F.zip_with(begins, ends, extract_slice)

    return F.transform(F.array(text.cast("binary")), extract_slices)[0]
