"""Detect benchmark contamination in training documents using spaced seeds.

Based on Ma, Tromp and Li, "PatternHunter" (2002). A seed is the hash of the words that a fixed mask
selects from a span of text, so it tolerates substitutions at the positions the mask ignores.
Document seeds are joined with benchmark seeds, and each hit is then verified by comparing the
surrounding words position by position.

Almost all corpus seeds have no match. A Bloom filter of the benchmark seeds drops them map-side, so
only likely hits are shuffled. The filter has a fixed size: a very large benchmark raises its false
positive rate but never changes the result. Hot seeds, from passages quoted by many documents, are
salted across all tasks to avoid skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.columns import evaluate_once, zero_if_null
from feedflow.llm.arrays import combine_hashes, sizes_to_offsets, concat_ranges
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
from feedflow.storage.scratch import Workspace

# The filter uses 8 MiB. Each seed sets three bits in one cell, indexed by the seed's bits at these shifts.
_BLOOM_FILTER_CELLS = 1 << 20
_BLOOM_FILTER_SHIFTS = (40, 48, 56)

_SEED_SCHEMA = "seed long, position int, before int, context array<long>"


def _mask_positions(mask: str) -> list[int]:
    return [index for index, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks used to detect overlaps.

    Word comparison ignores case and punctuation.

    Attributes:
        window: Number of consecutive words compared between a benchmark item and a document.
        substitutions: Maximum number of mismatched words in a window. Items shorter than the window
            need the same number of matching words, or must match in full. Items shorter than every
            mask are too short to indicate contamination and are ignored.
        masks: Seed patterns, where `1` selects a word and `0` ignores it. To guarantee that no
            overlap is missed, every placement of substitutions must be avoided by at least one
            mask; otherwise ValueError is raised.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110100111")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask fits around substitutions at {mismatches}")

    def seed_batch(
        self, batch: pa.RecordBatch, bloom_filter: np.ndarray | None = None
    ) -> ColumnBatch:
        """Return one row per seed with its context words, applying the Bloom filter if given."""
        words = WordBatch.normalized(batch["text"])
        seeds, starts, ends = map(
            np.concatenate, zip(*self._seeds(words, bloom_filter))
        )
        row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        text_start = words.offsets[row_indices]
        text_end = words.offsets[row_indices + 1]
        context_start = np.maximum(ends - self.window, text_start)
        context_sizes = np.minimum(starts + self.window, text_end) - context_start
        context = words.hashes[concat_ranges(context_start, context_sizes)].view(
            np.int64
        )
        return {
            **{
                name: batch[name].take(row_indices)
                for name in batch.column_names
                if name != "text"
            },
            "seed": seeds.view(np.int64),
            "position": starts - text_start,
            "before": starts - context_start,
            "context": pa.ListArray.from_arrays(
                sizes_to_offsets(context_sizes), context
            ),
        }

    def _seeds(
        self, words: WordBatch, bloom_filter: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the seeds and their start and end word offsets for each mask."""
        for mask_index, mask in enumerate(self.masks):
            count = max(0, len(words.hashes) - len(mask) + 1)
            selected = (
                words.hashes[offset : offset + count]
                for offset in _mask_positions(mask)
            )
            seeds = combine_hashes(reduce(combine_hashes, selected), mask_index)
            starts = (
                np.arange(count)
                if bloom_filter is None
                else _probe_bloom_filter(seeds, bloom_filter)
            )
            starts = starts[words.texts[starts] == words.texts[starts + len(mask) - 1]]
            yield seeds[starts], starts, starts + len(mask)


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, seeder: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find overlaps between documents and benchmark items (`item_id`, `text`).

    Returns one row per `ROW_KEY`, `item_id` and alignment, with the zero-based `first_word` and
    `last_word` of the match in the document. Null and empty texts never match, duplicate rows count
    once, and a null id on either side is treated as a regular id.
    """
    with Workspace(docs_df.sparkSession, "overlaps") as workspace:
        hits_df = _find_seed_hits(
            docs_df, _extract_benchmark_seeds(benchmark_df, seeder), seeder, workspace
        )
        diagonal = (F.col("position") - F.col("item.position")).alias("diagonal")
        overlaps_df = (
            _verify_hits(hits_df, seeder)
            .groupBy(*ROW_KEY, F.col("item.item_id").alias("item_id"), diagonal)
            .agg(
                F.min("first_word").alias("first_word"),
                F.max("last_word").alias("last_word"),
            )
        )
        return workspace.result(overlaps_df.drop("diagonal"))


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, seeder: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add `contaminated`, `n_items` (number of overlapping items) and `longest_overlap` (in words)."""
    stats_df = (
        find_benchmark_overlaps(docs_df, benchmark_df, seeder)
        .groupBy(*ROW_KEY, "item_id")
        .agg(F.max(F.col("last_word") - F.col("first_word") + 1).alias("words"))
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("items"), F.max("words").cast("long").alias("words"))
    )
    temp_name = temp_column_name(docs_df)
    stats = F.col(temp_name)
    flags = {
        "contaminated": stats.isNotNull(),
        "n_items": zero_if_null(stats["items"]),
        "longest_overlap": zero_if_null(stats["words"]),
    }
    return join_results(docs_df, stats_df, temp_name).withColumns(flags).drop(temp_name)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, seeder: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows that overlap no benchmark item, preserving duplicates.

    Item ids are not needed here, so passages shared by many items are deduplicated and compared once.
    """
    item_seeds_df = _extract_benchmark_seeds(benchmark_df, seeder).drop(
        "item_id", "position"
    )
    with Workspace(docs_df.sparkSession, "overlaps") as workspace:
        verified_df = _verify_hits(
            _find_seed_hits(docs_df, item_seeds_df, seeder, workspace), seeder
        )
        contaminated_df = workspace.result(verified_df.select(*ROW_KEY).distinct())
    temp_name = temp_column_name(docs_df)
    return (
        join_results(docs_df, contaminated_df, temp_name)
        .filter(F.col(temp_name).isNull())
        .drop(temp_name)
    )


def _extract_benchmark_seeds(benchmark_df: DataFrame, seeder: SpacedSeeds) -> DataFrame:
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    return map_batches(items_df, seeder.seed_batch, f"item_id long, {_SEED_SCHEMA}")


def _find_seed_hits(
    docs_df: DataFrame,
    item_seeds_df: DataFrame,
    seeder: SpacedSeeds,
    workspace: Workspace,
) -> DataFrame:
    """Join document seeds to the distinct rows of `item_seeds_df`, nested in the `item` struct."""
    item_seeds_df = workspace.step(item_seeds_df.distinct())
    bloom_filter = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds_df)
    )
    doc_seeds_df = map_batches(
        select_keyed_texts(docs_df),
        lambda batch: seeder.seed_batch(batch, bloom_filter.value),
        f"doc_id long, text_hash int, {_SEED_SCHEMA}",
    )
    doc_seeds_df = workspace.step(doc_seeds_df)
    doc_counts_df = doc_seeds_df.groupBy("seed").agg(F.count("*").alias("in_docs"))
    item_counts_df = item_seeds_df.groupBy("seed").agg(F.count("*").alias("in_items"))
    hit_counts_df = doc_counts_df.join(item_counts_df, "seed").withColumn(
        "hits", F.col("in_docs") * F.col("in_items")
    )
    hot_key_hashes = hot_key_hashes_from_counts(hit_counts_df, ["seed"], "hits")
    seeds_with_salt_df = doc_seeds_df.withColumn("place", F.hash(*ROW_KEY, "position"))
    items_df = item_seeds_df.select("seed", F.struct("*").alias("item"))
    return salted_join(
        seeds_with_salt_df, items_df, ["seed"], "place", hot_key_hashes, "inner"
    )


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds, collecting at most one row per cell to the driver."""
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _BLOOM_FILTER_SHIFTS
    )
    cell = F.col("seed").bitwiseAND(_BLOOM_FILTER_CELLS - 1).alias("cell")
    nonzero_cells = (
        seeds_df.groupBy(cell)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_CELLS, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    seeds = seeds.view(np.int64)
    bitmasks = reduce(
        np.bitwise_or, (1 << (seeds >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS)
    )
    return np.flatnonzero(
        bloom_filter[seeds & _BLOOM_FILTER_CELLS - 1] & bitmasks == bitmasks
    )


def _verify_hits(hits_df: DataFrame, seeder: SpacedSeeds) -> DataFrame:
    """Keep the hits that are part of an overlap, adding the first and last matching word in their context."""
    alignment_offset = F.col("item.before") - F.col("before")
    context_start = F.col("position") - F.col("before")

    def position_if_match(word: Column, index: Column) -> Column:
        return F.when(
            word == F.get("item.context", index + alignment_offset),
            context_start + index,
        )

    min_matches = F.least(
        F.size("item.context"), F.lit(seeder.window - seeder.substitutions)
    )

    def find_overlap_bounds(first: Column, index: Column) -> Column:
        last = F.get("equal", index + min_matches - 1)
        return F.when(last - first < seeder.window, F.array(first, last))

    match_positions = F.array_compact(F.transform("context", position_if_match))
    overlap_bounds = F.flatten(
        F.array_compact(F.transform("equal", find_overlap_bounds))
    )
    compared_df = hits_df.withColumn("equal", evaluate_once(match_positions))
    compared_df = compared_df.withColumn("ends", evaluate_once(overlap_bounds))
    span_columns = {"first_word": F.array_min("ends"), "last_word": F.array_max("ends")}
    return compared_df.filter(F.size("ends") > 0).withColumns(span_columns)
