"""Pack documents into training sequences with best-fit decreasing bin packing.

Based on Ding et al., "Fewer truncations improve language modeling" (ICML 2024). A document is split
only if it exceeds the sequence length, into full windows and a remainder. Remainders are placed from
longest to shortest, each into the open sequence with the smallest remaining capacity that fits it.

Pieces of equal length are interchangeable, so the packing of the whole corpus depends only on the
histogram of piece lengths, whose size is bounded by the window. The plan is computed from that
histogram, and each piece is placed by its rank among pieces of the same length. The result matches
a single best-fit pass over all documents, regardless of corpus size or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.arrays import to_binary_array, sizes_to_offsets, offsets_to_group_ids
from feedflow.llm.documents import select_keyed_texts
from feedflow.llm.tasks import ColumnBatch, map_batches
from feedflow.llm.tokenizer import ByteBpe, broadcast_tokenizer
from feedflow.operators.ordered import BlockPartitioner, sum_before
from feedflow.session import get_shuffle_partitions
from feedflow.storage.scratch import Workspace

SEQUENCE_LENGTH = 1024

_BLOCKS_PER_TASK = 4

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_OUTPUT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "token_ids",
)


class PlacementRun(NamedTuple):
    """Equal-length pieces assigned to consecutive sequences that start at the same fill level."""

    piece_length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Ranges of sequence ids, indexed by remaining capacity with a segment tree."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, sequence_ids: range) -> None:
        """Register sequences with the given remaining capacity. Full sequences are ignored."""
        if capacity and sequence_ids:
            self._ranges[capacity].append(sequence_ids)
            self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit range for `length` as (capacity, ids), or return None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        capacity = node - self._leaves
        sequence_ids = self._ranges[capacity].pop()
        self._update(capacity)
        return capacity, sequence_ids

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = capacity if self._ranges[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def plan_best_fit(histogram: Mapping[int, int], window: int) -> Iterator[PlacementRun]:
    """Yield the best-fit decreasing placement runs for a histogram of piece lengths.

    A sequence that just received a piece stays the best fit for that length until it runs out of
    space, so whole ranges of sequences are filled in one step. Each length adds at most two ranges,
    and a sequence holds fewer than sqrt(2 * window) distinct lengths, which bounds the number of runs.
    """
    open_sequences = OpenSequences(window)
    num_opened = 0
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            if not (best_fit := open_sequences.take_tightest(length)):
                num_needed = -((num_placed - count) // (window // length))
                best_fit = window, range(num_opened, num_opened + num_needed)
                num_opened += num_needed
            capacity, sequence_ids = best_fit
            per_sequence = capacity // length
            num_pieces = min(count - num_placed, per_sequence * len(sequence_ids))
            yield PlacementRun(
                length,
                num_placed,
                num_pieces,
                sequence_ids.start,
                per_sequence,
                window - capacity,
            )
            num_placed += num_pieces

            num_filled, leftover_pieces = divmod(num_pieces, per_sequence)
            num_used = num_filled + bool(leftover_pieces)
            open_sequences.add(
                capacity - per_sequence * length, sequence_ids[:num_filled]
            )
            open_sequences.add(
                capacity - leftover_pieces * length, sequence_ids[num_filled:num_used]
            )
            open_sequences.add(capacity, sequence_ids[num_used:])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`,
    `sequence_id`, `offset` within that sequence, and `token_ids` as little-endian 32-bit integers.
    Sequence ids are unique but not contiguous.

    `end_id` is appended to every document, so a null or empty text yields a one-token piece. All rows
    are packed, including duplicates and rows with a null id. Ties in length are broken by id hash.
    """
    if window < 1:
        raise ValueError("the window must hold at least one token")
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    texts = select_keyed_texts(docs).select("doc_id", "text")
    chunked = map_batches(
        texts,
        lambda batch: _chunk_documents(batch, tokenizer.value, window, end_id),
        _PIECE_SCHEMA,
    )
    numbered = chunked.withColumn("piece_no", F.monotonically_increasing_id())
    with Workspace(spark, "pieces") as workspace:
        pieces = workspace.result(numbered)

    remainders = pieces.filter(F.col("length") < window)
    histogram = dict(remainders.groupBy("length").count().collect())
    packed_remainders = _assign_to_sequences(remainders, histogram, window)

    # A full window is already a sequence and needs no shuffle. Its id is above those of the remainders.
    placement_cols = {
        "sequence_id": F.col("piece_no") + sum(histogram.values()),
        "offset": F.lit(0),
    }
    full_windows = pieces.filter(F.col("length") == window).withColumns(placement_cols)
    return packed_remainders.select(*_OUTPUT_COLUMNS).union(
        full_windows.select(*_OUTPUT_COLUMNS)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of `sequence_id`, `n_tokens`, `offsets` and `token_ids`.

    `offsets` holds the start of each piece, for building attention masks. Token ids are padded to the
    window, unless the token count is a power of two, which can be batched without padding.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padded_ids = F.rpad(
        token_ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    offsets = F.col("parts.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, padded_ids.alias("token_ids")
    )


def _chunk_documents(
    batch: pa.RecordBatch, tokenizer: ByteBpe, window: int, end_id: int
) -> ColumnBatch:
    """Tokenize each document and split it into full windows and a remainder."""
    token_ids, offsets = tokenizer.encode(batch["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    piece_offsets = sizes_to_offsets(-(-doc_tokens // window))
    doc_indices = offsets_to_group_ids(piece_offsets)
    start = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * window
    length = np.minimum(window, doc_tokens[doc_indices] - start)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_indices],
        "token_ids": to_binary_array(token_ids, 4 * sizes_to_offsets(length)),
    }


def _assign_to_sequences(
    remainders: DataFrame, histogram: Mapping[int, int], window: int
) -> DataFrame:
    """Add `sequence_id` and `offset` from the placement run that covers each piece's rank."""
    ranked = _rank_within_length(remainders, histogram, window)
    plan = list(plan_best_fit(histogram, window))
    columns = np.array(plan, np.int64).reshape(-1, len(PlacementRun._fields)).T
    runs = remainders.sparkSession.createDataFrame(
        pa.table(dict(zip(PlacementRun._fields, columns)))
    )

    index_in_run = F.col("rank") - F.col("first_rank")
    join_condition = (
        (F.col("length") == F.col("piece_length"))
        & (index_in_run >= 0)
        & (index_in_run < F.col("pieces"))
    )
    per_sequence = F.col("per_sequence")
    return ranked.join(F.broadcast(runs), join_condition).withColumns(
        {
            "sequence_id": F.col("first_sequence")
            + F.call_function("div", index_in_run, per_sequence),
            "offset": F.col("first_offset")
            + index_in_run % per_sequence * F.col("length"),
        }
    )


def _rank_within_length(
    remainders: DataFrame, histogram: Mapping[int, int], window: int
) -> DataFrame:
    """Add each piece's `rank` among pieces of the same length, ordered by a hash of `doc_id`.

    Each length is split into hash ranges in proportion to its count, so common lengths cause no skew.
    """
    target_blocks = _BLOCKS_PER_TASK * get_shuffle_partitions(remainders.sparkSession)
    total_pieces = max(1, sum(histogram.values()))
    block_counts = (
        1 + histogram.get(length, 0) * target_blocks // total_pieces
        for length in range(window)
    )
    num_blocks = F.expr(f"array({', '.join(map(str, block_counts))})")[F.col("length")]
    hashed = remainders.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64("doc_id"), 32)
    )
    block_id = F.shiftright(F.col("lot") * num_blocks, 32)
    partitioner = BlockPartitioner(
        ["length"], ["lot", "doc_id", "piece_no"], block_id, is_cut=num_blocks > 1
    )
    return partitioner.scan(hashed, rank=sum_before(F.lit(1)))
