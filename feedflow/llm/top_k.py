"""Exact top-k inner product search using score-at-a-time evaluation of an impact-ordered index.

Based on Anh and Moffat, "Pruned query evaluation using pre-computed impacts" (SIGIR 2006). Each
dimension has a posting list, split into segments of equal quantized impact. Segments, including
negative ones, are accumulated into the scores in descending order of absolute impact. A partial
score's error is bounded by the vector's residual norm times the query norm. A query terminates
early only when this bound prunes all but a few candidates, which are then rescored exactly.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do not
cause skew. Each task searches one shard for one block, and only each query's top `k` matches from
that shard are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.llm.tasks import configure_executors
from feedflow.storage.scratch import materialize

# Significant bits kept per impact, so one very large vector does not reduce precision for the rest.
_IMPACT_BITS = 4

# Queries per pass over the segments, sized to keep their scores in CPU cache.
_QUERY_BATCH_SIZE = 64

# A bound check costs about as much as reading this many postings per vector.
_POSTINGS_PER_BOUND_CHECK = 5

# Rescoring this fraction of a shard takes about as long as reading up to the next bound check.
_RESCORE_FRACTION = 0.02

# Bounds are widened by this fraction of the maximum possible score, well above any rounding error.
_ROUNDING_MARGIN = 1e-9

# The inner product of two vectors with squared norms below this fits in a signed 64-bit integer.
_MAX_SQUARED_NORM = 9.2e18

_MATCH_COLUMNS = ("query_id", "vec_id", "score")

# (dimension, impact, indices of the rows with that impact in that dimension)
_Segment = tuple[int, float, np.ndarray]


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return the integer vector floor(scale * x), or null if any component is null or not finite."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    all_finite = F.forall(scaled, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(scaled, lambda x: F.floor(x)))


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shard_rows: int = 8_192,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the `k` vectors with the highest inner product for each query, excluding its own id.

    Both inputs need a `vec_id` and an integer array `vector`. The output has `query_id`, a 1-based
    `rank`, `vec_id` and `score`. Ties are broken by the smaller id, and a query returns fewer than
    `k` rows if there are not enough candidates.

    A row is dropped if its id, vector or any component is null, or if its norm is large enough that
    a score could overflow 64 bits. Duplicate ids are resolved to their lexicographically smallest
    vector. Vectors of different dimensions are zero-padded.

    Args:
        shard_rows: Approximate number of vectors a task indexes at once. Does not affect the result.
        block_rows: Approximate number of queries run against each index. Does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    configure_executors(vectors.sparkSession)
    vectors, queries = (
        materialize(_clean_vectors(df), "vectors") for df in (vectors, queries)
    )
    num_shards = 1 + vectors.count() // shard_rows
    num_blocks = 1 + queries.count() // block_rows
    vector_groups = _partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    query_groups = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    matches = vector_groups.cogroup(query_groups).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k),
        ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class ImpactIndex:
    """Posting segments for one shard of vectors, sorted by descending absolute impact.

    Segments are processed in rounds. Each round stores every vector's residual norm after that round.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self._rounds: list[tuple[list[_Segment], np.ndarray]] = []
        residuals = vectors.astype(float)
        margin = _ROUNDING_MARGIN * np.linalg.norm(residuals, axis=1)
        for segments in _batch_segments(
            _build_segments(vectors), _POSTINGS_PER_BOUND_CHECK * len(vectors)
        ):
            for dimension, impact, postings in segments:
                residuals[postings, dimension] -= impact
            self._rounds.append((segments, np.linalg.norm(residuals, axis=1) + margin))
        self._size = len(vectors)

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and the candidate rows that could not be pruned from its top `k`."""
        k = min(k, self._size)
        active_indices = np.arange(len(queries))
        weights = np.ascontiguousarray(queries.T, float)
        scores = np.zeros((self._size, len(queries)))
        for round_number, (segments, residual_norms) in enumerate(
            self._rounds, start=1
        ):
            for dimension, impact, postings in segments:
                scores[postings] += impact * weights[dimension]
            error_bounds = np.outer(np.linalg.norm(weights, axis=0), residual_norms)
            kth_lower_bound = np.partition(scores.T - error_bounds, -k, axis=1)[
                :, -k, None
            ]
            is_candidate = scores.T + error_bounds >= kth_lower_bound
            can_stop_early = is_candidate.sum(axis=1) <= max(
                k, _RESCORE_FRACTION * self._size
            )
            is_done = can_stop_early | (round_number == len(self._rounds))
            yield from zip(
                active_indices[is_done], map(np.flatnonzero, is_candidate[is_done])
            )
            if is_done.all():
                return
            if is_done.any():
                active_indices = active_indices[~is_done]
                weights, scores = (
                    matrix.compress(~is_done, axis=1) for matrix in (weights, scores)
                )


def _build_segments(vectors: np.ndarray) -> list[_Segment]:
    mantissas, exponents = np.frexp(vectors)
    impacts = np.ldexp(np.rint(mantissas * 2**_IMPACT_BITS), exponents - _IMPACT_BITS)
    segments = []
    for dimension, column in enumerate(impacts.T):
        sorted_rows = np.argsort(column, kind="stable")
        for postings in np.split(
            sorted_rows, 1 + np.flatnonzero(np.diff(column[sorted_rows]))
        ):
            if impact := column[postings[0]]:
                segments.append((dimension, impact, postings))
    return sorted(segments, key=lambda segment: -abs(segment[1]))


def _batch_segments(
    segments: list[_Segment], postings_per_round: int
) -> Iterator[list[_Segment]]:
    batch, num_postings = [], 0
    for segment in segments:
        if num_postings >= postings_per_round:
            yield batch
            batch, num_postings = [], 0
        batch.append(segment)
        num_postings += len(segment[2])
    yield batch


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("vector").cast("array<long>")
    squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return valid_df.groupBy(vec_id).agg(F.min(vector).alias("vector"))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a partition by id hash, and replicate it for each partition of the other side."""
    return df.select(
        "vec_id",
        "vector",
        F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` matches within one shard."""
    matches = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
    if shard.num_rows and block.num_rows:
        vec_ids = shard["vec_id"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        stacked = _to_matrix(
            pa.concat_arrays(shard["vector"].chunks + block["vector"].chunks)
        )
        vectors = stacked[: len(vec_ids)]
        queries = stacked[len(vec_ids) :]
        index = ImpactIndex(vectors)
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_batch = queries[batch_start : batch_start + _QUERY_BATCH_SIZE]
            # Request k + 1 because the query's own row may be among the top matches.
            for query_idx, candidates in index.possible_members(query_batch, k + 1):
                query_id = query_ids[batch_start + query_idx]
                candidates = candidates[vec_ids[candidates] != query_id]
                scores = vectors[candidates] @ query_batch[query_idx]
                top_k = np.lexsort((vec_ids[candidates], -scores))[:k]
                matches.append(
                    [
                        np.full(len(top_k), query_id),
                        vec_ids[candidates[top_k]],
                        scores[top_k],
                    ]
                )
    return pa.table(dict(zip(_MATCH_COLUMNS, np.hstack(matches))))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix
