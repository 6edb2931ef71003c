"""Near-duplicate clustering with Order MinHash, verified by banded alignment.

Based on Marcais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019). Each text is represented as a sequence of word shingles, each tagged with its occurrence
index. A sketch holds the few smallest shingles under one permutation, in document order, so unlike
plain MinHash it is sensitive to repeated or reordered passages.

Texts that share a sketch are candidates. They are resolved without enumerating all pairs per bucket:

1. Exact duplicates are collapsed to one representative.
2. Every bucket member is aligned with the bucket's pivot (its most central text). This resolves a
   cluster of near-duplicates with one alignment per member.
3. Texts in buckets that still span multiple clusters are re-bucketed by their rarest shingles. This
   prefix filter provably keeps every similar pair but separates texts that share only boilerplate.
   Texts that still share a bucket are aligned if they belong to different clusters.

Only the last step can be superlinear, when many dissimilar texts consist almost entirely of common
shingles. Salting spreads that work across all tasks, and no candidate is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.llm.alignment import within_edit_distance
from feedflow.llm.arrays import (
    combine_hashes,
    count_prior_occurrences,
    sizes_to_offsets,
    sliding_window_reduce,
)
from feedflow.llm.documents import select_keyed_texts, temp_column_name
from feedflow.llm.tasks import ColumnBatch, map_batches
from feedflow.llm.words import WordBatch
from feedflow.operators.components import connected_components
from feedflow.operators.skew import (
    hot_key_hashes_from_counts,
    skew_aware_join,
    salted_join,
)
from feedflow.storage.scratch import Workspace

_PERMUTATION_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketching parameters for near-duplicate detection.

    Attributes:
        similarity: Minimum edit similarity between two shingle sequences, defined as
            1 - edit distance / length of the longer sequence.
        shingle_words: Number of words per shingle. Case and whitespace differences are ignored. A
            text with fewer words becomes a single shingle.
        sketch_shingles: Number of shingles per sketch.
        sketches: Number of sketches per text. With the defaults, the false negative rate is about
            1 in 75,000 for a pair at the threshold and about 1 in 10^11 at similarity 0.9.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    sketch_shingles: int = 3
    sketches: int = 32

    def allowed_edits(self, shingles: int | Column) -> float | Column:
        """Return the maximum edit distance (unrounded), given the longer text's shingle count."""
        return shingles * (1 - self.similarity) + 1e-6

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle hashes of each text."""
        words = WordBatch.as_written(pc.utf8_lower(texts))
        hashes = words.window_hashes(self.shingle_words)
        for start, end in zip(words.offsets, words.offsets[1:]):
            if end - start >= self.shingle_words:
                yield hashes[start : end - self.shingle_words + 1]
            else:
                yield sliding_window_reduce(
                    words.hashes[start:end], end - start, combine_hashes
                )

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per sketch of a text."""
        return self._hash_samples(self._sample(shingles)[None])[0]

    def sketch_batch(self, batch: pa.RecordBatch) -> ColumnBatch:
        """Compute the shingle count (`size`), `digest` and LSH `buckets` of each text."""
        doc_shingles = list(self.shingles(batch["text"]))
        buckets = self._hash_samples(
            np.stack([self._sample(shingles) for shingles in doc_shingles])
        )
        offsets = self.sketches * np.arange(len(doc_shingles) + 1)
        return {
            "doc_id": batch["doc_id"],
            "size": [len(shingles) for shingles in doc_shingles],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
            "buckets": pa.ListArray.from_arrays(
                offsets, buckets.ravel().view(np.int64)
            ),
        }

    def shingle_batch(self, batch: pa.RecordBatch) -> ColumnBatch:
        """Compute the occurrence-indexed `shingles` of each text."""
        doc_shingles = [
            _hash_with_occurrence_index(shingles)
            for shingles in self.shingles(batch["text"])
        ]
        offsets = sizes_to_offsets([len(shingles) for shingles in doc_shingles])
        shingles = pa.ListArray.from_arrays(
            offsets, np.concatenate(doc_shingles).view(np.int64)
        )
        return {"doc_id": batch["doc_id"], "shingles": shingles}

    def align_batch(self, batch: pa.RecordBatch) -> ColumnBatch:
        """Return the pairs (`a`, `b`) whose texts are near-duplicates."""
        pair_shingles = self.shingles(batch["text_a"]), self.shingles(batch["text_b"])
        is_similar = pa.array(list(map(self.are_similar, *pair_shingles)), pa.bool_())
        return {side: batch[side].filter(is_similar) for side in "ab"}

    def are_similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold.

        Alignment is skipped if they share too few shingles to match.
        """
        max_length = max(len(first), len(second))
        max_edits = int(self.allowed_edits(max_length))
        common = np.intersect1d(
            _hash_with_occurrence_index(first),
            _hash_with_occurrence_index(second),
            assume_unique=True,
        )
        return max_length - len(common) <= max_edits and within_edit_distance(
            first.tolist(), second.tolist(), max_edits
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the 32-bit integers."""
        seeds = combine_hashes(np.arange(1, self.sketches + 1, dtype=np.uint64), 0)
        return (seeds.astype(np.uint32) | 1)[:, None]

    def _sample(self, shingles: np.ndarray) -> np.ndarray:
        """Return the smallest occurrence-indexed shingles per permutation, in document order."""
        indexed_shingles = _hash_with_occurrence_index(shingles)
        if (pad_size := self.sketch_shingles - len(indexed_shingles)) > 0:
            indexed_shingles = np.pad(indexed_shingles, (0, pad_size))
        ranks = indexed_shingles.astype(np.uint32)
        positions = np.empty((self.sketches, self.sketch_shingles), np.int64)
        batch_size = max(1, _PERMUTATION_BATCH_SIZE // len(ranks))
        for start in range(0, self.sketches, batch_size):
            permuted = self._multipliers[start : start + batch_size] * ranks
            for min_positions in positions[start : start + batch_size].T:
                min_positions[:] = permuted.argmin(axis=1)
                permuted[np.arange(len(min_positions)), min_positions] = 0xFFFFFFFF
        positions.sort(axis=1)
        return indexed_shingles[positions]

    def _hash_samples(self, samples: np.ndarray) -> np.ndarray:
        hashes = np.arange(self.sketches, dtype=np.uint64)
        for position in range(self.sketch_shingles):
            hashes = combine_hashes(samples[..., position], hashes)
        return hashes


def cluster_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its near-duplicate cluster.

    Clusters are the connected components of the near-duplicate pairs. Texts with no words, including
    nulls, are duplicates of each other. Rows with the same id count as one document, which can match
    through any of its texts. Rows with a null id get a null `class_id`.
    """
    doc_ids = select_keyed_texts(docs).select("doc_id")
    clustered = doc_ids.join(_find_duplicates(docs, minhash), "doc_id", "left")
    return clustered.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, plus rows with a null id.

    Rows with the same id and text are deduplicated.
    """
    temp_col = temp_column_name(docs)
    duplicate_ids = _find_duplicates(docs, minhash).select(
        F.col("doc_id").alias(temp_col)
    )
    retained_docs = docs.join(
        duplicate_ids, F.col("doc_id") == F.col(temp_col), "left_anti"
    )
    dedup_window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return (
        retained_docs.withColumn(temp_col, F.row_number().over(dedup_window))
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )


def _hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    return combine_hashes(shingles, count_prior_occurrences(shingles))


def _find_duplicates(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return `doc_id` and `class_id` for every document except the smallest id in each cluster."""
    texts = (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .filter(F.col("doc_id").isNotNull())
    )
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        schema = "doc_id long, size long, digest binary, buckets array<long>"
        sketches = workspace.step(map_batches(texts, minhash.sketch_batch, schema))
        representatives = workspace.step(
            sketches.groupBy("digest", "size", "buckets").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        representative_ids = representatives.select(
            "digest", F.col("doc_id").alias("b")
        )
        doc_digests = sketches.select("digest", F.col("doc_id").alias("a"))
        exact_pairs = (
            skew_aware_join(doc_digests, representative_ids, ["digest"], "a")
            .filter("a != b")
            .select("a", "b")
        )

        members = workspace.step(
            _with_pivots(_find_shared_buckets(representatives, workspace))
        )
        texts = workspace.step(
            texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        pivot_pairs = workspace.step(_filter_candidate_pairs(members, minhash))
        initial_labels = connected_components(
            exact_pairs.union(_verify_pairs(pivot_pairs, texts, minhash))
        )

        unresolved = workspace.step(_find_unresolved_texts(members, initial_labels))
        prefix_buckets = _bucket_by_rare_shingles(unresolved, texts, minhash, workspace)
        unverified_pairs = _generate_cross_cluster_pairs(
            prefix_buckets, minhash, workspace
        ).join(pivot_pairs, ["a", "b"], "left_anti")
        edges = _verify_pairs(workspace.step(unverified_pairs), texts, minhash)
        return workspace.result(
            _assign_cluster_ids(_merge_components(initial_labels, edges, workspace))
        )


def _find_shared_buckets(representatives: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the members of buckets with more than one text, with each text's `centrality`.

    Centrality is the total size of a text's shared buckets, with a hash as the tiebreaker. The source
    of a group of near-duplicates has all the sketches that its copies share, so it ranks highest.
    """
    members = representatives.select(
        "doc_id", "size", F.explode("buckets").alias("bucket")
    )
    collision_count = F.sum("count").over(Window.partitionBy("doc_id"))
    centrality = F.shiftleft(collision_count, 20) + F.pmod(
        F.xxhash64("doc_id"), F.lit(1 << 20)
    )
    return workspace.step(
        _drop_singleton_buckets(members, workspace)
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _drop_singleton_buckets(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep rows whose `bucket` has more than one member, and add the bucket size as `count`."""
    bucket_counts = workspace.step(
        members.groupBy("bucket").count().filter("count > 1")
    )
    hot_keys = hot_key_hashes_from_counts(bucket_counts, ["bucket"], "count")
    return salted_join(members, bucket_counts, ["bucket"], "doc_id", hot_keys, "inner")


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add the `other_id` and `other_size` of each bucket's pivot (its most central text)."""
    pivots = members.groupBy("bucket").agg(
        F.max_by("doc_id", "centrality").alias("other_id"),
        F.max_by("size", "centrality").alias("other_size"),
    )
    return skew_aware_join(members, pivots, ["bucket"], "doc_id").drop("centrality")


def _find_unresolved_texts(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id` and `label` for texts in buckets that span multiple clusters, ignoring pivots."""
    non_pivots = members.filter("doc_id != other_id").select("bucket", "doc_id")
    labelled = non_pivots.join(
        labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("label", F.coalesce("label", "doc_id"))
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("label") < F.max("label")).alias("mixed")
    )
    unresolved = skew_aware_join(
        labelled,
        bucket_flags.filter("mixed"),
        ["bucket"],
        "doc_id",
        "left_semi",
        non_pivots,
    )
    return unresolved.select("doc_id", "label").distinct()


def _bucket_by_rare_shingles(
    unresolved: DataFrame, texts: DataFrame, minhash: OrderMinHash, workspace: Workspace
) -> DataFrame:
    """Bucket each text by its `allowed_edits + 1` rarest occurrence-indexed shingles.

    This is the prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006): at most `allowed_edits` of a
    text's shingles are missing from a near-duplicate, so their rarest shared shingle is in both prefixes.
    """
    unresolved_texts = texts.join(unresolved, "doc_id", "left_semi")
    shingle_arrays = map_batches(
        unresolved_texts, minhash.shingle_batch, "doc_id long, shingles array<long>"
    )
    text_key_cols = ["doc_id", "text_hash", "size"]
    shingles = workspace.step(
        shingle_arrays.select(
            "doc_id", F.hash("shingles"), F.size("shingles").cast("long"), "shingles"
        )
        .toDF(*text_key_cols, "shingles")
        .select(*text_key_cols, F.explode("shingles").alias("bucket"))
    )
    # Shingles unique to a text count toward its prefix, but cannot match and so need no row.
    text_window = Window.partitionBy(*text_key_cols)
    ranked = _drop_singleton_buckets(shingles, workspace).withColumn(
        "commoner", F.dense_rank().over(text_window.orderBy(F.desc("count"), "bucket"))
    )
    prefix_shingles = ranked.filter(
        F.col("size") - F.col("commoner") <= minhash.allowed_edits(F.col("size"))
    )
    return workspace.step(
        prefix_shingles.join(unresolved, "doc_id").select(
            "bucket", "doc_id", "size", "label"
        )
    )


def _generate_cross_cluster_pairs(
    members: DataFrame, minhash: OrderMinHash, workspace: Workspace
) -> DataFrame:
    """Pair each member outside a bucket's largest cluster with the bucket's members in other clusters."""
    largest_cluster = F.max_by("label", F.struct("count", "label")).alias("largest")
    cluster_sizes = members.groupBy("bucket", "label").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        largest_cluster, F.count("*").alias("classes")
    )
    mixed_members = workspace.step(
        skew_aware_join(
            members, bucket_stats.filter("classes > 1"), ["bucket"], "doc_id", "inner"
        )
    )
    minority_members = mixed_members.filter("label != largest").select(
        "bucket", "doc_id", "size", "label"
    )
    other_members = minority_members.toDF(
        "bucket", "other_id", "other_size", "other_label"
    )
    pair_counts = mixed_members.groupBy("bucket").agg(
        (F.count("*") * F.count_if(F.col("label") != F.col("largest"))).alias("pairs")
    )
    hot_keys = hot_key_hashes_from_counts(pair_counts, ["bucket"], "pairs")
    candidates = salted_join(
        mixed_members, other_members, ["bucket"], "doc_id", hot_keys, "inner"
    )
    return _filter_candidate_pairs(candidates.filter("label != other_label"), minhash)


def _filter_candidate_pairs(candidates: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return the distinct pairs (`a`, `b`) whose length difference is within the allowed edits."""
    id_cols = ("doc_id", "other_id")
    size_cols = ("size", "other_size")
    length_filter = F.greatest(*size_cols) - F.least(
        *size_cols
    ) <= minhash.allowed_edits(F.greatest(*size_cols))
    pairs = candidates.filter(length_filter).select(
        F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b")
    )
    return pairs.filter("a != b").distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return the candidate pairs that alignment confirms as near-duplicates."""
    with_texts = pairs
    for side, other_side in ("ab", "ba"):
        side_texts = texts.toDF(side, f"text_{side}")
        with_texts = skew_aware_join(
            with_texts, side_texts, [side], other_side, "inner", sample_from=pairs
        )
    return map_batches(with_texts, minhash.align_batch, "a long, b long")


def _merge_components(
    labels: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Update component labels with new edges, traversing only the graph of existing labels."""
    for side in "ab":
        labelled_edges = edges.join(labels.toDF(side, "label"), side, "left")
        edges = labelled_edges.withColumn(side, F.coalesce("label", side)).drop("label")
    merged_labels = connected_components(edges)
    joined = skew_aware_join(
        labels, merged_labels.toDF("label", "merged"), ["label"], "node"
    )
    updated_labels = joined.select("node", F.coalesce("merged", "label").alias("label"))
    return workspace.step(updated_labels.union(merged_labels).distinct())


def _assign_cluster_ids(labels: DataFrame) -> DataFrame:
    cluster_ids = labels.groupBy("label").agg(F.min("node").alias("class_id"))
    duplicates = skew_aware_join(labels, cluster_ids, ["label"], "node").filter(
        "node != class_id"
    )
    return duplicates.select(F.col("node").alias("doc_id"), "class_id")
