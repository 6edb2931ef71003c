"""Tests for top-k vector search, checked against brute-force scoring of every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedflow.llm import queries
from feedflow.llm.top_k import ImpactIndex, quantize, top_k_search
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    ranked = []
    for query_id in query_ids:
        scores = {
            n: sum(map(int.__mul__, vectors[query_id], vectors[n])) for n in vectors
        }
        top_ids = sorted(set(vectors) - {query_id}, key=lambda n: (-scores[n], n))[:k]
        ranked += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    return ranked


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(10_000, 10_000), (90, 25)])
def test_results_are_independent_of_shard_and_block_size(spark, shard_rows, block_rows):
    rng = np.random.default_rng(1)
    scales = rng.choice([1, 40, 40, 40, 10**6], size=(600, 1))
    vectors = dict(
        enumerate((rng.normal(size=(600, 12)) * scales).astype(int).tolist())
    )
    vectors |= {n: vectors[7] for n in range(600, 900)} | {903: [0] * 12}
    df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    result = top_k_search(df, df.filter("vec_id % 7 = 0"), 5, shard_rows, block_rows)
    assert collect_sorted_rows(result) == brute_force_top_k(
        vectors, [n for n in vectors if n % 7 == 0], 5
    )


def test_index_prunes_most_vectors_without_false_negatives():
    vectors = (np.random.default_rng(2).normal(size=(4_000, 64)) * 32).astype(np.int64)
    vectors[-1] *= 10**6
    candidates_by_query = dict(ImpactIndex(vectors).possible_members(vectors[:50], 5))
    assert sorted(candidates_by_query) == list(range(50))
    for query_index, candidates in candidates_by_query.items():
        scores = vectors @ vectors[query_index]
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(candidates)
        assert len(candidates) <= 100


def test_handles_edge_case_rows(spark):
    valid_vectors = {1: [2, -1], 2: [2, -1], 3: [3], 4: [], 5: [0, 0, 9]}
    edge_case_rows = [
        (None, [5, 5]),
        (6, None),
        (7, [1, None]),
        (8, [2**62, 0]),
        (1, [2, -1]),
        (3, [4]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*valid_vectors.items(), *edge_case_rows], VECTORS_SCHEMA)
    )
    assert collect_sorted_rows(top_k_search(df, df, k=9)) == brute_force_top_k(
        valid_vectors, valid_vectors, 9
    )
    assert collect_sorted_rows(top_k_search(df.limit(0), df)) == []
    assert collect_sorted_rows(top_k_search(df, df.limit(0))) == []


def test_quantizes_only_finite_embeddings(spark):
    embeddings = [[0.5, -0.001], [1.0, None], [float("nan")], [float("-inf")], None]
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "n int, embedding array<float>"
    )
    quantized = df.select("n", quantize(F.col("embedding")))
    assert [vector for _, vector in collect_sorted_rows(quantized)] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]


def test_matches_reference_sql_on_supplied_embeddings(spark, corpus_folder):
    expected = run_corpus_sql(corpus_folder, queries.equivalent_sql("nearest_vectors"))
    assert_same_rows(queries.nearest_vectors(spark, corpus_folder), expected)
