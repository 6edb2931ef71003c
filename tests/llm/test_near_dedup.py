"""Tests for near-duplicate clustering, checked against brute-force pairwise edit distance."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedflow.llm import near_dedup, queries
from feedflow.llm.alignment import within_edit_distance
from feedflow.llm.near_dedup import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    run_corpus_sql,
    documents,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def edit_distance(first, second):
    second, columns = np.array(second), np.arange(len(second) + 1)
    row = columns
    for item in first:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (second != item))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return int(row[-1])


def brute_force_clusters(texts):
    tokenized = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: [hash(tuple(tokens[n : n + 5])) for n in range(max(1, len(tokens) - 4))]
        for doc_id, tokens in tokenized.items()
    }
    shingle_sets = {doc_id: set(hashes) for doc_id, hashes in shingles.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_len, max_len = sorted((len(shingles[a]), len(shingles[b])))
        if (
            b in clusters[a]
            or 5 * min_len < 4 * max_len
            or shingle_sets[a].isdisjoint(shingle_sets[b])
        ):
            continue
        if 5 * edit_distance(shingles[a], shingles[b]) <= max_len:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted((doc_id, min(members)) for doc_id, members in clusters.items())


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice(
            [[], ["the"], [edited[pos], str(rng.random())]]
        )
    return edited


sequences = st.lists(st.integers(0, 3), max_size=70)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(sequences, sequences, st.integers(0, 40))
def test_banded_edit_distance_matches_reference(first, second, shift):
    shared = list(range(10, 110))
    for pair in (
        (first, second),
        (first + [7] * shift + shared, shared + [8] * shift + second),
    ):
        distance = edit_distance(*pair)
        assert within_edit_distance(*pair, distance)
        assert not within_edit_distance(*pair, distance - 1)


def test_wide_band_uses_bounded_memory():
    long_sequence = list(range(40_000))
    tracemalloc.start()
    try:
        assert within_edit_distance(long_sequence, long_sequence[8_000:], 8_000)
        assert tracemalloc.get_traced_memory()[1] < 10 << 20
    finally:
        tracemalloc.stop()


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(sketches=400)
    parts = [make_text(n, 200) for n in range(8)]
    texts = [
        " ".join(variant)
        for variant in (parts, [*parts, "end"], parts[::-1], parts * 3)
    ]
    batch = pa.record_batch({"doc_id": range(4), "text": texts})
    original, *others = minhash.sketch_batch(batch)["buckets"].to_pylist()
    extended, reordered, repeated = (
        np.equal(original, other).mean() for other in others
    )
    assert extended > 0.95 and reordered < 0.1 and repeated < 0.1


def test_matches_brute_force_on_variants_chains_and_boilerplate(spark, dense_sampling):
    rng = random.Random(1)
    base = words(1, 120)
    boilerplate = words(2, 70)
    variant = apply_random_edits(rng, base, 7)
    texts = [
        apply_random_edits(rng, source, n % 8)
        for source in (base, variant)
        for n in range(70)
    ]
    texts += [boilerplate + words(100 + n, 25) for n in range(60)]
    texts += [apply_random_edits(rng, text, 3) for text in texts[-8:]]
    texts += [words(3, 100)]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [base[60:] + base[:60], ["spam"] * 100, ["spam"] * 90, ["spam"] * 50]
    texts_by_id = dict(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, texts_by_id))
    ) == brute_force_clusters(texts_by_id)


def test_finds_duplicate_pairs_missed_by_pivots(spark, dense_sampling, monkeypatch):
    rng = random.Random(2)
    passages = [words(n, 30) for n in range(4)]
    permutations = [sum(rng.sample(passages, 4), []) for _ in range(3)]
    texts = {
        n: " ".join(apply_random_edits(rng, permutations[n % 3], 2 + n % 6))
        for n in range(150)
    }
    with_pivots = near_dedup._with_pivots
    dummy_pivot = {"other_id": F.lit(-1), "other_size": F.lit(0)}
    monkeypatch.setattr(
        near_dedup,
        "_with_pivots",
        lambda members: with_pivots(members).withColumns(dummy_pivot),
    )
    expected = brute_force_clusters(texts)
    assert 3 < len({cluster_id for _, cluster_id in expected}) < 140
    assert (
        collect_sorted_rows(cluster_near_duplicates(documents(spark, texts)))
        == expected
    )


def test_handles_edge_case_rows(spark):
    text = make_text(1, 104)
    long_doc_words = words(2, 60_000)
    rows = [
        *[
            (None, text),
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two words"),
            (5, "two\nWORDS"),
        ],
        *[
            (6, "words two"),
            (7, text),
            (7, text),
            (7, "another text under the same id"),
        ],
        (8, f"{text} {make_text(3, 25)}"),
        (9, f"{make_text(4, 26)} {text}"),
        (10, " ".join(long_doc_words)),
        (11, " ".join(apply_random_edits(random.Random(1), long_doc_words, 300))),
    ]
    deduped = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_rows(deduped, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (6,),
        (7,),
        (7,),
        (9,),
        (10,),
    ]
    assert_conflicting_columns_preserved(deduped)


def test_returns_no_clusters_for_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_matches_brute_force_on_supplied_corpus(spark, corpus_folder):
    texts = dict(
        collect_sorted_rows(
            run_corpus_sql(corpus_folder, "SELECT doc_id, text FROM documents")
        )
    )
    expected = [
        (doc_id, cluster_id, doc_id != cluster_id)
        for doc_id, cluster_id in brute_force_clusters(texts)
    ]
    assert (
        collect_sorted_rows(queries.near_duplicates(spark, corpus_folder)) == expected
    )
