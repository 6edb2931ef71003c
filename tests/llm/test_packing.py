"""Tests for sequence packing: exact round trips and parity with naive best-fit decreasing."""

import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedflow.llm import queries
from feedflow.llm.packing import assemble_sequences, pack_documents, plan_best_fit
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def best_fit_fills(lengths, window):
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= window]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_sequence_lengths(placements):
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def decode_token_ids(binary):
    return np.frombuffer(binary, "<u4").tolist()


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 23), st.integers(1, 30)),
    st.sampled_from([23, 32, 50]),
)
def test_plan_matches_best_fit_decreasing(histogram, window):
    placements = [
        (
            run.first_sequence + step,
            run.first_offset + slot * run.piece_length,
            run.piece_length,
        )
        for run in plan_best_fit(histogram, window)
        for step, slot in (
            divmod(index, run.per_sequence) for index in range(run.pieces)
        )
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert get_sequence_lengths(placements) == best_fit_fills(
        Counter(histogram).elements(), window
    )


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**11 // length + length for length in range(1, 1_024)}
    assert len(list(plan_best_fit(histogram, 1_024))) < 10_000


def test_edge_case_rows_and_skewed_lengths_round_trip(spark, encode, dense_sampling):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, make_text(4, 30_000)),
    ]
    rows += [(5, "a" + " a" * 62)] + [(n, "the same copy") for n in range(10, 110)]
    rows += [(n, make_text(n, n % 23)) for n in range(200, 400)]
    docs = with_conflicting_columns(documents(spark, rows)).repartition(5)
    pieces = pack_documents(docs, window=64)

    def split_into_pieces(doc_id, ids):
        return [
            (doc_id, n, len(ids), tuple(ids[n : n + 64]))
            for n in range(0, len(ids), 64)
        ]

    actual = collect_sorted_rows(pieces, "doc_id", "start", "doc_tokens", "token_ids")
    expected = [
        piece
        for doc_id, text in rows
        for piece in split_into_pieces(doc_id, [*encode(text), 0])
    ]
    assert Counter(
        (*row[:3], tuple(decode_token_ids(row[3]))) for row in actual
    ) == Counter(expected)
    placements = collect_sorted_rows(pieces, "sequence_id", "offset", "length")
    assert get_sequence_lengths(placements) == best_fit_fills(
        [len(piece[3]) for piece in expected], 64
    )


def test_pads_sequences_unless_length_is_power_of_two(spark, encode):
    texts = {1: "a b c d e f g", 2: "a b c d e"}
    pieces = pack_documents(documents(spark, texts), window=10, end_id=9)
    sequences = collect_sorted_rows(
        assemble_sequences(pieces, window=10, pad_id=7), "offsets", "token_ids"
    )
    expected = [[*encode(texts[2]), 9, 7, 7, 7, 7], [*encode(texts[1]), 9]]
    assert sorted(decode_token_ids(ids) for _, ids in sequences) == expected
    assert [offsets for offsets, _ in sequences] == [[0], [0]]


def test_returns_no_pieces_for_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_packs_supplied_corpus_with_little_padding(spark, corpus_folder, encode):
    texts = collect_sorted_rows(
        run_corpus_sql(corpus_folder, "SELECT doc_id, text FROM documents")
    )
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, corpus_folder).toArrow()
    assert collect_sorted_rows(
        pieces, "doc_id", "start", "ids_crc32", "doc_tokens"
    ) == [
        (doc_id, start, zlib.crc32(token_ids[start : start + 1_024]), len(token_ids))
        for doc_id, token_ids in tokens_by_doc.items()
        for start in range(0, len(token_ids), 1_024)
    ]
    lengths = get_sequence_lengths(
        collect_sorted_rows(pieces, "sequence_id", "offset", "length")
    )
    assert lengths[-1] == 1_024 and sum(lengths) > 0.98 * 1_024 * len(lengths)
