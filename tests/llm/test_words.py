"""Test the array kernels against plain Python reference implementations."""

import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedflow.llm.arrays import (
    count_prior_occurrences,
    is_duplicated,
    prefix_scan,
    sliding_window_reduce,
)
from feedflow.llm.tasks import map_batches
from feedflow.llm.words import WordBatch

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\0",
    "abcdefgh",
    "x" * 50,
    " ",
    " ",
    "\n",
    "\x0b",
    "\N{NO-BREAK SPACE}",
]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
)
numbers = st.lists(st.integers(0, 5), max_size=40)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def decode_words(words):
    data = words.data.tobytes()
    return [data[start:end].decode() for start, end in zip(words.starts, words.ends)]


@deterministic_settings
@given(texts, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, window_size):
    tokenized = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    words = WordBatch.as_written(pa.array(["sliced off", *texts])[1:])
    assert decode_words(words) == [word for tokens in tokenized for word in tokens]
    assert np.diff(words.offsets).tolist() == list(map(len, tokenized))

    windows = [
        tuple(tokens[i : i + window_size])
        for tokens in tokenized
        for i in range(len(tokens) - window_size + 1)
    ]
    hashes = words.window_hashes(window_size)[words.window_starts(window_size)].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_normalized_words_ignore_case_and_punctuation():
    words = WordBatch.normalized(
        pa.array(["“Élan,” it's—«OK»\N{NO-BREAK SPACE}42。中文"])
    )
    assert decode_words(words) == ["élan", "it", "s", "ok", "42", "中文"]


@deterministic_settings
@given(numbers, st.integers(1, 9))
def test_prefix_scan_and_sliding_window_reduce(values, window_size):
    array = np.array(values, np.int64)
    assert prefix_scan(array, np.add).tolist() == list(accumulate(values))
    window_minimums = [
        min(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert (
        sliding_window_reduce(array, window_size, np.minimum).tolist()
        == window_minimums
    )


@deterministic_settings
@given(numbers)
def test_counts_prior_occurrences_and_flags_duplicates(values):
    array = np.array(values, np.uint64)
    counts = Counter(values)
    prior_counts = [values[:i].count(value) for i, value in enumerate(values)]
    assert count_prior_occurrences(array).tolist() == prior_counts
    assert is_duplicated(array).tolist() == [counts[value] > 1 for value in values]


def test_map_batches_limits_batch_size_in_bytes(spark):
    df = spark.range(0, 200, 1, 1).selectExpr("repeat(string(id % 10), 100000) AS text")
    sizes_df = map_batches(df, lambda batch: {"bytes": [batch.nbytes]}, "bytes long")
    assert max(size for (size,) in sizes_df.collect()) < 3 << 20
