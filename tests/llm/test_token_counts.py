"""Tests for the tokenizer transducers, checked against the library they were compiled from."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedflow.llm import queries
from feedflow.llm.merger import MergeTransducer
from feedflow.llm.splitter import Symbol, find_piece_starts
from feedflow.llm.token_counts import count_tokens
from feedflow.llm.tokenizer import DEFAULT_TOKENIZER_FILE, ByteBpe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    run_corpus_sql,
    documents,
    get_query_plan,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"'srelvS1! \n",
    "é",
    "中",
    "😀",
    "\x1c",
    "\x85",
    "\xa0",
    "the",
    "<|",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_folder):
    return ByteBpe(
        (tokenizer_folder / DEFAULT_TOKENIZER_FILE).read_text(encoding="utf-8")
    )


def assert_matches_reference(tokenizer, encode, texts):
    expected = list(map(encode, texts))
    assert tokenizer.count(pa.array(texts)).tolist() == list(map(len, expected))
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_matches_reference_on_exhaustive_short_strings(tokenizer, encode):
    assert_matches_reference(
        tokenizer, encode, ["".join(chars) for chars in product("'sel \n!1", repeat=5)]
    )


def test_matches_reference_on_random_texts_with_special_tokens(tokenizer, encode):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(20))) for _ in range(5_000)
    ]
    assert_matches_reference(tokenizer, encode, [*texts, "<|endof", "text|>"])


def test_matches_reference_across_unicode_range(tokenizer, encode):
    code_points = [cp for cp in range(1, 0x110000, 53) if not 0xD800 <= cp < 0xE000]
    assert_matches_reference(
        tokenizer, encode, [f"a{chr(cp)}'s  {chr(cp)}1" for cp in code_points]
    )


def test_matches_reference_on_long_runs_without_split_points(tokenizer, encode):
    long_word = make_text(1, 3_000).replace(" ", "")
    assert_matches_reference(
        tokenizer, encode, [long_word, "a" * 9_001, "=" * 4_099, " " * 700, "10" * 999]
    )


def test_piece_starts_are_independent_of_chunk_size():
    symbols = (
        np.random.default_rng(1).integers(len(Symbol), size=3_000).astype(np.uint8)
    )
    single_chunk_starts = find_piece_starts(symbols, chunk_symbols=3_001)
    for chunk_size in (1, 2, 7, 1_000):
        assert (find_piece_starts(symbols, chunk_size) == single_chunk_starts).all()


def test_emits_token_only_when_later_bytes_cannot_change_it():
    merges = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b"), ("a", "bc")]
    expected = {b"": 0, b"ab": 1, b"abc": 1, b"abcd": 2, b"abcde": 2, b"abcdex": 3}
    for max_transitions in (2, 1_000):
        transducer = MergeTransducer(merges, max_transitions)
        assert {piece: transducer.count(piece) for piece in expected} == expected


def test_rejects_non_byte_level_tokenizer(tokenizer_folder):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe((tokenizer_folder / "word_bpe_49k.json").read_text(encoding="utf-8"))


def test_handles_edge_case_rows(spark, encode, capsys):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "é x"),
        (3, "é x"),
        (4, make_text(1, 900) * 400),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_tokens", F.lit("stale")
    )
    result = count_tokens(docs)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert collect_sorted_rows(result, "doc_id", "n_bytes", "n_tokens") == expected
    assert_conflicting_columns_preserved(result)
    assert "Exchange" not in get_query_plan(result, capsys)
    assert count_tokens(documents(spark, [])).collect() == []


def test_counts_invalid_utf8_as_replacement_characters(spark, encode):
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert count_tokens(invalid_utf8_df).select("n_tokens").first()[0] == len(
        encode("a\ufffdb")
    )


def test_matches_reference_on_supplied_corpus(spark, corpus_folder, encode):
    texts = collect_sorted_rows(
        run_corpus_sql(corpus_folder, "SELECT doc_id, text FROM documents")
    )
    counts = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts]
    expected = [(*row, row[2] > 1_024) for row in counts]
    assert collect_sorted_rows(queries.token_counts(spark, corpus_folder)) == expected
