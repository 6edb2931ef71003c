"""Tests for substring deduplication, checked against a brute-force index of all word windows."""

import random

import pytest

from feedflow.llm import queries
from feedflow.llm.substring_dedup import (
    find_longest_repeats,
    remove_duplicate_passages,
    iter_repeat_levels,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    run_corpus_sql,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_dedup(texts, window):
    first_seen, deduped = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, removed = text.split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed.update(range(start, start + window))
        deduped[doc_id] = [word for pos, word in enumerate(words) if pos not in removed]
    return deduped


@pytest.mark.parametrize("window", [3, 17, 50])
def test_matches_brute_force_on_shared_passages(spark, dense_sampling, window):
    rng = random.Random(window)
    sources = [
        make_text(1, 200).split(),
        rng.choices("ab", k=200),
        ["x"] * 200,
        [*"pqr"] * 70,
    ]

    def sample_passage():
        start = rng.randrange(100)
        return rng.choice(sources)[start : start + rng.randrange(2 * window)]

    word_lists = (
        [word for _ in range(4) for word in sample_passage()] for _ in range(120)
    )
    texts = {
        doc_id: "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        for doc_id, words in zip(rng.sample(range(-500, 500), 120), word_lists)
    }
    actual = collect_sorted_rows(
        remove_duplicate_passages(documents(spark, texts).repartition(3), window),
        "doc_id",
        "text",
    )
    assert {doc_id: text.split() for doc_id, text in actual} == brute_force_dedup(
        texts, window
    )


def test_handles_edge_case_rows(spark):
    passage = make_text(1, 50)
    short_passage = make_text(2, 49)
    long_text = make_text(3, 150_000)
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, f"{passage} {passage} z {short_passage}"),
        (3, passage),
        (4, f"é\n{passage}\n\n{short_passage}?"),
        (4, f"é\n{passage}\n\n{short_passage}?"),
        (4, "another text under the same id"),
        (5, f"x {short_passage} y"),
        (6, long_text),
        (7, f"{long_text} end"),
    ]
    deduped = remove_duplicate_passages(
        with_conflicting_columns(documents(spark, rows))
    )
    changed = {
        rows[5]: (f"é\n\n\n{short_passage}?", [passage]),
        rows[10]: (" end", [long_text]),
    }
    expected = [(row[0], *changed.get(row, (row[1], []))) for row in rows]
    assert sorted(
        collect_sorted_rows(deduped, "doc_id", "text", "removed"), key=str
    ) == sorted(expected, key=str)
    assert_conflicting_columns_preserved(deduped)
    assert remove_duplicate_passages(documents(spark, [])).collect() == []


def test_window_doubles_until_no_candidates_remain(spark):
    short_text = make_text(1, 12)
    long_text = make_text(2, 45)
    docs = documents(
        spark,
        {
            1: short_text,
            2: f"a {short_text}",
            3: long_text,
            4: f"{long_text} b",
            5: make_text(3, 99),
        },
    )
    assert collect_sorted_rows(find_longest_repeats(docs, window=10)) == [
        (1, 10),
        (2, 10),
        (3, 40),
        (4, 40),
    ]
    assert list(iter_repeat_levels(docs.filter("doc_id % 2 = 1"), window=10)) == []


def test_matches_reference_sql_on_supplied_corpus(spark, corpus_folder):
    expected = run_corpus_sql(corpus_folder, queries.equivalent_sql("repeated_words"))
    assert_same_rows(queries.repeated_words(spark, corpus_folder), expected)
