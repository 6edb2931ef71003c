"""Tests for benchmark decontamination, checked against a brute-force comparison at every offset."""

import random
from itertools import combinations

import pytest

from feedflow.llm import queries
from feedflow.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    run_corpus_sql,
    documents,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support import frame, collect_sorted_rows


def benchmark(spark, items):
    return frame(spark, "item_id bigint, text string", items)


def overlaps(text, item):
    min_matches = min(len(item), 11)
    for shift in range(-len(item), len(text)):
        matches = [
            0 <= n + shift < len(text) and text[n + shift] == w
            for n, w in enumerate(item)
        ]
        if any(
            sum(matches[start : start + 13]) >= min_matches
            for start in range(len(item))
        ):
            return len(item) >= 7
    return False


def test_tolerates_at_most_two_substitutions(spark):
    item = words(1, 13)
    substitutions = [
        positions
        for count in (0, 1, 2, 3)
        for positions in combinations(range(13), count)
    ]
    texts = {
        doc_id: " ".join(
            "other" if n in positions else word for n, word in enumerate(item)
        )
        for doc_id, positions in enumerate(substitutions)
    }
    flagged = flag_contaminated(
        documents(spark, texts), benchmark(spark, [(1, " ".join(item))])
    )
    expected = [
        (doc_id, len(positions) <= 2) for doc_id, positions in enumerate(substitutions)
    ]
    assert collect_sorted_rows(flagged, "doc_id", "contaminated") == expected


def test_matches_brute_force_on_small_vocabulary(spark):
    rng = random.Random(1)
    items = [rng.choices("abc", k=length) for length in [*range(4, 16), 25, 30]]
    texts = [rng.choices("abc", k=rng.randrange(60)) for _ in range(150)]
    for text in texts[:100]:
        passage = [word if rng.random() < 0.9 else "c" for word in rng.choice(items)]
        pos = rng.choice([0, len(text) // 2, len(text)])
        text[pos:pos] = passage[rng.randrange(3) :]
    result = find_benchmark_overlaps(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    pairs = [(d, i) for d in range(len(texts)) for i in range(len(items))]
    expected = {(d, i) for d, i in pairs if overlaps(texts[d], items[i])}
    assert (
        len(expected) > 20
        and set(collect_sorted_rows(result, "doc_id", "item_id")) == expected
    )


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = words(1, 30)
    text = f"{make_text(2, 10)} “{', '.join(item[5:]).upper()}”. {make_text(3, 10)}"
    result = find_benchmark_overlaps(
        documents(spark, {1: text}), benchmark(spark, [(9, " ".join(item))])
    )
    assert collect_sorted_rows(
        result, "doc_id", "item_id", "first_word", "last_word"
    ) == [(1, 9, 10, 34)]


def test_salts_join_keys_skewed_by_shared_text(
    spark, dense_sampling, setting, written_plans
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    preamble = make_text(1, 15)
    items = benchmark(
        spark, [(n, f"{preamble} {make_text(100 + n, 10)}") for n in range(20)]
    )
    texts = {
        n: f"{make_text(200 + n, 20)} {'' if n % 3 else preamble}" for n in range(90)
    }
    docs = documents(spark, texts)
    actual = collect_sorted_rows(
        flag_contaminated(docs, items), "doc_id", "n_items", "longest_overlap"
    )
    assert actual == [(n, 0, 0) if n % 3 else (n, 20, 15) for n in texts]
    assert collect_sorted_rows(drop_contaminated(docs, items), "doc_id") == [
        (n,) for n in texts if n % 3
    ]
    assert sum("_salt" in plan for plan in written_plans) == 2


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        SpacedSeeds(masks=("11111111",))


def test_handles_edge_case_rows(spark):
    item = make_text(1, 20)
    long_text = make_text(2, 200_000)
    items = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "clean")]
    )
    clean_rows = [
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, "clean"),
        (3, "clean"),
        (4, long_text),
    ]
    contaminated_rows = [
        (None, item),
        (3, item),
        (5, f"{long_text} {item}"),
        (6, item),
        (6, item),
    ]
    docs = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))

    filtered = drop_contaminated(docs, with_conflicting_columns(items))
    assert collect_sorted_rows(filtered, "doc_id", "text") == clean_rows
    assert_conflicting_columns_preserved(filtered)
    flagged = flag_contaminated(docs, items).filter("contaminated")
    expected = [(doc_id, 2, 20) for doc_id, _ in contaminated_rows]
    assert (
        collect_sorted_rows(flagged, "doc_id", "n_items", "longest_overlap") == expected
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(
        clean_rows + contaminated_rows
    )
    assert flag_contaminated(documents(spark, []), items).collect() == []


def test_flags_all_exact_matches_in_supplied_corpus(spark, corpus_folder):
    exact_match_sql = r"""
        WITH docs AS (SELECT doc_id, regexp_replace(lower(text), '\PL+', ' ', 'g') AS text
                      FROM documents),
            items AS (SELECT trim(regexp_replace(lower(text), '\PL+', ' ', 'g')) AS text
                      FROM benchmark)
        SELECT DISTINCT doc_id FROM docs JOIN items ON contains(docs.text, items.text)
    """
    exact_matches = set(
        collect_sorted_rows(run_corpus_sql(corpus_folder, exact_match_sql))
    )
    result = queries.benchmark_contamination(spark, corpus_folder)
    flagged = set(collect_sorted_rows(result.filter("contaminated"), "doc_id"))
    assert (
        exact_matches
        and exact_matches <= flagged
        and len(flagged) < 0.05 * result.count()
    )
