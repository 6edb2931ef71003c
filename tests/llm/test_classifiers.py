"""Tests for the quality and toxicity models: exact inference, held-out accuracy and edge cases.

All texts, including the spam and insults, are synthetic.
"""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedflow.llm import queries
from feedflow.llm.quality import QualityModel, forward_backward
from feedflow.llm.toxicity import ToxicityModel
from feedflow.llm.training import SampleLimit, draw_stratified_sample
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    get_query_plan,
    with_conflicting_columns,
    words,
)
from tests.support import frame, collect_sorted_rows

VOCABULARY = [*words(0, 300), *["of", "a", "the"] * 40]
TOXIC_TEXT = "Nobody asked you, grumblewort!"
SPAM_TEXT = "BUY$$$ NOW### BUY$$$ NOW### BUY$$$ NOW### BUY$$$ NOW###"


def make_sentences(seed, count):
    rng = random.Random(seed)
    word_lists = (rng.choices(VOCABULARY, k=rng.randint(4, 14)) for _ in range(count))
    return [" ".join(word_list).capitalize() + "." for word_list in word_lists]


def labelled(spark, label_col, texts_and_labels):
    texts, labels = zip(*texts_and_labels)
    labels_df = frame(spark, f"doc_id bigint, {label_col} int", enumerate(labels))
    return documents(spark, enumerate(texts)), labels_df


@pytest.fixture(scope="module")
def toxicity(spark):
    def make_example(seed):
        lines = [
            *make_sentences(seed, 6),
            TOXIC_TEXT if seed % 4 == 0 else "Nobody asked you.",
        ]
        random.Random(seed).shuffle(lines)
        return " ".join(lines), int(seed % 4 == 0)

    return ToxicityModel.train(*labelled(spark, "toxic", map(make_example, range(400))))


@pytest.fixture(scope="module")
def quality(spark):
    def make_example(seed):
        text = "\n".join(make_sentences(seed, 1 + seed % 7))
        return (text, 1) if seed % 3 else (text.upper().replace(" ", "$$$ "), 0)

    return QualityModel.train(
        *labelled(spark, "quality", map(make_example, range(300)))
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 1, 1, 8, 11])
    logits = 3 * rng.normal(size=11)
    transitions = rng.normal(size=(2, 2))
    marginals = np.zeros(11)
    pair_counts = np.zeros((2, 2))
    log_partition = 0
    for start, end in pairwise(offsets):
        weights = {
            labels: math.exp(
                np.dot(labels, logits[start:end])
                + sum(transitions[pair] for pair in pairwise(labels))
            )
            for labels in product((0, 1), repeat=end - start)
        }
        total = sum(weights.values())
        log_partition += math.log(total)
        for labels, weight in weights.items():
            marginals[start:end] += np.array(labels) * weight / total
            for pair in pairwise(labels):
                pair_counts[pair] += weight / total
    actual = forward_backward(logits, transitions, offsets)
    assert all(map(np.allclose, actual, (marginals, pair_counts, log_partition)))


def test_quality_is_length_weighted_mean_of_line_scores(spark, quality):
    lines = [*make_sentences(-1, 5), *[SPAM_TEXT] * 3, *make_sentences(-2, 4)]
    (scored,) = quality.score(documents(spark, {1: "\n\n".join(lines)})).collect()
    assert [score > 0.5 for score in scored.line_quality] == [
        line != SPAM_TEXT for line in lines
    ]
    weighted_mean = np.average(scored.line_quality, weights=list(map(len, lines)))
    assert scored.quality == pytest.approx(weighted_mean)


def test_identifies_toxic_sentence_from_document_level_labels(spark, toxicity):
    # Lowercasing changes the byte length of the first word.
    clean_text = " ".join(["İSTANBUL Ⱥ.", *make_sentences(-1, 3_000)])
    scored = toxicity.score(
        documents(spark, {1: clean_text, 2: f"{clean_text}\n{TOXIC_TEXT} {clean_text}"})
    )
    clean_row, toxic_row = scored.orderBy("doc_id").collect()
    assert clean_row.toxicity < 0.3 and clean_row.offending == []
    assert [entry.sentence for entry in toxic_row.offending] == [TOXIC_TEXT]
    noisy_or = 1 - (1 - clean_row.toxicity) ** 2 * (1 - toxic_row.offending[0].score)
    assert toxic_row.toxicity > 0.9 and toxic_row.toxicity == pytest.approx(noisy_or)


def test_handles_edge_case_rows(spark, quality, toxicity, capsys):
    long_text = "\n".join(make_sentences(-1, 60_000))
    rows = [
        (None, TOXIC_TEXT),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, SPAM_TEXT),
        (4, SPAM_TEXT),
        (5, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "quality", F.lit("stale")
    )
    scored = toxicity.score(quality.score(docs))
    actual = collect_sorted_rows(scored, "doc_id", "quality", "toxicity")
    assert actual[1:4] == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]
    assert actual[4] == actual[5]
    assert actual[4][1] < 0.1 and 0.9 < actual[6][1] <= 1
    assert_conflicting_columns_preserved(scored)
    assert "Exchange" not in get_query_plan(scored, capsys)

    filtered = toxicity.drop_toxic(docs)
    assert (
        filtered.columns == docs.columns
        and collect_sorted_rows(filtered, "doc_id", "text") == rows[1:]
    )
    for rows_without_text in ([], [(1, None)]):
        scored = toxicity.score(quality.score(documents(spark, rows_without_text)))
        assert len(scored.collect()) == len(rows_without_text)


@pytest.mark.parametrize(
    "known", [[], [(1, 0)], [(1, 1)], [(1, None), (None, 1), (2, 1), (9, 0)]]
)
def test_models_trained_on_degenerate_labels_return_valid_scores(spark, known):
    docs = documents(spark, {1: "Some words here.", 2: " "})
    labels = frame(spark, "doc_id bigint, mark int", known)
    scored = QualityModel.train(docs, labels, "mark").score(docs)
    scored = ToxicityModel.train(docs, labels, "mark").score(scored)
    for quality_score, toxicity_score in collect_sorted_rows(
        scored, "quality", "toxicity"
    ):
        assert 0 <= quality_score <= 1 and toxicity_score == 0


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs, labels = labelled(
        spark, "mark", [(f"{n:010}", int(n < 20)) for n in range(200)]
    )
    row_limited = draw_stratified_sample(
        docs.union(docs), labels, "mark", SampleLimit(30, 10_000)
    )
    assert np.bincount(row_limited.labels).tolist() == [30, 20]
    assert np.bincount(row_limited.labels, row_limited.weights) == pytest.approx(
        [180, 20]
    )
    byte_limited = draw_stratified_sample(
        docs.repartition(7), labels, "mark", SampleLimit(1_000, 300)
    )
    assert byte_limited.texts == row_limited.texts


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.88),
    ],
)
def test_held_out_f1_meets_threshold(spark, supplied_tables, query, label, least_f1):
    sf_dir = str(supplied_tables / "sf0.1")
    scored = query(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id"
    )
    outcomes = collect_sorted_rows(scored.filter("held_out"), label, "predicted")
    misclassified = sum(true_label != predicted for true_label, predicted in outcomes)
    for class_label in (0, 1):
        true_positives = outcomes.count((class_label, class_label))
        assert 2 * true_positives / (2 * true_positives + misclassified) >= least_f1


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, supplied_tables, tmp_path, query
):
    sf_dir = str(supplied_tables / "sf0.001")
    flipped_labels = {
        name: F.when(queries.held_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    labels, docs = (
        queries.read_table(spark, sf_dir, name) for name in ("labels", "documents")
    )
    labels.withColumns(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, sf_dir)
    )
