"""End-to-end tests for the corpus pipeline. All texts, including the insults, are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

PASSAGE = make_text("passage", 60)
ITEM = make_text("item", 20)
ORIGINAL = make_text("original", 200)
BASELINE_DOCS = {
    n: make_text(n, 40) + (" Be quiet, grumblewort." if n % 3 == 0 else "")
    for n in range(90)
}
EDGE_CASE_DOCS = {
    100: ORIGINAL,
    101: ORIGINAL,
    102: f"{ORIGINAL} and a little more",
    103: f"{make_text(103, 80)} {PASSAGE}",
    104: f"{make_text(104, 80)} {PASSAGE}",
    105: f"{make_text(105, 80)} {ITEM.title()}.",
    106: None,
    107: "",
    108: make_text(108, 30_000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n % 3 == 0)) for n in BASELINE_DOCS]
    tables = {
        "documents": documents(spark, BASELINE_DOCS | EDGE_CASE_DOCS).withColumns(
            {"lang": F.lit("en"), "n_chars": F.length("text").cast("long")}
        ),
        "labels": frame(spark, "doc_id bigint, toxic int", labels),
        "benchmark": frame(spark, "item_id bigint, text string", [(1, ITEM)]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_expected_rows_and_preserves_edge_cases(spark, folder):
    edge_case_df = documents(spark, [(None, "no id"), (200, "twice"), (200, "twice")])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = with_conflicting_columns(
        docs.unionByName(edge_case_df, allowMissingColumns=True)
    )
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs, folder).checkpoint()
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name] = [
            n
            for (n,) in collect_sorted_rows(
                docs[["doc_id"]].exceptAll(output_df[["doc_id"]])
            )
        ]
        docs = output_df
    assert dropped_ids == {
        "toxicity": list(range(0, 90, 3)),
        "near_dedup": [101, 102, 107, 200],
        "substring_dedup": [],
        "decontamination": [105],
    }
    texts = {
        n: (text, n_chars)
        for n, text, n_chars in collect_sorted_rows(docs, "doc_id", "text", "n_chars")
    }
    deduped_text = EDGE_CASE_DOCS[104].removesuffix(PASSAGE)
    assert texts[103] == (EDGE_CASE_DOCS[103], len(EDGE_CASE_DOCS[103]))
    assert texts[104] == (deduped_text, len(deduped_text)) and texts[106] == (
        None,
        None,
    )
    assert_conflicting_columns_preserved(docs)
    pieces = corpus_pipeline.pack(spark, docs, folder)
    assert {n for (n,) in collect_sorted_rows(pieces, "doc_id")} == set(texts)


def test_run_packs_exactly_the_retained_documents(spark, folder, encode):
    retained = {n: text for n, text in BASELINE_DOCS.items() if n % 3}
    retained |= {n: EDGE_CASE_DOCS[n] for n in (100, 103, 106, 108)}
    retained[104] = EDGE_CASE_DOCS[104].removesuffix(PASSAGE)
    packed = corpus_pipeline.run(spark, folder).groupBy("doc_id").agg(F.sum("length"))
    assert dict(collect_sorted_rows(packed)) == {
        n: len(encode(text)) + 1 for n, text in retained.items()
    }


def test_resume_reruns_only_the_failed_stage(spark, folder, tmp_path, monkeypatch):
    input_counts = []

    def stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        fail_on_second_call = F.assert_true(
            F.lit(len(input_counts) != 2), "made-up stop"
        ).isNull()
        return docs.filter(fail_on_second_call & (F.col("doc_id") >= 100))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stage), ("second", stage)]
    )
    with pytest.raises(Exception, match="made-up stop"):
        corpus_pipeline.run_resumably(spark, folder, str(tmp_path))
    assert corpus_pipeline.run_resumably(spark, folder, str(tmp_path)).count() == 9
    assert input_counts == [99, 9, 9]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).collect() == []
