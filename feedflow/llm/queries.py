"""Queries that run each operator with its production settings on a directory of corpus tables.

The directory contains `<name>.parquet` for `documents`, `labels`, `benchmark`, `embeddings` and `pages`.
Queries expressible in SQL have a DuckDB reference in `sql/<query>.sql`, which the tests compare against.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.columns import evaluate_once
from feedflow.llm import packing, toxicity
from feedflow.llm.decontamination import flag_contaminated
from feedflow.llm.documents import sanitize_text
from feedflow.llm.html_extraction import MainTextExtractor, labelled_pages
from feedflow.llm.near_dedup import cluster_near_duplicates
from feedflow.llm.quality import QualityModel
from feedflow.llm.substring_dedup import remove_duplicate_passages
from feedflow.llm.token_counts import count_tokens
from feedflow.llm.top_k import quantize, top_k_search

_QUERY_SAMPLE_INTERVAL = 50
_QUALITY_THRESHOLD = 0.7
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set, which is excluded from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, sf_dir, "labels").filter(~held_out())


def equivalent_sql(query_name: str) -> str:
    """Load the independent DuckDB SQL reference implementation of a query."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 other embeddings by quantized inner product for every 50th `vec_id`."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", evaluate_once(quantize(F.col("embedding"))).alias("vector")
    )
    return top_k_search(
        vectors, vectors.filter(F.col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0)
    )


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier 50-word passages, and hash the rest."""

    def extract_words(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)

    deduplicated = remove_duplicate_passages(
        read_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        F.size(extract_words(F.array_join("removed", " ")))
        .cast("long")
        .alias("n_removed"),
        extract_words(sanitize_text()).alias("kept"),
    )
    return deduplicated.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document by its expected fraction of good text."""
    docs = read_table(spark, sf_dir, "documents")
    model = QualityModel.train(docs, read_training_labels(spark, sf_dir))
    return _select_predictions(model.score(docs), "quality", _QUALITY_THRESHOLD)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"))
    over_limit = (F.col("n_tokens") > packing.SEQUENCE_LENGTH).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag all but the smallest id in each cluster."""
    clusters = cluster_near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn(
        "is_duplicate", ~F.col("doc_id").eqNullSafe(F.col("class_id"))
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing benchmark passages, with the matched item count and longest overlap."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "longest_overlap")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, one block per line."""
    extractor = MainTextExtractor.train(labelled_pages(spark))
    extracted = extractor.extract(read_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its most toxic flagged sentence, if any."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.ToxicityModel.train(docs, read_training_labels(spark, sf_dir))
    worst_sentence = F.array_max(F.arrays_zip("offending.score", "offending.sentence"))[
        "sentence"
    ]
    return _select_predictions(
        model.score(docs),
        "toxicity",
        toxicity.THRESHOLD,
        worst_sentence.alias("worst_sentence"),
    )


def _select_predictions(
    scored: DataFrame, score_col: str, threshold: float, *extra_cols: Column
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
        *extra_cols,
    )
