"""Turn raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES FOLDER

TABLES contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Each stage processes
the full output of the previous one. Every stage but the last preserves its input schema, whatever
the column names and types. Empty input yields empty output, and null text is treated as empty.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.decontamination import drop_contaminated
from feedflow.llm.documents import temp_column_name
from feedflow.llm.near_dedup import drop_near_duplicates
from feedflow.llm.packing import pack_documents
from feedflow.llm.queries import read_table, read_training_labels
from feedflow.llm.substring_dedup import remove_duplicate_passages
from feedflow.llm.toxicity import ToxicityModel
from feedflow.session import build_session
from feedflow.storage.filesystem import SUCCESS_MARKER_OPTIONS, list_committed_folders
from feedflow.storage.scratch import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Keep empty texts."""
    training_docs = read_table(spark, sf_dir, "documents")
    return ToxicityModel.train(
        training_docs, read_training_labels(spark, sf_dir)
    ).drop_toxic(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages also found in a lower-id document and update `n_chars`. Keep all rows."""
    removed_col = f"{temp_column_name(docs)}_removed"
    deduped_df = remove_duplicate_passages(docs, removed=removed_col)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(removed_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.drop(removed_col)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item of the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per segment with token ids and checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output to shared storage for the next."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark, "corpus") as workspace:
        for stage in cleaning_stages:
            docs = workspace.step(stage(spark, docs, sf_dir), replacing=docs)
        return workspace.result(final_stage(spark, docs, sf_dir))


def run_resumably(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's output in `folder` and skip completed stages."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        prefix = f"{stage_number}-{name}-"
        if not (output_dirs := list_committed_folders(spark, folder, f"{prefix}*")):
            output_dirs = [f"{prefix}{uuid.uuid4().hex[:8]}"]
            writer = stage(spark, docs, sf_dir).write.options(**SUCCESS_MARKER_OPTIONS)
            writer.parquet(f"{folder}/{output_dirs[0]}")
        docs = spark.read.parquet(f"{folder}/{output_dirs[0]}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument(
        "folder", help="where the stages write; repeat it to resume after a stop"
    )
    args = parser.parse_args()
    run_resumably(build_session("corpus pipeline"), args.tables, args.folder)


if __name__ == "__main__":
    main()
