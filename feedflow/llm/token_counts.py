"""Exact token counts from a tokenizer compiled into two deterministic transducers.

The first (`splitter`) pre-tokenizes texts into pieces. It reads fixed-size chunks in parallel and
composes their state maps with a prefix scan. The second (`merger`) reads a piece byte by byte, and
each transition records the number of tokens it emits. It resets to its start state at every piece
boundary, so a piece's state map reduces to its token count and the scan to a cumulative sum.

No token ids are materialized, and no shuffle is required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.columns import zero_if_null
from feedflow.llm.documents import sanitize_text, with_struct_fields
from feedflow.llm.tasks import compute_per_text
from feedflow.llm.tokenizer import broadcast_tokenizer


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, matching `tokenizers` with `add_special_tokens=False`.

    A special token inside a text counts as one token. A null or empty text has zero bytes and tokens.
    Rows are counted independently, so duplicates are preserved and `doc_id` may have any value.

    Args:
        tokenizer_file: Path to a byte-level BPE tokenizer; see `broadcast_tokenizer` for the default.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    token_counts = compute_per_text(
        spark,
        sanitize_text(),
        lambda texts: {"n_tokens": tokenizer.value.count(texts)},
        "n_tokens long",
    )
    with_byte_counts = docs.withColumn(
        "n_bytes", zero_if_null(F.octet_length("text")).cast("long")
    )
    return with_struct_fields(with_byte_counts, token_counts)
