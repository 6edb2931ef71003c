"""A byte-level BPE tokenizer that can be broadcast to executors."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedflow.llm.arrays import (
    flatten_to_bytes,
    to_binary_array,
    group_sums,
    sizes_to_offsets,
)
from feedflow.llm.merger import MergeTransducer
from feedflow.llm.splitter import Splitter

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 64


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | None
) -> Broadcast[ByteBpe]:
    """Load and broadcast a `tokenizers` JSON file, by default `DEFAULT_TOKENIZER_FILE` in $TOKENIZER_DIR.

    The broadcast size depends only on the vocabulary, and only the driver needs the file.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(ByteBpe(path.read_text(encoding="utf-8")))


class ByteBpe:
    """Counts tokens in or encodes batches of texts, caching results for recently seen pieces."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._splitter = Splitter.compile(tokenizer_json)
        self._counts: dict[bytes, int] = {}
        self._ids: dict[bytes, bytes] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, using only the two transducers."""
        pieces, text_offsets = self._splitter.split(texts)
        counts = _get_or_compute(self._counts, pieces.dictionary, self._count_pieces)
        return group_sums(
            np.array(counts, np.int64)[pieces.indices.to_numpy()], text_offsets
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts with `tokenizers`, returning a flat token id array and each text's offset."""
        pieces, text_offsets = self._splitter.split(texts)
        token_ids = _get_or_compute(self._ids, pieces.dictionary, self._encode_pieces)
        data, piece_offsets = flatten_to_bytes(
            pa.array(token_ids, pa.large_binary()).take(pieces.indices)
        )
        return data.view("<u4"), piece_offsets[text_offsets] // 4

    def _count_pieces(self, pieces: list[bytes]) -> list[int]:
        special_tokens = self._splitter.specials
        return [
            1 if piece in special_tokens else self._merger.count(piece)
            for piece in pieces
        ]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode all pieces in one call, then split the ids per piece using token byte lengths."""
        [encoding] = self._library.encode_batch_fast(
            [[piece.decode() for piece in pieces]],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        token_ids = np.array(encoding.ids, "<u4")
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[token_ids]),
            sizes_to_offsets([*map(len, pieces)]),
        )
        return _as_list(to_binary_array(token_ids, 4 * offsets))

    @cached_property
    def _merger(self) -> MergeTransducer:
        return MergeTransducer(json.loads(self._definition)["model"]["merges"])

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._library.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._library.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths


def _get_or_compute(
    cache: dict, pieces: pa.Array, compute_fn: Callable[[list[bytes]], list]
) -> list:
    """Look up each piece in a size-bounded cache, computing the values for cache misses."""
    if len(cache) > _MAX_CACHED_PIECES:
        cache.clear()
    keys = _as_list(pieces)
    values = list(map(cache.get, keys))
    if missing_indices := [i for i, value in enumerate(values) if value is None]:
        for i, value in zip(
            missing_indices, compute_fn([keys[i] for i in missing_indices])
        ):
            values[i] = value
            if len(keys[i]) <= _MAX_CACHED_PIECE_BYTES:
                cache[keys[i]] = value
    return values


def _as_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()
