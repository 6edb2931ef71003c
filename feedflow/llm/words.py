"""Vectorized tokenization and word hashing for text batches, without a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedflow.llm.arrays import (
    flatten_to_bytes,
    combine_hashes,
    offsets_to_group_ids,
    sliding_window_reduce,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Words up to this size are hashed in vectorized 8-byte chunks. Longer words are rare and are
# hashed individually.
_COMMON_WORD_BYTES = 48


def byte_lookup_table(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


_NON_WHITESPACE_BYTES = ~byte_lookup_table(string.whitespace)
_ALPHANUMERIC_BYTES = byte_lookup_table(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenized texts.

    Attributes:
        data: The concatenated bytes of the texts, each terminated by a newline.
        text_offsets: The start offset of each text in `data`, followed by the total length.
        starts: The start offset of each word in `data`.
        ends: The exclusive end offset of each word in `data`.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def as_written(cls, texts: pa.Array) -> WordBatch:
        """Split the texts on ASCII whitespace, without normalization."""
        data, offsets = to_newline_terminated_bytes(texts)
        return cls._from_mask(data, offsets, _NON_WHITESPACE_BYTES.take(data))

    @classmethod
    def normalized(cls, texts: pa.Array) -> WordBatch:
        """Lowercase the texts and split them on whitespace and punctuation."""
        data, offsets = to_newline_terminated_bytes(pc.utf8_lower(texts))
        word_mask = _ALPHANUMERIC_BYTES.take(data)
        # Mask out the UTF-8 sequences for Latin-1 symbols, general punctuation and CJK punctuation.
        for lead_byte, max_second_byte, size in (
            (0xC2, 0xBF, 2),
            (0xE2, 0x81, 3),
            (0xE3, 0x80, 3),
        ):
            symbol_starts = np.flatnonzero(data == lead_byte)
            symbol_starts = symbol_starts[data[symbol_starts + 1] <= max_second_byte]
            word_mask[symbol_starts[:, None] + np.arange(size)] = False
        return cls._from_mask(data, offsets, word_mask)

    @classmethod
    def _from_mask(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> WordBatch:
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        return cls(data, offsets, boundaries[::2].copy(), boundaries[1::2].copy())

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_group_ids(self.offsets)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        hashes = combine_hashes(
            self.sizes.view(np.uint64), self.load(self.starts, self.sizes)
        )
        pending = np.flatnonzero(self.sizes > 8)
        for offset in range(8, _COMMON_WORD_BYTES, 8):
            remaining_bytes = self.sizes[pending] - offset
            chunks = self.load(self.starts[pending] + offset, remaining_bytes)
            hashes[pending] = combine_hashes(hashes[pending], chunks)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each given span of `data` as a uint64."""
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash every n-gram of `length` words, including those that cross a text boundary."""
        return sliding_window_reduce(self.hashes, length, combine_hashes)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start indices of the n-grams of `length` words that lie within one text."""
        end_text_ids = self.texts[length - 1 :]
        return np.flatnonzero(self.texts[: len(end_text_ids)] == end_text_ids)

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))


def to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts, each newline-terminated, and their offsets."""
    empty, newline = (pa.scalar(text, texts.type) for text in ("", "\n"))
    return flatten_to_bytes(pc.binary_join_element_wise(texts, empty, newline))
