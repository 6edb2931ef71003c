"""NumPy and Arrow helpers for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a well-mixed hash of each ordered pair of unsigned 64-bit values."""
    mixed = left * _GOLDEN_GAMMA
    mixed += right
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sliding_window_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each window of `window_size` values by combining two possibly overlapping halves."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def prefix_scan(
    items: np.ndarray, compose: Callable, max_span: int | None = None
) -> np.ndarray:
    """Compute an inclusive prefix scan along the last axis in O(log n) passes.

    `compose(earlier, later)` must be associative. If each result depends on at most the last
    `max_span` items, including its own, passing `max_span` reduces the number of passes.
    """
    items = items.copy()
    stride = 1
    while stride < (max_span or items.shape[-1]):
        items[..., stride:] = compose(items[..., :-stride], items[..., stride:])
        stride *= 2
    return items


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each group. Empty groups sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each value."""
    counts = np.zeros(len(values), np.uint64)
    sorted_values = np.sort(values)
    is_repeat = sorted_values[1:] == sorted_values[:-1]
    if is_repeat.any():
        positions = np.arange(1, len(values))
        run_starts = np.maximum.accumulate(np.where(is_repeat, 0, positions))
        counts[np.argsort(values, kind="stable")[1:]] = positions - run_starts
    return counts


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    pair_starts = np.flatnonzero(np.diff(values[order]) == 0)
    duplicate_mask = np.zeros(len(values), bool)
    duplicate_mask[order[pair_starts]] = duplicate_mask[order[pair_starts + 1]] = True
    return duplicate_mask


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and each string's offset into them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of `data` between byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
