"""Banded edit distance between two sequences of hashes."""

from __future__ import annotations

from collections.abc import Sequence

_INITIAL_BAND_RADIUS = 12


def within_edit_distance(
    first: Sequence[int], second: Sequence[int], limit: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most `limit`.

    Near-duplicates align close to the diagonal, so the band starts narrow. It is widened until an
    alignment is found or the band covers every alignment that could stay within the limit.
    """
    longer, shorter = sorted((first, second), key=len, reverse=True)
    max_radius = (limit - len(longer) + len(shorter)) // 2
    if max_radius < 0:
        return False
    radius = min(_INITIAL_BAND_RADIUS, max_radius)
    while banded_edit_distance(longer, shorter, radius, limit) > limit:
        if radius == max_radius:
            return False
        radius = min(8 * radius, max_radius)
    return True


def banded_edit_distance(
    longer: Sequence[int], shorter: Sequence[int], radius: int, limit: int
) -> int:
    """Return the edit distance within a band of `radius` extra diagonals on each side.

    Exits early with a value above `limit` once the limit is exceeded. Uses Myers' bit-vector
    algorithm on a diagonal band (Hyyrö, 2003). Each column of the band is encoded as two bit
    vectors marking the positive and negative vertical deltas between adjacent rows.
    """
    distance = len(longer) - len(shorter)
    lookahead = distance + radius
    final_diagonal = 1 << lookahead
    band_mask = (2 << lookahead + radius) - 1
    vert_neg = (1 << radius) - 1
    vert_pos = band_mask ^ vert_neg

    # Maps each item to a base row and a bitmask of the rows containing it, relative to that base.
    match_masks: dict[int, tuple[int, int]] = {}
    for row in range(len(shorter) + lookahead):
        top_row = row - lookahead - radius
        if row < len(longer):
            base_row, row_mask = match_masks.get(longer[row]) or (row, 0)
            if base_row < top_row:
                row_mask >>= top_row - base_row
                base_row = top_row if row_mask else row
            match_masks[longer[row]] = base_row, row_mask | 1 << row - base_row
        if row < lookahead:
            continue
        base_row, row_mask = match_masks.get(shorter[row - lookahead]) or (top_row, 0)
        matches = (
            row_mask << base_row - top_row
            if base_row >= top_row
            else row_mask >> top_row - base_row
        )
        diag_zero = (
            ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal:
            distance += 1
            if distance > limit:
                break
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        vert_neg = diag_zero >> 1 & horiz_pos
        vert_pos = diag_zero & vert_pos | band_mask ^ (diag_zero >> 1 | horiz_pos)
    return distance
