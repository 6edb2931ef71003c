"""Compile byte-pair encoding (BPE) merge rules into a deterministic transducer that counts tokens.

BPE needs only finite lookahead (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023),
so it is a finite-state function. A state holds the pending bytes whose tokenization could still be
changed by later input. Each transition consumes one byte and emits the number of tokens it finalizes.
"""

from __future__ import annotations

from collections.abc import Sequence

_NO_MERGE_RANK = float("inf")


class MergeTransducer:
    """Counts the BPE tokens in pre-tokenized pieces.

    A vocabulary has far more states than any text visits, so transitions are compiled lazily and
    cached. The cache is cleared when it reaches `max_transitions`, which bounds memory without
    affecting the counts.
    """

    def __init__(
        self, merges: Sequence[str | Sequence[str]], max_transitions: int = 300_000
    ) -> None:
        byte_decoder = _byte_alphabet()
        self._ranks: dict[tuple[bytes, ...], int] = {}
        for rank, merge in enumerate(merges):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[
                tuple(part.translate(byte_decoder).encode("latin-1") for part in parts)
            ] = rank
        tokens = map(b"".join, self._ranks)
        self._unfinished = {
            token[:size] for token in tokens for size in range(1, len(token))
        }
        self._most_transitions = max_transitions
        self._transitions: dict[bytes, tuple[bytes, int]] = {}
        self._token_ends: dict[bytes, int] = {}

    def count(self, piece: bytes) -> int:
        """Return the number of tokens in a piece, including those still pending in the final state."""
        transitions = self._transitions
        state = b""
        total = 0
        for position in range(len(piece)):
            buffer = state + piece[position : position + 1]
            state, emitted = transitions.get(buffer) or self._compile(buffer)
            total += emitted
        return total + self._ends(state).bit_count() - 1

    def _compile(self, buffer: bytes) -> tuple[bytes, int]:
        """Compute and cache the next state and emitted token count for a state plus one input byte.

        For any continuation, a token boundary falls either at the end of the buffer or at the start
        of a suffix that is a proper token prefix, and the bytes before that boundary merge as if
        nothing followed. Boundaries common to all of these cases are final.
        """
        if len(self._transitions) >= self._most_transitions:
            self._transitions.clear()
            self._token_ends.clear()
        final_boundaries = self._ends(buffer)
        for start in range(len(buffer)):
            if buffer[start:] in self._unfinished:
                final_boundaries &= self._ends(buffer[:start])
        self._transitions[buffer] = (
            buffer[final_boundaries.bit_length() - 1 :],
            final_boundaries.bit_count() - 1,
        )
        return self._transitions[buffer]

    def _ends(self, data: bytes) -> int:
        """Return a bitmask of the token boundaries after applying all merges, including offset 0."""
        if data not in self._token_ends:
            boundaries = list(range(len(data) + 1))

            def get_merge_rank(index: int) -> float:
                if not 0 < index < len(boundaries) - 1:
                    return _NO_MERGE_RANK
                start, mid, end = boundaries[index - 1 : index + 2]
                return self._ranks.get((data[start:mid], data[mid:end]), _NO_MERGE_RANK)

            ranks = [get_merge_rank(index) for index in boundaries]
            while (min_rank := min(ranks)) != _NO_MERGE_RANK:
                index = ranks.index(min_rank)
                del boundaries[index]
                ranks[index - 1 : index + 2] = get_merge_rank(
                    index - 1
                ), get_merge_rank(index)
            self._token_ends[data] = sum(1 << offset for offset in boundaries)
        return self._token_ends[data]


def _byte_alphabet() -> dict[int, int]:
    """Map the code points from U+0100 onward in a byte-level vocabulary to the bytes they represent."""
    unprintable = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, start=256))
