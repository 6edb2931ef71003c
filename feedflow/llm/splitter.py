"""Byte-level BPE pre-tokenizer, compiled into a deterministic finite-state transducer.

Pre-tokenization splits a text into pieces that no token can cross: English contractions; runs of
letters, digits or other characters with an optional leading space; runs of whitespace; and special
tokens. The transducer reads one symbol per character and emits the piece boundaries.

Execution is data-parallel (Mytkowicz, Musuvathi and Schulte, ASPLOS 2014). The symbols are split
into fixed-size chunks, ignoring word and text boundaries, and each chunk is reduced to a state map
from every start state to the resulting end state. A prefix scan composes the maps to find each
chunk's actual start state, and all chunks then emit their output in parallel.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from feedflow.llm.arrays import flatten_to_bytes, to_binary_array, prefix_scan

# Letters are distinguished only as needed to match the contractions 's 't 'm 'd 're 've 'll.
Symbol = IntEnum(
    "Symbol",
    "END SPECIAL SPACE BLANK DIGIT SIGN APOSTROPHE LETTER STMD RV E L",
    start=0,
)
State = IntEnum(
    "State",
    "START SPECIAL SPACE BLANK DIGITS SIGNS LETTERS APOSTROPHE WANTS_E WANTS_L",
    start=0,
)
_NAMED_CHARACTERS = {
    Symbol.SPACE: " ",
    Symbol.APOSTROPHE: "'",
    Symbol.STMD: "stmd",
    Symbol.RV: "rv",
    Symbol.E: "e",
    Symbol.L: "l",
}
_RUN_STATE_BY_SYMBOL = {
    Symbol.END: State.START,
    Symbol.SPECIAL: State.SPECIAL,
    Symbol.SPACE: State.SPACE,
    Symbol.BLANK: State.BLANK,
    Symbol.DIGIT: State.DIGITS,
    Symbol.SIGN: State.SIGNS,
    Symbol.APOSTROPHE: State.SIGNS,
}
_STATE_AFTER_APOSTROPHE = {
    Symbol.STMD: State.START,
    Symbol.RV: State.WANTS_E,
    Symbol.L: State.WANTS_L,
}
_EXPECTED_SYMBOL_BY_STATE = {State.WANTS_E: Symbol.E, State.WANTS_L: Symbol.L}

# Transition output flags: a boundary before the current symbol, before the previous one, or both.
_CUT_HERE, _CUT_BEHIND = 1, 2

_CHUNK_SYMBOLS = 48

# Letters, digits and whitespace occur only in the first four Unicode planes.
_FIRST_PLANES, _ALL_PLANES = 0x40000, 0x110000
_SURROGATES = range(0xD800, 0xE000)


def _transition(state: State, symbol: Symbol) -> tuple[State, int]:
    """Return the next state and the emitted boundary flags."""
    run_state = _RUN_STATE_BY_SYMBOL.get(symbol, State.LETTERS)
    new_piece_state = State.APOSTROPHE if symbol == Symbol.APOSTROPHE else run_state
    if state in _EXPECTED_SYMBOL_BY_STATE:
        if symbol == _EXPECTED_SYMBOL_BY_STATE[state]:
            return State.START, 0
        next_state, cut_flags = _transition(State.LETTERS, symbol)
        return next_state, cut_flags | _CUT_BEHIND
    if symbol == Symbol.END:
        return State.START, 0
    if state == State.APOSTROPHE:
        if symbol in _STATE_AFTER_APOSTROPHE:
            return _STATE_AFTER_APOSTROPHE[symbol], 0
        return _transition(State.SIGNS, symbol)
    if state in (State.SPACE, State.BLANK):
        if run_state in (State.SPACE, State.BLANK):
            return run_state, 0
        # Split off the last character of a whitespace run. If it is a space, it joins the next piece.
        return (
            (run_state, _CUT_BEHIND)
            if state == State.SPACE
            else (new_piece_state, _CUT_BEHIND | _CUT_HERE)
        )
    return (run_state, 0) if run_state == state else (new_piece_state, _CUT_HERE)


def _compile_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the lookup tables for state map composition and for boundary flags by map and symbol.

    Only a few dozen state maps are reachable, so each is identified by its index. Single-symbol
    maps come first, so a symbol's value is also the index of its map.
    """
    state_maps = [
        tuple(_transition(state, symbol)[0] for state in State) for symbol in Symbol
    ]
    composition_table, output_table = np.zeros((2, 256, 256), np.uint8)
    for left_map in state_maps:
        for symbol in Symbol:
            if (
                extended_map := tuple(state_maps[symbol][state] for state in left_map)
            ) not in state_maps:
                state_maps.append(extended_map)
    for left_idx, left_map in enumerate(state_maps):
        for right_idx, right_map in enumerate(state_maps):
            composition_table[left_idx, right_idx] = state_maps.index(
                tuple(right_map[state] for state in left_map)
            )
        for symbol in Symbol:
            output_table[left_idx, symbol] = _transition(left_map[State.START], symbol)[
                1
            ]
    return composition_table, output_table


_COMPOSED, _EMITTED = _compile_tables()


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.uint16) << 8 | columns)


def find_piece_starts(
    symbols: np.ndarray, chunk_symbols: int = _CHUNK_SYMBOLS
) -> np.ndarray:
    """Return a boolean mask of the symbols that start a piece."""
    padding = chunk_symbols - len(symbols) % chunk_symbols
    padded = np.pad(symbols, (0, padding), constant_values=Symbol.END)
    symbols_by_step = np.ascontiguousarray(padded.reshape(-1, chunk_symbols).T)
    compose = partial(_look_up, _COMPOSED)

    # The padding resets to the start state, so rolling gives the first chunk the correct map.
    prefix_maps = np.roll(prefix_scan(reduce(compose, symbols_by_step), compose), 1)
    cut_flags = np.empty(symbols_by_step.shape[::-1], np.uint8)
    for step, step_symbols in enumerate(symbols_by_step):
        cut_flags[:, step] = _look_up(_EMITTED, prefix_maps, step_symbols)
        prefix_maps = compose(prefix_maps, step_symbols)

    cut_flags = cut_flags.ravel()
    return (cut_flags[:-1] & _CUT_HERE | cut_flags[1:] & _CUT_BEHIND)[
        : len(symbols)
    ] != 0


@dataclass(frozen=True)
class Splitter:
    """Splits texts into pieces according to a tokenizer's pre-tokenization rules.

    Attributes:
        symbols: Lookup table from code point to `Symbol`.
        specials: Special tokens, longest first. Each is a single token wherever it occurs.
    """

    symbols: np.ndarray
    specials: tuple[bytes, ...]

    @classmethod
    def compile(cls, tokenizer_json: str) -> Splitter:
        """Build a splitter from `tokenizers` JSON. Raises ValueError unless it is plain byte-level BPE."""
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        special_tokens = sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        )
        return cls(_classify_code_points(), tuple(special_tokens))

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pieces of all texts as one flat array, and each text's offset into it."""
        data, text_offsets = flatten_to_bytes(texts)
        content = data.tobytes()
        is_lead_byte = data & 0xC0 != 0x80
        continuation_offsets = np.flatnonzero(~is_lead_byte)
        symbols = self.symbols.take(
            np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
        )

        special_spans = self._special_spans(content, text_offsets)
        for begin, end in special_spans - np.searchsorted(
            continuation_offsets, special_spans
        ):
            symbols[begin:end] = Symbol.SPECIAL
        boundaries = np.union1d(text_offsets, special_spans)
        boundaries -= np.searchsorted(continuation_offsets, boundaries)
        start_mask = find_piece_starts(np.insert(symbols, boundaries, Symbol.END))

        is_start_byte = np.zeros(len(data), bool)
        is_start_byte[is_lead_byte] = np.delete(
            start_mask, boundaries + np.arange(len(boundaries))
        )
        piece_offsets = np.append(np.flatnonzero(is_start_byte), len(data))
        return to_binary_array(
            data, piece_offsets
        ).dictionary_encode(), np.searchsorted(piece_offsets, text_offsets)

    def _special_spans(self, content: bytes, text_offsets: np.ndarray) -> np.ndarray:
        spans = []
        if any(token in content for token in self.specials):
            pattern = re.compile(b"|".join(map(re.escape, self.specials)))
            for begin, end in zip(text_offsets, text_offsets[1:]):
                spans += [
                    match.span() for match in pattern.finditer(content, begin, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)


@lru_cache(maxsize=1)
def _classify_code_points() -> np.ndarray:
    """Map each code point to a `Symbol` using `tokenizers`, whose Unicode version differs from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probe_symbols = {"a": Symbol.LETTER, "1": Symbol.DIGIT, "\t": Symbol.BLANK}
    symbols = np.full(_ALL_PLANES, Symbol.SIGN, np.uint8)
    code_points = np.setdiff1d(
        np.arange(_FIRST_PLANES), [*_SURROGATES, ord(" "), ord("'")]
    )
    for block in np.array_split(code_points, 64):
        characters = "".join(map(chr, block.tolist()))
        for _, (begin, end) in pre_tokenize(characters):
            for probe_char, symbol in probe_symbols.items():
                if len(pre_tokenize(probe_char + characters[begin])) == 1:
                    symbols[block[begin:end]] = symbol
    for symbol, characters in _NAMED_CHARACTERS.items():
        symbols[list(map(ord, characters))] = symbol
    return symbols
