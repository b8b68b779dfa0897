"""Regex-free pre-tokenization: split text into pieces whose boundaries no token crosses.

A piece is an English contraction ('s, 't, 're, 've, 'm, 'll, 'd); a run of letters, digits or other
symbols, with an optional leading space; or a run of whitespace, whose last character is split off
if more text follows.

A small finite-state machine over character classes finds the pieces. Each class defines a state
transition function, and function composition is associative, so the state after every character
can be computed with a vectorized prefix scan (Hillis and Steele, "Data Parallel Algorithms", 1986).
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoprelay.llm.batches import to_binary_array, sizes_to_offsets

# Character classes. Those from `_LETTER` onward are letters, subdivided to match contractions.
_CHAR_CLASSES = range(10)
_SIGN, _QUOTE, _DIGIT, _SPACE, _BLANK, _LETTER, _DMST, _RV, _E, _L = _CHAR_CLASSES

_STATES = range(9)
(
    _FRESH,
    _SIGNS,
    _DIGITS,
    _LETTERS,
    _AT_SPACE,
    _AT_BLANK,
    _AT_QUOTE,
    _WANTS_E,
    _WANTS_L,
) = _STATES

# Boundary flags emitted by a transition: a piece starts at the current or the previous character.
_CUT_HERE, _CUT_BEFORE = 1, 2

# The code points with Unicode's White_Space property.
_WHITESPACE_RANGES = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"
# Letters and numbers added in Unicode 16, which `unicodedata` only includes from Python 3.14.
_NEW_LETTER_RANGES = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4
    11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D
    16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"""
_NEW_NUMBER_RANGES = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"


@dataclass(frozen=True)
class Pieces:
    """The pieces of a batch of texts, stored in order as `slices` of a single buffer."""

    slices: pa.BinaryArray
    firsts: (
        np.ndarray
    )  # Index of each text's first piece, followed by the total piece count.


@dataclass(frozen=True)
class Pretokenizer:
    """The state machine's lookup tables. For each state s, function id s always returns s."""

    class_of: np.ndarray  # Character class, indexed by code point.
    function_of: np.ndarray  # Transition function id, indexed by character class.
    composed: (
        np.ndarray
    )  # Composed function id, indexed by (first, second) function id.
    cuts: np.ndarray  # Boundary flags, indexed by (state, character class).

    def split(self, texts: pa.StringArray) -> Pieces:
        """Split texts into pieces. The texts must be non-null, valid UTF-8."""
        text_bytes = b"".join(texts.cast(pa.binary()).to_pylist())
        classes = self.class_of[
            np.frombuffer(text_bytes.decode().encode("utf-32-le"), "<u4")
        ]
        char_offsets = np.unique(sizes_to_offsets(pc.utf8_length(texts).to_numpy()))

        data = np.frombuffer(text_bytes, np.uint8)
        is_start = np.zeros(len(data), bool)
        is_start[data >> 6 != 2] = self._starts_piece(
            classes, char_offsets[:-1], char_offsets[1:] - 1
        )
        piece_starts = np.flatnonzero(is_start)
        first_piece_indices = piece_starts.searchsorted(
            sizes_to_offsets(pc.binary_length(texts).to_numpy())
        )
        return Pieces(to_binary_array(data, piece_starts), first_piece_indices)

    def _starts_piece(
        self, classes: np.ndarray, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> np.ndarray:
        """Return a mask of characters that start a piece, given each text's first and last index."""
        states_after = self._states(classes, first_indices)
        states_before = np.roll(states_after, 1)
        states_before[first_indices] = _FRESH
        boundary_flags = _entries(self.cuts, states_before, classes)
        is_start = boundary_flags & _CUT_HERE > 0
        is_start[:-1] |= boundary_flags[1:] >= _CUT_BEFORE
        is_start[last_indices] |= states_after[last_indices] >= _WANTS_E
        return is_start

    def _states(self, classes: np.ndarray, first_indices: np.ndarray) -> np.ndarray:
        """Return the state after each character. The scan stops once every function is constant."""
        function_ids = self.function_of[classes]
        function_ids[first_indices] = self.composed[_FRESH, function_ids[first_indices]]
        stride = 1
        while function_ids.max(initial=0) >= len(_STATES):
            function_ids[stride:] = _entries(
                self.composed, function_ids[:-stride], function_ids[stride:]
            )
            stride *= 2
        return function_ids


@cache
def pretokenizer() -> Pretokenizer:
    """Build the lookup tables on the driver, so all executors classify characters identically."""
    transitions = np.array(
        [
            [_transition(state, char_class) for char_class in _CHAR_CLASSES]
            for state in _STATES
        ],
        np.uint8,
    )
    class_functions = list(map(tuple, transitions[..., 0].T.tolist()))
    functions = [(state,) * len(_STATES) for state in _STATES] + [tuple(_STATES)]
    for first in functions:
        functions += sorted(
            {_compose_transitions(first, second) for second in class_functions}
            - set(functions)
        )
    function_ids = {function: index for index, function in enumerate(functions)}
    composed = [
        [function_ids[_compose_transitions(first, second)] for second in functions]
        for first in functions
    ]
    function_of = np.array(
        [function_ids[function] for function in class_functions], np.uint8
    )
    return Pretokenizer(
        _build_char_class_table(),
        function_of,
        np.array(composed, np.uint8),
        transitions[..., 1].copy(),
    )


def _transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the next state and the boundary flags after reading a character of `char_class`."""
    run_states = {
        _SIGN: _SIGNS,
        _QUOTE: _SIGNS,
        _DIGIT: _DIGITS,
        _SPACE: _AT_SPACE,
        _BLANK: _AT_BLANK,
    }
    run_state = run_states.get(char_class, _LETTERS)
    new_piece_state = _AT_QUOTE if char_class == _QUOTE else run_state
    if state in (_AT_SPACE, _AT_BLANK):
        if char_class in (_SPACE, _BLANK):
            return run_state, 0
        return (
            (run_state, _CUT_BEFORE)
            if state == _AT_SPACE
            else (new_piece_state, _CUT_BEFORE | _CUT_HERE)
        )
    if state == _AT_QUOTE:
        contractions = {_DMST: _FRESH, _RV: _WANTS_E, _L: _WANTS_L}
        return (
            (contractions[char_class], 0)
            if char_class in contractions
            else _transition(_SIGNS, char_class)
        )
    if (state, char_class) in ((_WANTS_E, _E), (_WANTS_L, _L)):
        return _FRESH, 0
    if state in (_WANTS_E, _WANTS_L):
        next_state, boundary_flags = _transition(_LETTERS, char_class)
        return next_state, boundary_flags | _CUT_BEFORE
    return (state, 0) if run_state == state else (new_piece_state, _CUT_HERE)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _entries(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.ravel()[rows * np.uint16(table.shape[1]) + columns]


def _build_char_class_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    categories = np.frombuffer(
        "".join(map(unicodedata.category, characters)).encode(), "S1"
    )[::2]
    classes = np.select(
        [categories == b"L", categories == b"N"], [_LETTER, _DIGIT], _SIGN
    )
    for char_class, ranges in {
        _BLANK: _WHITESPACE_RANGES,
        _LETTER: _NEW_LETTER_RANGES,
        _DIGIT: _NEW_NUMBER_RANGES,
    }.items():
        for bounds in (hex_range.split("-") for hex_range in ranges.split()):
            classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = char_class
    overrides = {_SPACE: " ", _QUOTE: "'", _DMST: "dmst", _RV: "rv", _E: "e", _L: "l"}
    for char_class, chars in overrides.items():
        classes[list(chars.encode())] = char_class
    return classes.astype(np.uint8)
