r"""Regex-free pre-tokenization: split text into the pieces that byte-level BPE merges within.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character maps to an input symbol based on its class and lookahead. Each symbol defines a
transition function of a small finite automaton. Function composition is associative, so the state
at every position is computed with a vectorized prefix scan instead of a loop over the text.
"""

import numpy as np
import pyarrow as pa

from showlens.llm.characters import CAPITAL, LETTER, NUMBER, OTHER, WHITE, code_points

# Input symbols. The last whitespace character before non-whitespace is split from its run, so it
# has its own symbols, as do apostrophes that start a one- or two-letter contraction.
_LETTER, _NUMBER, _SIGN, _WHITE, _LAST_SPACE, _LAST_WHITE, _QUOTE_1, _QUOTE_2 = range(8)
# States: inside a run of one of the first four symbols, after a space that prefixes the next run,
# after a completed piece, and with one or two letters of a contraction remaining.
_IN_LETTERS, _IN_NUMBERS, _IN_SIGNS, _IN_WHITE, _SPACED, _DONE, _OWED_1, _OWED_2 = (
    range(8)
)
_SYMBOLS = range(_QUOTE_2 + 1)
_STATES = range(_OWED_2 + 1)

_CONTRACTIONS = {_QUOTE_1: ("s", "t", "m", "d"), _QUOTE_2: ("re", "ve", "ll")}
_STATE_AFTER = {
    _LETTER: _IN_LETTERS,
    _NUMBER: _IN_NUMBERS,
    _SIGN: _IN_SIGNS,
    _WHITE: _IN_WHITE,
    _LAST_SPACE: _SPACED,
    _LAST_WHITE: _DONE,
    _QUOTE_1: _OWED_1,
    _QUOTE_2: _OWED_2,
}


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state in (_OWED_1, _OWED_2) and symbol == _LETTER:
        return (_OWED_1 if state == _OWED_2 else _DONE), False
    if state in (_IN_SIGNS, _SPACED) and symbol in _CONTRACTIONS:
        return _IN_SIGNS, False
    next_state = _STATE_AFTER[symbol]
    return next_state, not (symbol <= _WHITE and state in (next_state, _SPACED))


class Pretokenizer:
    """Table-driven automaton. Transition functions are indexed, so composing two is one lookup."""

    def __init__(self, char_classes: np.ndarray):
        class_to_symbol = np.full(OTHER + 1, _SIGN, np.uint8)
        class_to_symbol[[LETTER, CAPITAL, NUMBER, WHITE]] = (
            _LETTER,
            _LETTER,
            _NUMBER,
            _WHITE,
        )
        self._symbol_of = class_to_symbol[char_classes]

        transitions = np.array(
            [[_transition(state, symbol) for state in _STATES] for symbol in _SYMBOLS]
        )
        # One function per symbol, one per symbol at the start of a text, then their compositions.
        functions = [tuple(targets) for targets in transitions[..., 0].tolist()]
        functions += [(targets[_DONE],) * len(_STATES) for targets in functions]
        for first in functions:
            compositions = {
                _compose(first, second) for second in functions[: len(_SYMBOLS)]
            }
            functions.extend(sorted(compositions.difference(functions)))

        self._product = np.zeros((len(functions), 256), np.uint8)
        for i, first in enumerate(functions):
            compositions = [
                functions.index(_compose(first, second)) for second in functions
            ]
            self._product[i, : len(functions)] = compositions
        self._is_constant = np.array([len(set(targets)) == 1 for targets in functions])
        self._begins = np.zeros((len(functions), 256), bool)
        self._begins[:, : len(_SYMBOLS)] = transitions[
            :, [targets[0] for targets in functions], 1
        ].T

    def piece_starts(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask marking the characters that start a piece."""
        codepoints, offsets = code_points(texts)
        is_text_start = np.zeros(len(codepoints) + 1, bool)
        is_text_start[offsets] = True
        symbols = self._symbols(codepoints, is_text_start)

        scanned = symbols + is_text_start[:-1] * np.uint8(len(_SYMBOLS))
        # Each pass doubles the span covered by a position's composed function. Once the function is
        # constant, earlier input cannot affect it. All positions converge within a few passes.
        stride = 1
        while not self._is_constant.take(scanned).all():
            scanned[stride:] = _lookup_pairs(
                self._product, scanned[:-stride], scanned[stride:]
            )
            stride *= 2

        is_piece_start = is_text_start[:-1]
        is_piece_start[1:] |= _lookup_pairs(self._begins, scanned[:-1], symbols[1:])
        return is_piece_start

    def _symbols(self, codepoints: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        symbols = self._symbol_of.take(codepoints)
        is_whitespace = symbols == _WHITE
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        )
        symbols[run_ends] = np.where(
            codepoints[run_ends] == ord(" "), _LAST_SPACE, _LAST_WHITE
        )
        apostrophes = np.flatnonzero(codepoints == ord("'"))
        for symbol, suffixes in _CONTRACTIONS.items():
            for suffix in suffixes:
                matches = apostrophes
                for lookahead, letter in enumerate(suffix, 1):
                    matches = matches[~is_text_start[matches + lookahead]]
                    matches = matches[codepoints[matches + lookahead] == ord(letter)]
                symbols[matches] = symbol
        return symbols


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _lookup_pairs(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return ``table[rows, columns]`` for a 256-column table, using a flat 16-bit index."""
    return table.take(rows.astype(np.uint16) << 8 | columns)
