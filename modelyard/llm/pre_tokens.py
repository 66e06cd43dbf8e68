"""Pre-tokenization for byte-level BPE, without regular expressions.

Boundaries match the standard split pattern: English contractions; runs of letters, numbers or other
characters, each with an optional leading space; and runs of whitespace. A lookup table maps every
code point to a class, and each class is a transition function of a small finite automaton. Function
composition is associative, so a single parallel prefix scan computes the state before every
character in a batch of texts.
"""

import unicodedata
from collections.abc import Sequence
from enum import IntEnum

import numpy as np

from modelyard.llm.kernels import sizes_to_offsets

# Contraction suffixes, without the leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Code points with the Unicode White_Space property that are not in a separator category.
_CONTROL_WHITESPACE = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x85)

# Letter and number ranges added in Unicode 15.1 and 16.0, which `unicodedata` may not include.
_RECENT_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389
    1138B-1138B 1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0 13460-143FA
    16100-1611D 16D40-16D6C 18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0 2EBF0-2EE5D"""
_RECENT_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"""


class Symbol(IntEnum):
    """Character classes. Members after `BLANK` also depend on lookahead."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    LAST_SPACE = 4
    LAST_BLANK = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7
    END_OF_TEXT = 8


class State(IntEnum):
    CLOSED = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    BLANKS = 4
    LEADING_SPACE = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


# The state entered when each symbol starts a new pre-token.
_START_STATES = {
    Symbol.OTHER: State.OTHERS,
    Symbol.LETTER: State.LETTERS,
    Symbol.NUMBER: State.NUMBERS,
    Symbol.BLANK: State.BLANKS,
    Symbol.LAST_SPACE: State.LEADING_SPACE,
    Symbol.LAST_BLANK: State.CLOSED,
    Symbol.SHORT_CONTRACTION: State.ONE_TO_GO,
    Symbol.LONG_CONTRACTION: State.TWO_TO_GO,
    Symbol.END_OF_TEXT: State.CLOSED,
}

# Transitions that extend the current pre-token, as (states, symbols, next state).
_PUNCTUATION_SYMBOLS = (Symbol.OTHER, Symbol.SHORT_CONTRACTION, Symbol.LONG_CONTRACTION)
_CONTINUATION_TRANSITIONS = (
    ((State.OTHERS, State.LEADING_SPACE), _PUNCTUATION_SYMBOLS, State.OTHERS),
    ((State.LETTERS, State.LEADING_SPACE), (Symbol.LETTER,), State.LETTERS),
    ((State.NUMBERS, State.LEADING_SPACE), (Symbol.NUMBER,), State.NUMBERS),
    ((State.BLANKS,), (Symbol.BLANK,), State.BLANKS),
    ((State.TWO_TO_GO,), (Symbol.LETTER,), State.ONE_TO_GO),
    ((State.ONE_TO_GO,), (Symbol.LETTER,), State.CLOSED),
)


def _code_point_classes() -> np.ndarray:
    by_category = {"L": Symbol.LETTER, "N": Symbol.NUMBER, "Z": Symbol.BLANK}
    categories = (unicodedata.category(chr(code))[0] for code in range(0x110000))
    classes = np.fromiter(
        (by_category.get(c, Symbol.OTHER) for c in categories), np.uint8
    )
    classes[list(_CONTROL_WHITESPACE)] = Symbol.BLANK
    for symbol, spans in (
        (Symbol.LETTER, _RECENT_LETTERS),
        (Symbol.NUMBER, _RECENT_NUMBERS),
    ):
        for first, last in (span.split("-") for span in spans.split()):
            classes[int(first, 16) : int(last, 16) + 1] = symbol
    return classes


def prefix_scan(items: np.ndarray, op_table: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan, given the lookup table of an associative operation."""
    if len(items) < 2:
        return items
    scanned = items.copy()
    scanned[1::2] = prefix_scan(op_table[items[:-1:2], items[1::2]], op_table)
    scanned[2::2] = op_table[scanned[1:-1:2], items[2::2]]
    return scanned


class PreTokenizer:
    """Splits text using precomputed character classes and composed transition functions."""

    def __init__(self):
        self.classes = _code_point_classes()
        transitions = np.array(
            [[_START_STATES[symbol]] * len(State) for symbol in Symbol], np.uint8
        )
        self.cuts = np.ones(transitions.shape, bool)
        for states, symbols, next_state in _CONTINUATION_TRANSITIONS:
            transitions[np.ix_(symbols, states)], self.cuts[np.ix_(symbols, states)] = (
                next_state,
                False,
            )
        self.cuts[Symbol.END_OF_TEXT] = False

        # Enumerate the closure under composition. The per-symbol functions get the first ids.
        functions = list(map(tuple, transitions.tolist()))
        for function in functions:
            compositions = map(tuple, transitions[:, function].tolist())
            functions.extend(
                dict.fromkeys(f for f in compositions if f not in functions)
            )
        function_ids = {f: i for i, f in enumerate(functions)}
        table = np.array(functions)
        self.composed = np.array(
            [
                [function_ids[tuple(f)] for f in table[:, first].tolist()]
                for first in functions
            ],
            np.uint8,
        )
        self.state_after = table[:, State.CLOSED].astype(np.uint8)

    def _symbols(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Classify each code point. `ends` indexes the newline that terminates each text."""
        symbols = self.classes.take(codes)
        is_blank = symbols == Symbol.BLANK
        last_blank = np.flatnonzero(is_blank[:-1] & ~is_blank[1:])
        symbols[last_blank] = np.where(
            codes[last_blank] == ord(" "), Symbol.LAST_SPACE, Symbol.LAST_BLANK
        )
        apostrophes = np.flatnonzero(codes == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[codes[matches + offset] == ord(letter)]
            symbols[matches] = (
                Symbol.LONG_CONTRACTION if suffix[1:] else Symbol.SHORT_CONTRACTION
            )
        symbols[ends] = Symbol.END_OF_TEXT
        return symbols

    def boundaries(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each pre-token's byte offset in the concatenated texts, plus the final end offset.

        Invalid UTF-8 bytes are classified as `Symbol.OTHER`.
        """
        joined = b"\n".join([*texts, b""]).decode(errors="surrogateescape")
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        multibyte = np.flatnonzero(codes >= 0x80)
        multibyte = multibyte[codes[multibyte] >> 11 != 0xD800 >> 11]
        widths = np.ones(len(codes), np.uint8)
        widths[multibyte] = 2 + np.searchsorted(
            [0x800, 0x10000], codes[multibyte], side="right"
        )
        offsets = sizes_to_offsets(widths)
        ends = np.searchsorted(
            offsets, sizes_to_offsets([len(text) + 1 for text in texts])[1:] - 1
        )

        symbols = self._symbols(codes, ends)
        # The final state is always CLOSED, so rolling makes it the first character's initial state.
        prev_states = np.roll(
            self.state_after.take(prefix_scan(symbols, self.composed)), 1
        )
        starts = np.append(np.flatnonzero(self.cuts[symbols, prev_states]), len(codes))
        return offsets[starts] - np.searchsorted(ends, starts)
