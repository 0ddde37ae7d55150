"""Counts over whole texts that quality rules and quality models share, computed for a batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sportmeter.llm.textbytes import Words, mix, repeated, span_hashes, sums_by, utf8, window_hashes, windows_within

WINDOW = 8


def _members(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


SYMBOLS = _members(b"#*$%&|<>")
UPPER = _members(bytes(range(65, 91)))
LETTER = _members(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
DIGIT = _members(b"0123456789")
SHOUT = _members(b"!?")
COMMA = _members(b",;:")
STOP = _members(b".")


class TextStats:
    """Counts for each text of a batch, as arrays; a null text counts as an empty one."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = utf8(texts)
        self.words = Words(self.data, self.offsets)
        self.hashes = self.words.hashes()
        self.n_words = self.words.counts.astype(np.int64)
        heads = self.data & 0xC0 != 0x80
        self.chars = sums_by(self.offsets, heads)
        inside = np.zeros(len(heads) + 1, np.int64)
        np.cumsum(heads, out=inside[1:])
        self.word_chars = sums_by(self.words.bounds, inside[self.words.ends] - inside[self.words.starts])
        self.n_symbols = self.count(SYMBOLS)
        self._lines()
        self._repeats()

    def count(self, members: np.ndarray) -> np.ndarray:
        """Bytes of a class in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(members[self.data]), self.offsets))

    def _lines(self) -> None:
        """Lines with a word, and those of them equal to an earlier line of their text."""
        begins = np.zeros(len(self.data) + 1, bool)
        begins[self.offsets] = True
        begins[1:] |= self.data == 10
        starts = np.flatnonzero(begins)
        starts, ends = starts[:-1], starts[1:]
        ends = ends - (self.data[ends - 1] == 10)
        filled = np.searchsorted(self.words.starts, ends) > np.searchsorted(self.words.starts, starts)
        starts, ends = starts[filled], ends[filled]
        doc = np.searchsorted(self.offsets, starts, "right") - 1
        _, again = repeated(doc, span_hashes(self.data, starts, ends))
        n = len(self.n_words)
        self.n_lines = np.bincount(doc, minlength=n)
        self.n_dup_lines = np.bincount(doc[again], minlength=n)

    def _repeats(self) -> None:
        """Words within windows that occur twice or more in their text, the first time included."""
        at = windows_within(self.words.bounds, WINDOW)
        doc = np.repeat(np.arange(len(self.n_words)), np.maximum(self.n_words - WINDOW + 1, 0))
        # A window and its text make one key, so a single sort finds the repeats.
        keys = mix(window_hashes(self.hashes, WINDOW)[at] + mix(doc.astype(np.uint64)))
        order = np.argsort(keys)
        same = np.flatnonzero(np.diff(keys[order]) == 0)
        start = at[np.unique(order[np.concatenate([same, same + 1])])]
        edge = np.zeros(len(self.hashes) + 1, np.int64)
        edge[start] += 1
        edge[start + WINDOW] -= 1
        self.n_repeat_words = sums_by(self.words.bounds, np.cumsum(edge)[:-1] > 0)
