"""Measures of one text, each computed when first asked for."""

from __future__ import annotations

from functools import cached_property
from operator import eq

import numpy as np

SYMBOLS = b"#*$%&|<>"
# Bytes that do not start a word character: white space and UTF-8 continuation bytes.
_NOT_COUNTED = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
WINDOW = 8


class TextMeasures:
    """Measures of a UTF-8 text (null counts as empty).

    Properties cache what they share, so a measure that builds on the words
    costs little once another has split them.
    """

    def __init__(self, data: bytes | None):
        self.data = data or b""

    def _count(self, chars: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, chars))

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.data.translate(None, _NOT_COUNTED))

    @cached_property
    def n_symbols(self) -> int:
        return self._count(SYMBOLS)

    @cached_property
    def n_exclamations(self) -> int:
        return self._count(b"!")

    @cached_property
    def n_upper(self) -> int:
        return self._count(_UPPER)

    @cached_property
    def n_digits(self) -> int:
        return self._count(_DIGITS)

    @cached_property
    def n_lines(self) -> int:
        return self.data.count(b"\n") + 1

    @cached_property
    def n_distinct_words(self) -> int:
        return len(set(self.words))

    @cached_property
    def n_echo_words(self) -> int:
        """Words equal to the word before them."""
        return sum(map(eq, self.words, self.words[1:]))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a run of eight words that the text holds twice or more."""
        n = self.n_words
        if n <= WINDOW:
            return 0
        index: dict[bytes, int] = {}
        ids = np.fromiter((index.setdefault(w, len(index)) for w in self.words), np.int64, n)
        size, span = len(index), 1
        while span < WINDOW:  # join neighbouring runs until they span the window
            if size >= 1 << 31:
                distinct, ids = np.unique(ids, return_inverse=True)
                size = len(distinct)
            ids = ids[:-span] * size + ids[span:]
            size, span = size * size, 2 * span
        _, ids, counts = np.unique(ids, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[ids] > 1)
        if not len(starts):
            return 0
        return int(np.minimum(np.diff(starts, append=starts[-1] + WINDOW), WINDOW).sum())
