"""A compressed full-text index over sequences of words, searched for many patterns at once.

The text's suffixes are sorted by their first words; the word before each
suffix is kept in a wavelet tree of packed bits. A backward search step puts
one more word in front of a pattern and gives the range of suffixes that
start with it.
"""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Index of `parts` (word numbers joined, with their lengths), sorted by the first `length` words of each suffix."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, length: int):
        self.length = length
        self.known, symbols = np.unique(words, return_inverse=True)
        # Parts stand in a row, each closed by the symbol 0.
        part = np.repeat(np.arange(len(lengths)), lengths)
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        text = np.zeros(len(words) + len(lengths), np.int64)
        text[np.arange(len(words)) + part] = symbols + 1
        self.text = text
        ranks = {1: text}
        for width in (1 << i for i in range(length.bit_length() - 1)):
            ranks[2 * width] = self._paired(ranks[width], width)
        rank = self._first_words(ranks, length)
        self.suffixes = np.argsort(rank, kind="stable")
        first, _, size = self._groups(rank)
        self.earliest = np.repeat(np.minimum.reduceat(self.suffixes, first), size)
        # The range of suffixes that share all but the last of these words.
        first, last, size = self._groups(self._first_words(ranks, length - 1))
        self.low, self.high = np.repeat(first, size), np.repeat(last, size)
        self._grow(text[self.suffixes - 1])

    @staticmethod
    def _paired(rank: np.ndarray, shift: int) -> np.ndarray:
        """Ranks of the pairs of a suffix's rank and that of the suffix `shift` later."""
        later = np.zeros_like(rank)
        later[:-shift] = rank[shift:] + 1
        return np.unique(rank * (int(rank.max()) + 2) + later, return_inverse=True)[1]

    def _first_words(self, ranks: dict[int, np.ndarray], n: int) -> np.ndarray:
        """Ranks of the suffixes by their first n words, which two overlapping runs cover."""
        if n == 0:
            return np.zeros(len(self.text), np.int64)
        width = 1 << n.bit_length() - 1
        return ranks[width] if width == n else self._paired(ranks[width], n - width)

    def _groups(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and size of the ranges of sorted suffixes of equal rank."""
        ordered = rank[self.suffixes]
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        size = np.diff(first, append=len(ordered))
        return first, first + size, size

    def _grow(self, before: np.ndarray) -> None:
        """Build the wavelet tree over the words before the sorted suffixes."""
        count = np.bincount(before, minlength=len(self.known) + 1)
        self.levels, start = [], np.zeros(len(count), np.int64)
        symbols = np.arange(len(count))
        for level in range(max(1, (len(count) - 1).bit_length()) - 1, -1, -1):
            bits = before >> level & 1
            padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
            padded[: len(bits)] = bits
            packed = np.packbits(padded, bitorder="little").view("<u8")
            ones = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            zeros = len(bits) - int(ones[-1])
            self.levels.append((level, packed, ones, zeros))
            start = self._down(start, symbols, self.levels[-1])
            before = np.concatenate([before[bits == 0], before[bits == 1]])
        # Where a symbol's suffixes begin, less where its places begin on the lowest level.
        self.offset = np.cumsum(count) - count - start

    @staticmethod
    def _down(at: np.ndarray, symbols: np.ndarray, level: tuple) -> np.ndarray:
        shift, packed, ones, zeros = level
        block, bit = at >> 6, (at & 63).astype(np.uint64)
        rank = ones[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << bit) - np.uint64(1)))
        return np.where(symbols >> shift & 1, zeros + rank, at - rank)

    def step(self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that start with a word followed by what the given ranges start with."""
        at, both = np.concatenate([low, high]), np.concatenate([symbols, symbols])
        for level in self.levels:
            at = self._down(at, both, level)
        at += self.offset[both]
        return at[: len(low)], at[len(low):]

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """The index's numbers of hashed words; 0 for words that it doesn't hold."""
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        return np.where(self.known[at] == words, at + 1, 0)

    def matches(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of streamed word sequences: all places where `length` words occur in the index.

        Gives for each such place its sequence, its first word in it, and the
        earliest place in the index's text that starts with the same words.
        """
        symbols, n = self.symbols(words), len(self.text)
        live = np.flatnonzero(lengths >= self.length)
        begin = (np.cumsum(lengths) - lengths)[live]
        # A pattern is the `matched` words up to before `end`; the range low, high holds its suffixes.
        end, matched = begin + lengths[live], np.zeros(len(live), np.int64)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), n)
        found = []
        while len(live):
            symbol = symbols[end - matched - 1]
            low, high = self.step(low, high, symbol)
            matched += 1
            lost = (high <= low) | (symbol == 0)
            full = ~lost & (matched == self.length)
            if full.any():
                at = low[full]
                found.append((live[full], end[full] - self.length - begin[full], self.earliest[at]))
                # Without its last word the pattern goes on.
                low[full], high[full] = self.low[at], self.high[at]
            matched[full] -= 1
            matched[lost], low[lost], high[lost] = 0, 0, n
            end[full | lost] -= 1
            keep = end - begin >= self.length
            if not keep.all():
                live, begin, end, matched, low, high = (x[keep] for x in (live, begin, end, matched, low, high))
        if not found:
            return (np.empty(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*found))
