"""Removing byte strings that an earlier document already holds, by sorting suffixes.

In each bucket of packed strings the suffixes that start a repeated window are put in
order by a mergesort. Two suffixes are compared by the length of their common extension,
found by binary search on prefix polynomial hashes, and then by the next byte, so a
comparison takes logarithmic time whatever the length. Neighbours in the sorted order
whose common extension fills the window are equal; their bytes are compared once more, so
a hash collision can't remove text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from terrasift.llm.repeats import Windows, drop_repeats, repeated, units_of, whole_windows
from terrasift.llm.text_arrays import Texts, byte_values, powers, prefix_hash, sliding_hash
from terrasift.llm.word_repeats import group_minimum

WINDOW_BYTES = 50
#: Shorter grams make longer runs with one minimiser, so less text travels twice.
GRAM_BYTES = 10


class SuffixOrder:
    """Compares suffixes of ``data`` by their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        self.data, self.depth = data, depth
        self.prefix = prefix_hash(byte_values(data))
        self.whole = sliding_hash(self.prefix, depth)
        # The first eight bytes as one number settle most comparisons.
        self.lead = np.zeros(len(data), np.uint64)
        for i in range(min(8, depth)):
            self.lead[: len(data) - i] |= data[i:].astype(np.uint64) << np.uint64(56 - 8 * i)

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each pair of suffixes, at most ``depth``."""
        power = powers(len(self.data))[0]
        base_a, base_b, scale_a, scale_b = self.prefix[a], self.prefix[b], power[a], power[b]
        length = np.zeros(len(a), np.int64)
        step = 1 << (self.depth.bit_length() - 1)
        while step:
            to = length + step
            fits = to <= self.depth
            to = np.where(fits, to, length)
            equal = (self.prefix[a + to] - base_a) * scale_b == (self.prefix[b + to] - base_b) * scale_a
            length = np.where(equal, to, length)
            step >>= 1
        return length

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as suffix ``a`` sorts before, with or after suffix ``b``."""
        x, y = self.lead[a], self.lead[b]
        out = (x > y).astype(np.int8) - (x < y)
        tied = np.flatnonzero(out == 0)
        # Most of these are equal to the full depth, which one comparison of hashes tells.
        tied = tied[self.whole[a[tied]] != self.whole[b[tied]]]
        if len(tied):
            a, b = a[tied], b[tied]
            length = self.common_extension(a, b)
            out[tied] = np.sign(self.data[a + length].astype(np.int16) - self.data[b + length])
        return out

    def mergesort(self, at: np.ndarray) -> np.ndarray:
        """Sort suffix positions. All pairs of runs of one level are merged at once: each
        suffix finds its place in the sibling run by binary search. Starting in the order of
        the first bytes, most runs just follow each other, which the first probe tells."""
        at = at[np.argsort(self.lead[at], kind="stable")]
        n, run = len(at), 1
        place = np.arange(n)
        while run < n:
            own = place // run
            sibling = (own ^ 1) * run
            low, high = np.minimum(sibling, n), np.minimum(sibling + run, n)
            right = (own & 1).astype(bool)
            begin = low.copy()
            active = np.flatnonzero(low < high)
            middle = np.where(right, high - 1, low)[active]
            while len(active):
                order = self.before(at[active], at[middle])
                # Equal suffixes keep their order: those of the left run come first.
                up = (order > 0) | ((order == 0) & right[active])
                low[active[up]] = middle[up] + 1
                high[active[~up]] = middle[~up]
                active = active[low[active] < high[active]]
                middle = (low[active] + high[active]) >> 1
            target = (own & ~1) * run + (place - own * run) + (low - begin)
            merged = np.empty_like(at)
            merged[target] = at
            at, run = merged, run * 2
        return at


def match_suffixes(texts: Texts, low: np.ndarray, w: Windows):
    """Find equal windows among a bucket's packed strings by sorting suffixes.

    Windows whose hash occurs once can't have an equal and are not sorted.
    """
    units = units_of(texts, w.unit)
    at = np.flatnonzero(whole_windows(units, w.size))
    order = SuffixOrder(texts.data, w.size)
    at = order.mergesort(at[repeated(order.whole[at])])
    same = order.common_extension(at[1:], at[:-1]) == w.size
    for i in (*range(0, w.size - 8, 8), max(w.size - 8, 0)):  # verify the bytes themselves, eight at a time
        lead = order.lead[at + i]
        same &= lead[1:] == lead[:-1]
    return group_minimum(at, same, units, low)


def drop_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that also starts in a document
    with a smaller id; see ``drop_repeats`` for the columns and for odd rows."""
    w = Windows("byte", window, min(GRAM_BYTES, window), match_suffixes)
    return drop_repeats(docs, w, id_col, text_col)
