"""Texts of an Arrow column as flat byte arrays, cut into words and hashed with numpy.

Words are maximal runs of bytes other than space and the controls 0x09-0x0D. Hashes are
prefix polynomial hashes modulo 2**64: after one pass over a sequence, the hash of any
range of it takes constant time. ``check=True`` hashes with an independent table, so two
equal hashes can be verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GAP_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"
IS_GAP = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(GAP_BYTES, np.uint8))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**64, size=(2, 256), dtype=np.uint64)
_FOLDED = _BYTE_VALUES.copy()
_FOLDED[:, 65:91] = _FOLDED[:, 97:123]
_powers = np.ones((2, 1), dtype=np.uint64)


def powers(length: int) -> np.ndarray:
    """Powers 0..length of the hash base (row 0) and of its inverse (row 1)."""
    global _powers
    if _powers.shape[1] <= length:
        grown = np.empty((2, length + 1 + length // 8), dtype=np.uint64)
        grown[:, 0] = 1
        for row, factor in enumerate((_BASE, _INVERSE)):
            grown[row, 1:] = factor
            np.multiply.accumulate(grown[row], out=grown[row])
        _powers = grown
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_values(data: np.ndarray, fold_case: bool = False, check: bool = False) -> np.ndarray:
    """The value each byte contributes to a hash; with ``fold_case`` A-Z count as a-z."""
    return (_FOLDED if fold_case else _BYTE_VALUES)[int(check)][data]


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hash`` derives the hash of any range."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values))[0, : len(values)], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:stop]``, the same wherever the range lies."""
    return mix((prefix[stop] - prefix[start]) * powers(len(prefix))[1][start])


def sliding_hash(prefix: np.ndarray, length: int) -> np.ndarray:
    """``range_hash`` of every range of ``length`` values."""
    n = len(prefix) - length
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    return mix((prefix[length:] - prefix[:-length]) * powers(len(prefix))[1, :n])


@dataclass
class Texts:
    """Concatenated UTF-8 bytes; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self, lo: int, hi: int) -> Texts:
        o = self.offsets[lo : hi + 1]
        return Texts(self.data[o[0] : o[-1]], o - o[0])

    def pieces(self, max_bytes: int = 1 << 20) -> Iterator[tuple[int, Texts]]:
        """Consecutive rows of about ``max_bytes`` together (one longer text stays whole)."""
        lo = 0
        while lo < len(self):
            hi = int(np.searchsorted(self.offsets, self.offsets[lo] + max_bytes, "right")) - 1
            hi = min(max(hi, lo + 1), len(self))
            yield lo, self.rows(lo, hi)
            lo = hi


def flat_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Lay a string or binary column out flat; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if len(column) == 0:
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


@dataclass
class Words:
    """Byte ranges of the words of some texts, and the text each lies in."""

    start: np.ndarray
    stop: np.ndarray
    text: np.ndarray
    per_text: np.ndarray


def find_words(texts: Texts) -> Words:
    inside = ~IS_GAP[texts.data]
    # A word ends with its text even when the next text goes on without a gap.
    filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[filled] = inside[filled]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = filled[1:] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(begins)
    per_text = np.diff(np.searchsorted(start, texts.offsets))
    return Words(start, np.flatnonzero(ends) + 1, np.repeat(np.arange(len(texts)), per_text), per_text)


def hash_words(texts: Texts, words: Words, fold_case: bool = False, check: bool = False) -> np.ndarray:
    """One 64-bit hash per word."""
    return range_hash(prefix_hash(byte_values(texts.data, fold_case, check)), words.start, words.stop)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values
