"""Removing passages of words that an earlier document already holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from terrasift.llm.repeats import Windows, drop_repeats, unit_hashes, units_of, whole_windows
from terrasift.llm.text_arrays import Texts, prefix_hash, sliding_hash

WINDOW_WORDS = 13
#: Words in a gram. Longer grams make common minimisers rarer but packed strings longer.
GRAM_WORDS = 3


def match_sorted(texts: Texts, low: np.ndarray, w: Windows):
    """Sort the bucket's windows so that equal ones meet; return those found more than once.

    Windows are sorted by a 64-bit hash, and equality is confirmed by an independent second
    hash of the same words, which takes part in the order should two windows ever disagree.
    """
    units = units_of(texts, w.unit)
    at = np.flatnonzero(whole_windows(units, w.size))
    hashes = [sliding_hash(prefix_hash(unit_hashes(texts, units, w.unit, check)), w.size)[at]
              for check in (False, True)]
    order = np.argsort(hashes[0], kind="stable")
    same = hashes[0][order][1:] == hashes[0][order][:-1]
    if (same & (hashes[1][order][1:] != hashes[1][order][:-1])).any():
        order = np.lexsort(hashes)
        same = (hashes[0][order][1:] == hashes[0][order][:-1]) & (hashes[1][order][1:] == hashes[1][order][:-1])
    return group_minimum(at[order], same, units, low)


def group_minimum(at: np.ndarray, same: np.ndarray, units, low: np.ndarray):
    """``at`` lists windows, equal ones side by side (``same`` as the one before). Gives each
    its string, its number there, and the smallest id of its group."""
    if not len(at):
        return (np.zeros(0, np.int64),) * 3
    string = units.text[at]
    starts = np.flatnonzero(np.concatenate(([True], ~same)))
    earliest = np.repeat(np.minimum.reduceat(low[string], starts), np.diff(np.append(starts, len(at))))
    begin = np.cumsum(units.per_text) - units.per_text
    return string, at - begin[string], earliest


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also start in a document
    with a smaller id; see ``drop_repeats`` for the columns and for odd rows."""
    w = Windows("word", window, min(GRAM_WORDS, window), match_sorted)
    return drop_repeats(docs, w, id_col, text_col)
