"""Grouping spelling variants: words that one inserted, deleted or replaced letter tells apart.

One edit changes a word's letter counts by a squared distance of two at most. Matrix products of
the letter counts of two blocks of words give all their distances at once, and only pairs within
two are compared letter by letter.

Blocks hold words of one length and of the next. An edit leaves the letters before and after it
alone, so words also share a beginning or an end: a block is cut into those that share their first
half and those that share their second. Blocks that are still large are cut again, each time by
half of the letters that may differ, until the alphabet bounds them. Every pair of variants stays
together in exactly one block, however common its beginning is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = re.compile("[A-Za-zÀ-ÿ]+")
OTHER = re.compile("[^A-Za-zÀ-ÿ]")
#: Characters read at a time, and distinct words that a task counts before it passes them on.
SLICE, COUNTED = 1 << 20, 200_000
#: Words of a block beyond which it is cut again, and rows of a task.
BLOCK, TASK_ROWS = 1000, 40_000
#: Letters are told apart by this remainder of their code; a clash can only add candidates.
LETTERS = 128


def _runs(text: str) -> Iterator[list[str]]:
    """Words of a text, a slice at a time; slices end between words."""
    at = 0
    while at < len(text):
        gap = OTHER.search(text, at + SLICE)
        stop = gap.start() if gap else len(text)
        yield RUN.findall(text[at:stop] if at or gap else text)
        at = stop


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """Words of all texts (``word``, ``n``): runs of Latin letters, with A-Z in lower case.

    Words with fewer than ``min_letters`` letters or ``min_count`` occurrences are left out. Null
    and empty texts have no words; repeated rows count each time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            long = {w: n for w, n in counts.items() if len(w) >= min_letters}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                lowered = (text.as_buffer().to_pybytes().lower().decode() if text.is_valid else "")
                for words in _runs(lowered):
                    counts.update(words)
                    if len(counts) > COUNTED:
                        yield passed_on()
        yield passed_on()

    partial = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _halved(blocks: DataFrame) -> DataFrame:
    """Cut blocks in two. ``lo`` letters are shared before an edit and ``hi`` after it, of the
    ``m`` letters of the shorter word."""
    cut = "int(lo + (m - lo - hi) div 2)"
    halves = F.expr(f"inline(array(struct({cut} as lo, hi), struct(lo, m - {cut} as hi)))")
    return blocks.select("word", "n", "m", halves).withColumn(
        "block", F.xxhash64("m", "lo", "hi", F.expr("left(word, lo)"), F.expr("right(word, hi)")))


def _blocks(words: DataFrame, shortest: int) -> DataFrame:
    """Words with the blocks they belong to; each block is small enough to compare whole."""
    size = F.length("word")
    both = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("m")).where(F.col("m") >= shortest)
    blocks = _halved(both.withColumn("lo", F.lit(0)).withColumn("hi", F.lit(0)))
    done = None
    while True:
        blocks = blocks.checkpoint()
        large = (blocks.where("m - lo - hi > 1").groupBy("block").count()
                 .where(F.col("count") > BLOCK).select("block").checkpoint())
        if large.isEmpty():
            return blocks if done is None else done.unionByName(blocks)
        small = blocks.join(large, "block", "left_anti")
        done = small if done is None else done.unionByName(small)
        blocks = _halved(blocks.join(large, "block", "left_semi"))


def _one_edit(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of letters are one edit apart, and how many letters they share before it."""
    m = short.shape[1]
    before = np.logical_and.accumulate(short == long[:, :m], axis=1).sum(1)
    after = np.logical_and.accumulate((short == long[:, long.shape[1] - m:])[:, ::-1], axis=1).sum(1)
    return (before < long.shape[1]) & (before + after >= long.shape[1] - 1), before


def _pairs(counts: np.ndarray, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rows: np.ndarray,
           m: int, lo: int, hi: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of variants within one block, as row numbers."""
    short = rows[sizes[rows] == m]
    last = m - hi if hi else m + 1
    for length in (m, m + 1):
        other = rows[sizes[rows] == length]
        for i in range(0, len(short), BLOCK):
            part = short[i:i + BLOCK]
            for j in range(i if length == m else 0, len(other), BLOCK):
                a, b = counts[part], counts[other[j:j + BLOCK]]
                apart = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
                x, y = np.nonzero(apart <= 2)
                x, y = part[x], other[j:j + BLOCK][y]
                if length == m:
                    x, y = x[x < y], y[x < y]
                near, before = _one_edit(letters[starts[x][:, None] + np.arange(m)],
                                         letters[starts[y][:, None] + np.arange(length)])
                near &= (before >= lo) & (before < last)
                yield x[near], y[near]


def _compare(table: pa.Table) -> pa.Table:
    """Per word and task: its number of variants, and the most frequent of them."""
    table = table.take(pa.array(np.argsort(np.array(table["word"].to_pylist(), object), kind="stable")))
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    block, m, lo, hi = (table[c].to_numpy() for c in ("block", "m", "lo", "hi"))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes) - sizes
    cell = np.repeat(np.arange(len(words)) * LETTERS, sizes) + letters % LETTERS
    counts = np.bincount(cell, minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(np.float32)

    order = np.argsort(block, kind="stable")
    found = [(np.zeros(0, np.int64),) * 2]
    for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
        if len(rows) > 1:
            found += _pairs(counts, letters, starts, sizes, rows, *(int(c[rows[0]]) for c in (m, lo, hi)))
    x, y = (np.concatenate(side) for side in zip(*found))
    x, y = np.concatenate((x, y)), np.concatenate((y, x))
    # Rows stand in the order of their words, so the first of the most frequent comes first.
    order = np.lexsort((y, -n[y], x))
    x, y = x[order], y[order]
    first = np.flatnonzero(np.diff(x, prepend=-1))
    return pa.table({"word": pa.array([words[i] for i in x[first]], pa.string()),
                     "near": np.diff(np.append(first, len(x))),
                     "form": pa.array([words[i] for i in y[first]], pa.string()), "form_n": n[y[first]]})


def _roots(forms: DataFrame, hops: int) -> DataFrame:
    """Follow each word's form to the last one, twice as far in each round."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(math.ceil(math.log2(max(hops, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = (roots.join(onward, "root", "left")
                 .select("word", F.coalesce("further", "root").alias("root")).checkpoint())
    return roots


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Find the spelling that each word is a variant of.

    ``words`` holds distinct words and their number of occurrences (``word``, ``n``); other
    columns are left out, and so are rows without a word or a number. The result has ``word``,
    ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. ``n_near`` counts the words one edit
    away. The most frequent of them (on ties the first in code-point order) is the word's ``form``
    if it occurs ``ratio`` times as often or more, otherwise ``form`` is null. ``root`` is where
    the chain of forms ends, the word itself if it has none.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variant: ratio starts at 2")
    words = words.select("word", F.col("n").cast("long").alias("n")).dropna().checkpoint()
    shortest, least, most = words.agg(F.min(F.length("word")), F.min("n"), F.max("n")).first()
    blocks = _blocks(words, max(shortest or 1, 1))
    tasks = max(1, math.ceil(blocks.count() / TASK_ROWS))
    compared = (blocks.groupBy(F.pmod("block", F.lit(tasks)).alias("task"))
                .applyInArrow(_compare, "word string, near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form")))
    near = compared.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    enough = -F.col("best.n") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, -F.col("best.n")).alias("form_n")).checkpoint()
    hops = int(math.log((most or 1) / max(least or 1, 1), ratio)) + 1
    roots = _roots(formed.where("form is not null"), hops)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """The spelling variants among all words of a table of texts; see ``count_words`` and
    ``group_variants``."""
    return group_variants(count_words(docs, text_col, min_letters, min_count), ratio)
