"""Judging documents by rules that vote, weighed by weak supervision.

Each rule votes good or bad or abstains. Expectation-maximisation over the counted vote
patterns estimates how often each rule votes which way on good and on bad documents, and the
posterior probability of a good document decides, instead of requiring every rule to pass.
The patterns are bounded by three to the number of rules, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasift.llm.repeats import repeated
from terrasift.llm.text_arrays import (
    IS_GAP, Texts, byte_values, find_words, flat_texts, hash_words, mix, prefix_hash, range_hash, sliding_hash,
)

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
REPEAT_WORDS = 3
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper",
            "n_shouts"]

#: Per rule, when it votes bad and when it votes good; otherwise it abstains.
RULES = {
    "symbols": ("n_symbols > 0.05 * word_chars", "n_symbols < 0.005 * word_chars"),
    "repeated_lines": ("3 * n_dup_lines > n_lines", "n_dup_lines = 0 and n_lines > 1"),
    "repeated_words": ("4 * n_repeat_words > n_words", "20 * n_repeat_words < n_words"),
    "letters": ("n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"),
    "capitals": ("2 * n_upper > n_letters", "5 * n_upper < n_letters"),
    "exclamations": ("5 * n_shouts > n_words", "n_shouts = 0"),
    "word_length": ("word_chars < 2 * n_words or word_chars > 15 * n_words",
                    "word_chars between 3 * n_words and 10 * n_words"),
}
EM_ROUNDS = 200


def _per_text(marks: np.ndarray, texts: Texts) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[texts.offsets])


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The counts that the rules look at, one value per text."""
    data, n = texts.data, len(texts)
    words = find_words(texts)
    symbol, upper = np.isin(np.arange(256), list(SYMBOLS)), (data >= 65) & (data <= 90)
    character = ~IS_GAP[data] & ((data & 0xC0) != 0x80)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 0xC3)

    # Lines, told apart per text: those with a word that equal an earlier one.
    filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate((filled, breaks[~np.isin(breaks + 1, texts.offsets)] + 1)))
    stop = np.append(start[1:], len(data)) if len(start) else start
    stop = stop - (data[np.maximum(stop - 1, 0)] == 10)
    inked = np.concatenate(([0], np.cumsum(~IS_GAP[data])))
    with_word = inked[stop] > inked[start]
    start, stop = start[with_word], stop[with_word]
    line_of = np.searchsorted(texts.offsets, start, "right") - 1
    lines = np.bincount(line_of, minlength=n)
    line = mix(range_hash(prefix_hash(byte_values(data)), start, stop) ^ mix(line_of.astype(np.uint64) + np.uint64(1)))
    distinct = np.unique(line, return_index=True)[1]

    # Words in windows that the text holds twice or more.
    covered = np.zeros(len(words.start) + 1, np.int64)
    if len(words.start) >= REPEAT_WORDS:
        last = REPEAT_WORDS - 1
        at = np.flatnonzero(words.text[last:] == words.text[:-last])
        window = sliding_hash(prefix_hash(hash_words(texts, words)), REPEAT_WORDS)[at]
        twice = at[repeated(mix(window ^ mix(words.text[at].astype(np.uint64) + np.uint64(1))))]
        covered[twice] += 1
        covered[twice + REPEAT_WORDS] -= 1
    repeats = np.bincount(words.text[np.cumsum(covered[:-1]) > 0], minlength=n)
    shouts = np.bincount(words.text[data[words.stop - 1] == ord("!")], minlength=n)
    return dict(zip(MEASURES, (
        words.per_text, _per_text(character, texts), _per_text(symbol[data], texts),
        lines - np.bincount(line_of[distinct], minlength=n), repeats, lines, _per_text(letter, texts),
        _per_text(upper, texts), shouts)))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures to each document. Input columns with their names are replaced."""
    docs = docs.drop(*MEASURES)
    names = docs.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, texts in flat_texts(batch.column(names.index(text_col))).pieces():
                new = measure(texts)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(lo, len(texts)).columns, *(pa.array(new[m], pa.int64()) for m in MEASURES)],
                    [*names, *MEASURES])

    return docs.mapInArrow(add, T.StructType([*docs.schema, *(T.StructField(m, T.LongType()) for m in MEASURES)]))


def votes() -> Column:
    """One vote per rule: 0 bad, 1 abstains, 2 good."""
    return F.array(*(F.expr(f"case when n_words = 0 then 1 when {bad} then 0 when {good} then 2 else 1 end")
                     for bad, good in RULES.values()))


def estimate(patterns: np.ndarray, count: np.ndarray) -> tuple[float, np.ndarray]:
    """Prior log-odds of a good document, and each rule's log-odds per vote, from the number
    of documents with each vote pattern."""
    chosen = patterns[:, :, None] == np.arange(3)
    good = np.clip(0.5 + 0.45 * np.sign((patterns - 1).sum(axis=1) - patterns.shape[1] / 3), 0.05, 0.95)
    prior, odds = 0.0, np.zeros(chosen.shape[1:])
    for _ in range(EM_ROUNDS):
        shares = []
        for weight in (good * count, (1 - good) * count):
            votes_ = np.einsum("p,prv->rv", weight, chosen) + 0.5
            shares.append((votes_ / votes_.sum(axis=1, keepdims=True), weight.sum() + 1))
        odds = np.log(shares[0][0]) - np.log(shares[1][0])
        prior = float(np.log(shares[0][1]) - np.log(shares[1][1]))
        good = 1 / (1 + np.exp(-np.clip(prior + np.einsum("prv,rv->p", chosen, odds), -50, 50)))
    return prior, odds


def judge(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures, ``base_failed``, ``quality`` (posterior probability) and ``kept``.

    Documents under 50 words, or with over half of their words in repeated windows, fail
    outright; the votes decide on the rest. Null and empty texts have no words and fail.
    Input columns with these names are replaced.
    """
    measured = with_measures(docs.drop("base_failed", "quality", "kept"), text_col)
    base_failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 50 * n_words")
    found = (with_measures(docs.select(text_col), text_col).where(~base_failed)
             .groupBy(votes().alias("votes")).count().collect())
    if not found:
        prior, odds = 0.0, np.zeros((len(RULES), 3))
    else:
        prior, odds = estimate(np.array([r["votes"] for r in found]), np.array([r["count"] for r in found], float))
    logit = F.lit(prior)
    vote = votes()
    for i, row in enumerate(odds.tolist()):
        logit = logit + F.element_at(F.array(*map(F.lit, row)), vote[i] + 1)
    return (measured.withColumn("base_failed", base_failed).withColumn("quality", 1 / (1 + F.exp(-logit)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))
