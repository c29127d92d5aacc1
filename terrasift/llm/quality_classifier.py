"""Scoring documents by co-training two classifiers on separate views.

One classifier sees the words of a text, the other its page: language, source, size and
layout. Both start from labelled documents and are calibrated on labels held back from
training. In each round, each view labels the unlabelled documents it is sure of, and the
other view learns from them. At the end the calibrated log-odds of both views add up to the
score of every document.

About ``SAMPLE_ROWS`` labelled documents, drawn by a hash of the id, are fetched to fit the
weights. All other documents are unlabelled ones to learn from: each round takes the next share
of them and counts, in Spark, how many documents of either class hold each feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasift.llm.mapped_tables import take_lists
from terrasift.llm.quality_rules import MEASURES, with_measures
from terrasift.llm.text_arrays import (
    Texts, Words, byte_values, find_words, flat_texts, hash_words, mix, prefix_hash, range_hash,
)

SAMPLE_ROWS = 6000
ROUNDS = 3
#: A view labels an unlabelled document for the other when its odds are this far from even.
SURE_LOG_ODDS = 5.0
TEXT_BUCKETS = 1 << 18
PAGE_BUCKETS = 1 << 12
#: A feature counts when its classes differ by this many standard errors.
SIGNIFICANT = 3.0
MOST_FEATURES = 600
CALIBRATION_SHARE = 0.25
#: So many first letters of a longer word are features of their own: forms and compounds of one
#: word, each too rare to count alone, share them.
BEGINNINGS = (4, 5, 6)
IS_MARK = np.array([chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" for b in range(256)])


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's distinct words and of the beginnings of longer ones, marks at their
    ends cut off and counted on their own; all buckets one after another, and how many each
    text has."""
    words = find_words(texts)
    stop = words.stop.copy()
    for _ in range(4):
        stop -= IS_MARK[texts.data[stop - 1]] & (stop - words.start > 1)
    bare = Words(words.start, stop, words.text, words.per_text)
    core = hash_words(texts, bare, fold_case=True)
    marked = stop < words.stop
    marks = hash_words(texts, Words(stop[marked], words.stop[marked], words.text[marked], words.per_text))
    text, bucket = [words.text, words.text[marked]], [core, mix(marks)]
    prefix = prefix_hash(byte_values(texts.data, fold_case=True))
    letter = np.flatnonzero((texts.data & 0xC0) != 0x80)  # first bytes of characters
    first = np.searchsorted(letter, words.start)
    letter = np.append(letter, np.full(max(BEGINNINGS), len(texts.data)))
    for size in BEGINNINGS:
        after = letter[first + size]
        longer = after < stop
        text.append(words.text[longer])
        bucket.append(mix(range_hash(prefix, words.start[longer], after[longer]) + np.uint64(1)))
    text, bucket = np.concatenate(text), np.concatenate(bucket) % np.uint64(TEXT_BUCKETS)
    both = np.unique(text.astype(np.int64) * TEXT_BUCKETS + bucket.astype(np.int64))
    return both % TEXT_BUCKETS, np.bincount(both // TEXT_BUCKETS, minlength=len(texts))


def page_features(columns: list[str]) -> Column:
    """Buckets of the page's language, source, size and layout, each in coarse steps."""
    share = {"symbols": "n_symbols / word_chars", "capitals": "n_upper / n_letters", "letters": "n_letters / word_chars",
             "repeated lines": "n_dup_lines / n_lines", "repeated words": "n_repeat_words / n_words",
             "exclamations": "n_shouts / n_words"}
    steps = {name: f"floor(10 * try_divide({x.split(' / ')[0]}, {x.split(' / ')[1]}))" for name, x in share.items()}
    steps |= {"words": "floor(log2(n_words + 1))", "words a line": "floor(log2(try_divide(n_words, n_lines) + 1))",
              "word length": "floor(2 * try_divide(word_chars, n_words))"}
    steps |= {c: f"`{c}`" for c in ("lang", "source") if c in columns}
    return F.array(*(F.pmod(F.xxhash64(F.lit(name), F.expr(step).cast("string")), F.lit(PAGE_BUCKETS)).cast("int")
                     for name, step in steps.items()))


def logistic(x: np.ndarray, good: np.ndarray, penalty: float, rounds: int = 80) -> np.ndarray:
    """Weights of a logistic regression, by accelerated steps that the curvature bound of the
    logistic function scales. The penalty keeps separable classes at finite odds."""
    x = x.astype(np.float32)
    fit = ahead = np.zeros(x.shape[1], np.float32)
    step = np.linalg.inv((x.T @ x).astype(float) / 4 + penalty * np.eye(x.shape[1])).astype(np.float32)
    for i in range(rounds):
        error = (good - 1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50)))).astype(np.float32)
        last, fit = fit, ahead + step @ (error @ x - np.float32(penalty) * ahead)
        ahead = fit + np.float32(i / (i + 3)) * (fit - last)
    return fit.astype(float)


def _telling(counts: np.ndarray) -> np.ndarray:
    """The buckets whose share of documents differs most significantly between the classes."""
    n = np.maximum(counts[:, -1], 1)
    both = (counts[:, :-1].sum(axis=0) + 1) / (n.sum() + 2)
    apart = np.abs(counts[1, :-1] / n[1] - counts[0, :-1] / n[0]) / np.sqrt(both * (1 - both) * (1 / n).sum())
    most = np.argsort(-apart, kind="stable")[:MOST_FEATURES]
    return most[apart[most] > SIGNIFICANT]


@dataclass
class View:
    """A logistic classifier over sets of buckets, with a calibrated score."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(cls, flat: np.ndarray, count: np.ndarray, good: np.ndarray, told: np.ndarray) -> View:
        """Fit on the buckets that set the labelled classes apart most significantly. ``told``
        counts the documents that the other view labelled, bad and good, per bucket and in all
        (last). What they say about a text is one further input, so labels decide its weight."""
        buckets = told.shape[1] - 1
        own = np.zeros_like(told)
        for c in (0, 1):
            own[c, :-1] = np.bincount(flat[np.repeat(good == c, count)], minlength=buckets)
            own[c, -1] = (good == c).sum()
        chosen = _telling(own)
        place = np.full(buckets, -1)
        place[chosen] = np.arange(len(chosen))
        row, column = np.repeat(np.arange(len(count)), count), place[flat]
        x = np.zeros((len(count), len(chosen) + 2), np.float32)
        x[:, -1] = 1
        x[row[column >= 0], column[column >= 0]] = 1
        hint = np.zeros(buckets)
        if told[:, -1].any():
            both = own + told
            at = _telling(both)
            share = (both[:, at] + 1) / (both[:, -1:] + 2)
            hint[at] = np.log(share[1] / share[0])
            said = np.bincount(row, hint[flat], minlength=len(count))
            hint /= max(float(said.std()), 1e-9) if len(said) else 1.0
            x[:, -2] = np.bincount(row, hint[flat], minlength=len(count))
        found = logistic(x, good, 0.3)
        weights = found[-2] * hint
        weights[chosen] += found[:-2]
        return cls(weights, float(found[-1]))

    def raw(self, flat: np.ndarray, count: np.ndarray) -> np.ndarray:
        text = np.repeat(np.arange(len(count)), count)
        return self.bias + np.bincount(text, self.weights[flat], minlength=len(count))

    def log_odds(self, flat: np.ndarray, count: np.ndarray) -> np.ndarray:
        return self.slope * self.raw(flat, count) + self.offset

    def calibrate(self, flat: np.ndarray, count: np.ndarray, good: np.ndarray) -> None:
        """Fit slope and offset by logistic regression on the held-back labels."""
        raw = self.raw(flat, count)
        scale = max(float(raw.std()), 1e-9)
        fit = logistic(np.stack((raw / scale, np.ones(len(count))), axis=1), good, 0.1)
        self.slope, self.offset = max(float(fit[0]), 0.0) / scale, float(fit[1])


def _featured(docs: DataFrame, text_col: str) -> DataFrame:
    """The documents with ``page`` and ``words``, their buckets in either view."""
    docs = docs.drop("page", "words")
    pages = with_measures(docs, text_col).withColumn("page", page_features(docs.columns)).drop(*MEASURES)
    names = pages.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, texts in flat_texts(batch.column(names.index(text_col))).pieces():
                flat, count = text_features(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(count))), pa.int32()),
                                                 pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, len(texts)).columns, lists], [*names, "words"])

    return pages.mapInArrow(add, T.StructType([*pages.schema, T.StructField("words", T.ArrayType(T.IntegerType()))]))


def _flat(rows: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    lists = rows[column].combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def _draw(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of the keys; all rows where there are fewer. Rows
    with equal keys count once, so that a common key can't fill the sample."""
    share = int(1_000_000 * size / max(rows.count(), size))
    return rows.where(F.pmod(F.xxhash64(*keys), F.lit(1_000_000)) < share).dropDuplicates(keys)


def count_sure(docs: DataFrame, views: list[View], text_col: str = "text") -> list[np.ndarray]:
    """For each view, the documents that the other one is sure of: bad and good ones, per bucket
    and in all (last)."""
    sizes = [len(view.weights) for view in views]
    docs = docs.drop("page")
    pages = with_measures(docs, text_col).select(text_col, page_features(docs.columns).alias("page"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros((2, size + 1), np.int64) for size in sizes]
        for batch in batches:
            for lo, texts in flat_texts(batch.column(0)).pieces():
                page = batch.column(1).slice(lo, len(texts))
                features = text_features(texts), (page.flatten().to_numpy(), page.value_lengths().to_numpy())
                odds = [view.log_odds(*f) for view, f in zip(views, features)]
                for (flat, per_text), other, table in zip(features, odds[::-1], counts):
                    for c, sure in enumerate((other <= -SURE_LOG_ODDS, other >= SURE_LOG_ODDS)):
                        table[c, :-1] += np.bincount(flat[np.repeat(sure, per_text)], minlength=table.shape[1] - 1)
                        table[c, -1] += sure.sum()
        for v, table in enumerate(counts):
            held = np.flatnonzero(table.any(axis=0))
            yield pa.RecordBatch.from_pydict({"view": pa.array(np.full(len(held), v)), "bucket": pa.array(held),
                                              "bad": pa.array(table[0, held]), "good": pa.array(table[1, held])})

    sums = (pages.mapInArrow(count, "view long, bucket long, bad long, good long")
            .groupBy("view", "bucket").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow())
    view, bucket, bad, good = (sums[c].to_numpy() for c in ("view", "bucket", "bad", "good"))
    told = [np.zeros((2, size + 1), np.int64) for size in sizes]
    for v, table in enumerate(told):
        table[:, bucket[view == v]] = bad[view == v], good[view == v]
    return told


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        sample_rows: int = SAMPLE_ROWS, rounds: int = ROUNDS) -> tuple[list[View], float]:
    """Co-train on about ``sample_rows`` labelled documents and all others. ``labels`` has the id
    and ``good``; rows where either is null are ignored. Returns the views and the log-odds of a
    good document among the labels."""
    docs = docs.drop("good")
    drawn = F.broadcast(_draw(labels.select(id_col, "good").dropna().dropDuplicates([id_col]), [id_col], sample_rows))
    known = docs.join(drawn, id_col).dropDuplicates([id_col])
    # Fetched as packed arrays: a list of Python numbers takes ten times the memory.
    rows = (_featured(known, text_col).select("good", "page", "words", F.xxhash64(id_col, text_col).alias("place"))
            .toArrow().sort_by("place"))  # rows arrive in any order
    good = rows["good"].to_numpy().astype(bool)
    features = [_flat(rows, "words"), _flat(rows, "page")]
    held_back = np.arange(1, len(good) + 1) % round(1 / CALIBRATION_SHARE) == 0

    others = docs.join(drawn, id_col, "left_anti")
    share = F.pmod(F.xxhash64(id_col, text_col), F.lit(max(rounds, 1)))
    told = [np.zeros((2, size + 1), np.int64) for size in (TEXT_BUCKETS, PAGE_BUCKETS)]
    for round_ in range(rounds + 1):
        views = []
        for (flat, count), heard in zip(features, told):
            of = [(take_lists(flat, (np.cumsum(count) - count)[at], count[at]), count[at], good[at])
                  for at in (np.flatnonzero(~held_back), np.flatnonzero(held_back))]
            views.append(View.fit(*of[0], heard))
            if held_back.any():
                views[-1].calibrate(*of[1])
        if round_ < rounds:
            told = [a + b for a, b in zip(told, count_sure(others.where(share == round_), views, text_col))]
    return views, float(np.log((good.sum() + 1) / ((~good).sum() + 1)))


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score all documents: adds ``text_score`` and ``page_score`` (calibrated log-odds of each
    view), ``quality`` (probability from both) and ``kept`` (0.5 or more).

    Null and empty texts have no words and are judged by their page. Without any labels every
    document gets 0.5. Input columns with these names are replaced.
    """
    docs = docs.drop("text_score", "page_score", "quality", "kept")
    (words, page), prior = fit(docs, labels, id_col, text_col, sample_rows)
    measured = with_measures(docs, text_col)
    measured = measured.withColumn("page", page_features(docs.columns)).drop(*MEASURES)
    names = measured.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, texts in flat_texts(batch.column(names.index(text_col))).pieces():
                rows = batch.slice(lo, len(texts))
                buckets = rows.column(names.index("page"))
                scores = (words.log_odds(*text_features(texts)),
                          page.log_odds(buckets.flatten().to_numpy(), buckets.value_lengths().to_numpy()))
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, scores)], [*names, "text_score", "page_score"])

    scored = measured.mapInArrow(score, T.StructType([
        *measured.schema, T.StructField("text_score", T.DoubleType()), T.StructField("page_score", T.DoubleType())]))
    return (scored.drop("page")
            # Both views hold the prior odds; one share of them goes.
            .withColumn("quality", 1 / (1 + F.exp(F.lit(prior) - F.col("text_score") - F.col("page_score"))))
            .withColumn("kept", F.col("quality") >= 0.5))
