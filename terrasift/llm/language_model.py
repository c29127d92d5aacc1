"""An interpolated modified Kneser-Ney model of word pairs, counted in Spark.

Words are counted first and stored as sorted hash arrays; a word's place in them is its
number. Pairs of numbers are then counted per preceding word. Every task sends sorted,
pre-summed counts, so a frequent word or pair is one entry per task. Workers map the arrays
into memory and look up whole batches of texts at once.

The probability of a word after another is its discounted share of what followed there, plus
the discounted mass times the word's own probability. That one comes from the number of
different words it follows, and in turn leaves mass for a word never seen. Discounts for
counts of one, two and more are estimated from the counts of counts. Probabilities sum to one
over the known words and one unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasift.llm import mapped_tables as tables
from terrasift.llm.text_arrays import Texts, find_words, flat_texts, hash_words

#: Text per part of the stored arrays.
PART_BYTES = 16 << 20
PIECE_BYTES = 4 << 20
END = np.uint64(0xE0D0E0D0E0D0E0D1)
WORD_BITS = np.uint64(32)
WORD_MASK = np.uint64(2**32 - 1)
_SENT = "part long, n long, packed binary"
_STATS = "part long, n long, packed binary, size long, total double, ones double, twos double, threes double, fours double"


@dataclass(frozen=True)
class PairModel:
    """Where the arrays lie, and the constants of the model."""

    folder: str
    offsets: tuple[int, ...]  # number of the first word of each part, then of all words
    tokens: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_total: float
    word_mass: float

    @property
    def words(self) -> int:
        return self.offsets[-1]

    @property
    def parts(self) -> int:
        return len(self.offsets) - 1


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes, A-Z taken as a-z, with an end after each text; and tokens per text."""
    words = find_words(texts)
    return np.insert(hash_words(texts, words, fold_case=True), np.cumsum(words.per_text), END), words.per_text + 1


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[start], np.add.reduceat(counts, start) if len(start) else counts


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Steps between sorted keys and their counts, like bytes together, compressed."""
    steps = np.diff(keys, prepend=np.uint64(0))
    raw = steps.view(np.uint8).reshape(-1, 8).T.tobytes() + counts.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return pa.Codec("zstd", 1).compress(raw, asbytes=True)


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All packed counts of a group, summed."""
    codec, keys, counts = pa.Codec("zstd", 1), [], []
    for n, packed in zip(table["n"].to_pylist(), table["packed"].to_pylist()):
        raw = np.frombuffer(codec.decompress(packed, 16 * n, asbytes=True), np.uint8).reshape(2, 8, n)
        keys.append(np.cumsum(np.ascontiguousarray(raw[0].T).view(np.uint64).ravel(), dtype=np.uint64))
        counts.append(np.ascontiguousarray(raw[1].T).view(np.int64).ravel())
    return summed(np.concatenate(keys), np.concatenate(counts))


def _sent(part: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
    """One row per part; keys come sorted, and parts hold ranges of them."""
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    return {"part": pa.array(part[cuts[:-1]], pa.int64()), "n": pa.array(np.diff(cuts), pa.int64()),
            "packed": pa.array([_pack(keys[a:b], counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())}


def _counts_of_counts(counts: np.ndarray) -> dict[str, list[float]]:
    return {"size": [len(counts)], "total": [float(counts.sum())]} | {
        name: [float((counts == i).sum())] for i, name in enumerate(("ones", "twos", "threes", "fours"), 1)}


def discounts(ones: float, twos: float, threes: float, fours: float) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more. Where the
    counts of counts are too small to tell, three quarters."""
    n = (ones, twos, threes, fours)
    share = ones / (ones + 2 * twos) if ones else 0.0
    return tuple(min(max(i - (i + 1) * share * n[i] / n[i - 1], 0.0), float(i)) if share and n[i - 1] and n[i] else 0.75
                 for i in (1, 2, 3))


def _of_text(tokens: np.ndarray, per_text: np.ndarray, first: int) -> np.ndarray:
    """The token before each token; ``first`` before the first of a text."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.cumsum(per_text) - per_text] = first
    return before


def _numbers(folder: str, offsets: tuple[int, ...], tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens of a batch: their number (-1: unknown), their count, and which each is."""
    distinct, which = np.unique(tokens, return_inverse=True)
    number, count = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
    for part, among in tables.by_part(distinct, len(offsets) - 1):
        at, there = tables.find(tables.array(folder, "word", part), distinct[among])
        number[among] = np.where(there, offsets[part] + at, -1)
        if there.any():
            count[among] = np.where(there, tables.array(folder, "count", part)[at], 0)
    return number, count, which


def train(docs: DataFrame, text_col: str = "text") -> PairModel:
    """Count the words and pairs of all texts. Null texts count as empty."""
    docs = docs.select(text_col)
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    parts, folder = size // PART_BYTES + 1, tables.new_folder(docs.sparkSession, "pairs")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in flat_texts(batch.column(0)).pieces(PIECE_BYTES):
                tokens, _ = tokens_of(texts)
                keys, counts = summed(tokens, np.ones(len(tokens), np.int64))
                yield pa.RecordBatch.from_pydict(_sent(tables.part_of(keys, parts), keys, counts))

    def store_words(table: pa.Table) -> pa.Table:
        keys, counts = _unpack(table)
        part = table["part"][0].as_py()
        tables.save(folder, part, word=keys, count=counts)
        return pa.table({"part": [part], "size": [len(keys)], "total": [int(counts.sum())]})

    stored = {r["part"]: r for r in docs.mapInArrow(count_words, _SENT).groupBy("part")
              .applyInArrow(store_words, "part long, size long, total long").collect()}
    offsets = tuple(np.cumsum([0] + [stored[p]["size"] if p in stored else 0 for p in range(parts)]).tolist())
    n_words = offsets[-1]
    if n_words >= 2**32 - 1:
        raise ValueError("more than 2**32 distinct words")

    def part_of_word(number: np.ndarray) -> np.ndarray:
        # The start of a text is a word of its own after all others, in the last part.
        return np.minimum(np.searchsorted(offsets, number, "right") - 1, parts - 1)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in flat_texts(batch.column(0)).pieces(PIECE_BYTES):
                tokens, per_text = tokens_of(texts)
                number, _, which = _numbers(folder, offsets, tokens)
                word = number[which].astype(np.uint64)
                keys, counts = summed(_of_text(word, per_text, n_words) << WORD_BITS | word, np.ones(len(word), np.int64))
                yield pa.RecordBatch.from_pydict(_sent(part_of_word((keys >> WORD_BITS).astype(np.int64)), keys, counts))

    def store_pairs(table: pa.Table) -> pa.Table:
        keys, counts = _unpack(table)
        part = table["part"][0].as_py()
        # What followed each word of the part: tokens, and words seen once, twice and more.
        before = (keys >> WORD_BITS).astype(np.int64) - offsets[part]
        width = offsets[part + 1] - offsets[part] + 1
        kinds = np.minimum(counts, 3)
        tables.save(folder, part, pair=keys, pair_count=counts.astype(np.uint32), followed=np.stack(
            [np.bincount(before, counts, width), *(np.bincount(before, kinds == i, width) for i in (1, 2, 3))]).astype(np.uint64))
        words, befores = summed(keys & WORD_MASK, np.ones(len(keys), np.int64))
        rows = pa.table(_sent(part_of_word(words.astype(np.int64)), words, befores))
        for name, value in _counts_of_counts(counts).items():
            first = pa.array(value * min(1, len(rows)) + [0] * (len(rows) - 1), pa.int64() if name == "size" else pa.float64())
            rows = rows.append_column(name, first)
        return rows

    def store_befores(table: pa.Table) -> pa.Table:
        words, counts = _unpack(table)
        part = table["part"][0].as_py()
        befores = np.zeros(offsets[part + 1] - offsets[part], np.int64)
        befores[words.astype(np.int64) - offsets[part]] = counts
        tables.save(folder, part, befores=befores)
        return pa.table(_counts_of_counts(counts))

    kinds = ["ones", "twos", "threes", "fours"]
    pairs = docs.mapInArrow(count_pairs, _SENT).groupBy("part").applyInArrow(store_pairs, _STATS).checkpoint()
    by_pair = pairs.agg(*(F.coalesce(F.sum(k), F.lit(0.0)) for k in kinds)).first()
    by_word = (pairs.select("part", "n", "packed").groupBy("part")
               .applyInArrow(store_befores, "size long, total double, ones double, twos double, threes double, fours double")
               .agg(*(F.coalesce(F.sum(k), F.lit(0.0)) for k in ["size", "total", *kinds])).first())
    d = discounts(*by_word[2:])
    ones, twos = by_word[2], by_word[3]
    mass = d[0] * ones + d[1] * twos + d[2] * (by_word[0] - ones - twos)
    return PairModel(folder, offsets, sum(r["total"] for r in stored.values()), discounts(*by_pair), d, by_word[1], mass)


def _discounted(counts: np.ndarray, d: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array((0.0, *d))[np.minimum(counts, 3).astype(np.int64)], 0.0)


def token_probabilities(model: PairModel, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of each token, its count in training, and tokens per text."""
    tokens, per_text = tokens_of(texts)
    number, count, which = _numbers(model.folder, model.offsets, tokens)
    befores = np.zeros(len(number), np.int64)
    parts = np.minimum(np.searchsorted(model.offsets, number, "right") - 1, model.parts - 1)
    for part in np.unique(parts[number >= 0]):
        own = (parts == part) & (number >= 0)
        befores[own] = tables.array(model.folder, "befores", int(part))[number[own] - model.offsets[part]]
    unseen = model.word_mass if model.word_total else 1.0
    alone = (_discounted(befores, model.word_discounts) + unseen / (model.words + 1)) / (model.word_total or 1.0)
    chance = alone[which]

    word, before = number[which], _of_text(number[which], per_text, model.words)
    known = np.flatnonzero(before >= 0)
    keys = before[known].astype(np.uint64) << WORD_BITS | (word[known].astype(np.uint64) & WORD_MASK)
    order = np.argsort(keys, kind="stable")
    keys, known = keys[order], known[order]
    part = np.minimum(np.searchsorted(model.offsets, before[known], "right") - 1, model.parts - 1)
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        p, at = int(part[a]), known[a:b]
        followed = tables.array(model.folder, "followed", p)
        if not followed.size:
            continue
        total, *kinds = followed[:, before[at] - model.offsets[p]].astype(float)
        place, there = tables.find(tables.array(model.folder, "pair", p), keys[a:b])
        times = np.where(there, tables.array(model.folder, "pair_count", p)[place], 0)
        mass = sum(d * n for d, n in zip(model.pair_discounts, kinds))
        seen = total > 0  # nothing followed the end of a text
        at, total = at[seen], total[seen]
        chance[at] = (_discounted(times[seen], model.pair_discounts) + mass[seen] * chance[at]) / total
    return chance, count[which], per_text


def score(docs: DataFrame, model: PairModel, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` (add-one word frequencies) and ``score``,
    both log10 probabilities of the text and its end. Perplexity is 10 ** (-score / n_tokens).

    A null or empty text is an end alone. Input columns with these names are replaced.
    """
    new = {"n_tokens": T.LongType(), "n_known": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType()}
    docs = docs.drop(*new)
    names = docs.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, texts in flat_texts(batch.column(names.index(text_col))).pieces(PIECE_BYTES):
                chance, count, per_text = token_probabilities(model, texts)
                start = np.cumsum(per_text) - per_text
                base = np.log10((count + 1) / (model.tokens + model.words + 1))
                sums = (per_text, *(np.add.reduceat(x, start) for x in ((count > 0).astype(np.int64), base, np.log10(chance))))
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, len(texts)).columns, *map(pa.array, sums)], [*names, *new])

    return docs.mapInArrow(add, T.StructType([*docs.schema, *(T.StructField(n, t) for n, t in new.items())]))
