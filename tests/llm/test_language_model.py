"""The pair model against formulas over plain dictionaries, and its use on unseen text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from terrasift.llm import language_model
from terrasift.llm.language_model import discounts, score, train


def tokens(text):
    return [w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["</end>"]


def reference(texts):
    pairs = Counter(p for t in texts for p in zip(["<start>", *tokens(t)], tokens(t)))
    words, befores = Counter(w for t in texts for w in tokens(t)), Counter(w for _, w in pairs)
    tally = [Counter(x.values()) for x in (pairs, befores)]
    d2, d1 = ((0, *discounts(*(c[i] for i in (1, 2, 3, 4)))) for c in tally)
    cut = lambda n, d: max(n - d[min(n, 3)], 0)
    mass1 = sum(d1[min(n, 3)] for n in befores.values())
    total = sum(befores.values())

    def chance(v, w):
        alone = (cut(befores[w], d1) + mass1 / (len(words) + 1)) / total
        after = [n for (a, _), n in pairs.items() if a == v]
        return (cut(pairs[v, w], d2) + sum(d2[min(n, 3)] for n in after) * alone) / sum(after) if after else alone

    return words, chance


def test_matches_formulas_and_sums_to_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_BYTES", 500)
    rng = random.Random(4)
    vocabulary = ["a", "B", "cc", "é", "d,", "f", "g"] + [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(vocabulary, [60 / (i + 1) for i in range(47)], k=rng.randint(0, 40))) for _ in range(60)]
    texts += [None, "", "b b b"]
    model = train(spark.createDataFrame([(t,) for t in texts], "text string"))
    words, chance = reference(texts)
    assert (model.tokens, model.words) == (words.total(), len(words)) and model.parts > 3
    for v in ("<start>", "a", "w3", "never seen"):
        assert sum(chance(v, w) for w in [*words, "unknown"]) == pytest.approx(1)
    asked = texts + ["never seen words A b", "a a never a"]
    for r in score(spark.createDataFrame(list(enumerate(asked)), "i long, text string"), model).collect():
        t = tokens(asked[r.i])
        assert (r.n_tokens, r.n_known) == (len(t), sum(w in words for w in t))
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in t))
        assert r.score == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip(["<start>", *t], t)))


def test_without_training_text(spark):
    none = spark.createDataFrame([], "text string")
    r = score(spark.createDataFrame([("a b",)], "text string"), train(none)).first()
    assert (r.n_known, r.score, r.base_score) == (0, 0, 0)
