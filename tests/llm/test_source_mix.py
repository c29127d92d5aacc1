"""Budgets against a step-by-step water filling, and readings against the budgets."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from terrasift.llm.source_mix import mix_sources

WEIGHTS = {"domain": {"web": 3, "books": 1}, "lang": {"en": 2, "xx": 0}, "source": {"s1": 4}}


def fill(budget, children):
    """``children``: name to (capacity, weight). Hands out the budget until nobody is short."""
    got, open_ = {}, dict(children)
    while open_:
        weight = sum(w for _, w in open_.values())
        full = {n: c for n, (c, w) in open_.items() if weight and budget * w / weight >= c}
        if not full:
            return got | {n: budget * w / weight if weight else 0 for n, (_, w) in open_.items()}
        got |= full
        budget -= sum(full.values())
        open_ = {n: x for n, x in open_.items() if n not in full}
    return got


def budgets(capacity, total):
    out = {(): total}
    for depth, level in enumerate(("domain", "lang", "source")):
        for parent in [p for p in out if len(p) == depth]:
            below = Counter()
            for leaf, c in capacity.items():
                if leaf[:depth] == parent:
                    below[leaf[: depth + 1]] += c
            out |= fill(out[parent], {n: (c, WEIGHTS[level].get(n[-1], 1)) for n, c in below.items()})
    return {leaf: out[leaf] for leaf in capacity}


@pytest.mark.parametrize("share,epochs", [(0.5, 1), (1.0, 2), (2.5, 3), (5.0, 2)])
def test_leaves_meet_their_budgets(spark, share, epochs):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(1, 9)), rng.choice(["web", "web", "books", None]), rng.choice(["en", "de", "xx"]),
             rng.choice(["s1", "s2", "s3"])) for i in range(900)]
    rows += [(1000, None, "web", "en", "s1"), (1001, " \n", "books", "de", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    got = mix_sources(docs, ["domain", "lang", "source"], WEIGHTS, share, epochs).collect()
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    held = Counter()
    for i, _, *leaf in rows[:900]:
        held[tuple(leaf)] += size[i]
    wanted = budgets({leaf: n * epochs for leaf, n in held.items()}, share * sum(size.values()))
    read = Counter()
    for r in got:
        read[r.domain, r.lang, r.source] += size[r.doc_id]
        assert r.mix_budget == pytest.approx(wanted[r.domain, r.lang, r.source])
    longest = max(size.values())
    assert all(w - 1e-6 <= read[leaf] < w + longest for leaf, w in wanted.items() if w > 0)
    assert len({(r.doc_id, r.mix_epoch) for r in got}) == len(got) and max(r.mix_epoch for r in got) < epochs


def test_empty_and_clashing(spark):
    docs = spark.createDataFrame([(1, "a b", None, 5), (None, "c", None, 6)], "doc_id long, text string, source string, mix_epoch int")
    assert sorted(r.mix_epoch for r in mix_sources(docs, ["source"], {}).collect()) == [0, 0]
    assert mix_sources(docs.limit(0), ["source"], {}).count() == 0
