"""Near-copy groups against all pairs of whole shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from terrasift.llm import near_copies
from tests.llm.conftest import invented


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = {i: x if g == y else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


@pytest.fixture(scope="module")
def edited_copies():
    """Made-up families: copies with more and more edits, so that some stay linked only through
    others; short, empty and null texts."""
    rng = random.Random(3)
    texts = []
    for _ in range(6):
        base = invented(rng, rng.randint(60, 150)).split()
        for edits in range(25):
            words = list(base)
            for _ in range(edits // 3):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    texts += ["one two", "ONE  two", "one", "", None, " \n", "ab ab ab ab ab ab ab", "ab ab ab ab ab"]
    rng.shuffle(texts)
    return list(zip(rng.sample(range(-9, 9000), len(texts)), texts))


@pytest.mark.parametrize("family_block", [2000, 7])
def test_groups_match_all_pairs(spark, edited_copies, monkeypatch, family_block):
    monkeypatch.setattr(near_copies, "FAMILY_BLOCK", family_block)
    docs = spark.createDataFrame(edited_copies, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs).collect()}
    assert got == all_pairs(edited_copies)


def test_large_families_send_each_text_about_once(spark):
    families = spark.range(100_000).selectExpr("id", "7L as family")
    sent = near_copies.blocks_of_families(families).groupBy("pair").count().collect()
    assert sum(r["count"] for r in sent) < 1.05 * 100_000
    assert max(r["count"] for r in sent) < 1.2 * near_copies.FAMILY_BLOCK


def test_odd_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text, 1), (4, text, 2), (4, text, 3), (2, text.upper(), 4)],
                                 "doc_id long, text string, family int")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_copies.near_copy_groups(docs).collect())
    assert got == [(0, None), (2, 2), (4, 2), (4, 2)]
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_estimate_is_corrected_for_chance():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 2**64, 800, dtype=np.uint64)
    sets = [np.concatenate((common[:n], rng.integers(0, 2**64, 800 - n, dtype=np.uint64))) for n in (800, 0, 400, 700)]
    planes = near_copies.pack_planes(near_copies.minima(sets))
    assert np.allclose(near_copies.estimated_similarity(planes[0], planes), [1, 0, 400 / 1200, 700 / 900], atol=0.15)
