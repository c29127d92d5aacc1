"""Nearest codes against Hamming distances to all rows."""

from __future__ import annotations

import random

import pytest

from terrasift.llm.code_search import nearest_codes, sign_codes


@pytest.mark.parametrize("n,k", [(400, 10), (7, 10), (60, 3)])
def test_matches_all_distances(spark, n, k):
    rng = random.Random(n)
    centres = [rng.getrandbits(64) for _ in range(6)]

    def near():
        return rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3)))

    codes = {i: (near() if i % 3 else centres[0]) % 2**64 for i in range(n)}
    codes |= {n + i: rng.getrandbits(64) for i in range(n // 10)}
    signed = [(i, c - 2**64 if c >= 2**63 else c) for i, c in codes.items()]
    rows = spark.createDataFrame([*signed, *signed[:5], (None, 3), (10**6, None)], "id long, code long")
    got = {}
    for r in nearest_codes(rows, rows.where("id % 5 = 0 and id < 1000"), k).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.distance, r.neighbour_id))
    for q in (i for i in codes if i % 5 == 0):
        wanted = sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:k]
        assert sorted(got[q]) == [(r + 1, d, i) for r, (d, i) in enumerate(wanted)]


def test_codes_from_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0] + [-1.0] * 63), (2, [0.5] * 70), (3, None), (4, [-1.0, 2.0])],
                                 "id long, embedding array<float>")
    got = {r.id: r.code for r in sign_codes(rows).collect()}
    assert got == {1: -(2**63), 2: -1, 3: 0, 4: 2**62}
    assert nearest_codes(sign_codes(rows).limit(0), sign_codes(rows).limit(0)).count() == 0
