"""One local Spark session for the corpus tests, and small documents the tests make up."""

from __future__ import annotations

import random

import pytest

from terrasift.session import build_session

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "é", "ش", "the") for b in ("", "n", "ra", "sol", "ß")]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="corpus-tests")
    yield session
    session.stop()


def invented(rng: random.Random, n: int) -> str:
    """``n`` made-up words with uneven white space between them."""
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", " \t"]) for _ in range(n))


@pytest.fixture(scope="session")
def made_up_rows():
    """Made-up documents: copies, edited copies, shared passages, periodic, odd and null texts."""
    rng = random.Random(11)
    base = [invented(rng, rng.randint(3, 160)) for _ in range(30)]
    passage = invented(rng, 40)
    texts = list(base)
    for i in range(25):
        words = rng.choice(base).split(" ")
        words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts += [rng.choice(base), " ".join(words), invented(rng, 20) + passage + invented(rng, rng.randint(0, 30))]
    texts += ["", None, " ", "\n\n", "a" * 400, "a" * 170, "la " * 90, "la " * 40, "x", "   " * 30, None]
    rng.shuffle(texts)
    ids = rng.sample(range(-50, 5000), len(texts))
    return list(zip(ids, texts))
