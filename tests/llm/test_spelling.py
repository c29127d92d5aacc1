import random
import re
from collections import Counter

import pytest

from terrasift.llm import spelling


def edits(a, b):
    """Whether two words are exactly one edit apart, by trying all of them."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, ratio=5):
    out = {}
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if edits(w, v))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        out[w] = [form, n, len(near), words[form] if form else None]
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w].append(root)
    return {w: tuple(v) for w, v in out.items()}


def result(frame):
    rows = frame.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.n, r.n_near, r.form_n, r.root) for r in rows}


@pytest.mark.parametrize("block", [1000, 3])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, block):
    # Blocks of three words force many cuts, as words with one common beginning do at scale.
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(5)
    words = {}
    for _ in range(120):
        word = rng.choice(["inter", "aaaa", "é", ""]) + "".join(rng.choice("abÀ") for _ in range(rng.randint(1, 7)))
        words[word] = rng.choice([5, 5, 30, 200, 1500, 9000])
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    assert result(spelling.group_variants(frame)) == expected(words)


def test_words_of_texts(spark, made_up_rows):
    texts = [t for _, t in made_up_rows] + ["Strasse STRASSE straße Éclair éclair×÷ " * 5, "x" * 3000 + " " + "y" * 2999]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    wanted = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    found = spelling.count_words(docs, min_letters=4, min_count=2)
    assert {r.word: r.n for r in found.collect()} == wanted
    assert result(spelling.spelling_variants(docs, min_letters=4, min_count=2)) == expected(wanted)


def test_long_texts_are_read_in_slices(monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 4)
    for text in ("", "abcdefgh", "ab cdefgh, i  jklmno é", "      "):
        assert [w for words in spelling._runs(text) for w in words] == re.findall("[A-Za-zÀ-ÿ]+", text)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(empty).count() == 0
    words = spark.createDataFrame([(None, 7), ("lonely", None), ("single", 9)], "word string, n long")
    assert result(spelling.group_variants(words)) == {"single": (None, 9, 0, None, "single")}
