"""Measures against plain Python, and verdicts against labels that played no part."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from terrasift.llm import queries, quality_classifier
from terrasift.llm.quality_rules import judge
from terrasift.llm.text_arrays import flat_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeats = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeats))


def test_measures(spark, made_up_rows):
    # Made-up texts; lines repeat, end without a break, or hold white space alone.
    odd = ["a b\na b\n\n \na b", "a b\na b ", "\n\n", "x\n", "x\nx", "# * <a> |\n# * <a> |\r\n# * <a> |", "é é é é é\né", "a\n"]
    rows = made_up_rows + [(10_000 + i, t) for i, t in enumerate(odd)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, quality int")
    got = {r.doc_id: r for r in judge(docs).collect()}
    for i, text in rows:
        r, wanted = got[i], counted(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == wanted, text
        assert r.base_failed == (wanted[0] < 50 or 100 * wanted[4] > 50 * wanted[0])
        assert not (r.base_failed and r.kept) and 0 <= r.quality <= 1
    assert judge(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return queries.documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")


def test_rules_agree_with_labels(labelled):
    docs, labels = labelled
    judged = judge(docs).where("not base_failed").select("doc_id", "kept").join(labels, "doc_id")
    right = judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_classifier_on_held_out_labels(labelled):
    docs, labels = labelled
    labels = labels.withColumn("good", F.expr("quality = 1 and toxic = 0"))
    scored = quality_classifier.classify(docs, labels.where("doc_id % 5 != 0"), sample_rows=3000).select("doc_id", "kept")
    held_out = scored.join(labels.where("doc_id % 5 = 0"), "doc_id")
    rates = {r.good: r.kept for r in held_out.groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[True] > 0.95 and rates[False] < 0.35


def test_classifier_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 3), (2, "", "x", 4), (None, "a b", "y", 5)], "doc_id long, text string, lang string, page int")
    none = spark.createDataFrame([], "doc_id long, good boolean")
    assert [r.quality for r in quality_classifier.classify(docs, none).collect()] == [0.5] * 3
    assert quality_classifier.classify(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("doc_id", [None, 0])
def test_rows_that_share_an_id_do_not_fill_the_sample(spark, monkeypatch, doc_id):
    fitted_on, fit = [], quality_classifier.View.fit
    monkeypatch.setattr(quality_classifier.View, "fit", lambda flat, count, *more: fitted_on.append(len(count)) or fit(flat, count, *more))
    rows = [(doc_id, f"text {i}") for i in range(2000)] + [(doc_id, None)] * 1000
    labels = spark.createDataFrame([(0, True), (1, False)], "doc_id long, good boolean")
    quality_classifier.fit(spark.createDataFrame(rows, "doc_id long, text string"), labels, sample_rows=20)
    assert max(fitted_on) < 100


def test_views_learn_from_every_document_the_other_is_sure_of(spark):
    # Made-up texts. One view is sure that those with "awful" are bad, the other that all are good.
    texts = [f"word{i % 7} {'awful' if i % 3 == 0 else 'fine'}" for i in range(900)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    flat, count = quality_classifier.text_features(flat_texts(pa.array(texts)))
    of = np.split(flat, np.cumsum(count)[:-1])
    weights = np.zeros(quality_classifier.TEXT_BUCKETS)
    weights[np.setdiff1d(of[0], of[7])] = -9.0
    words, page = quality_classifier.View(weights), quality_classifier.View(np.zeros(quality_classifier.PAGE_BUCKETS), 9.0)
    by_page, by_words = quality_classifier.count_sure(docs, [words, page])
    assert by_page[:, -1].tolist() == [0, 902] and by_words[:, -1].tolist() == [300, 0]
    assert (by_page[1, :-1] == np.bincount(flat, minlength=quality_classifier.TEXT_BUCKETS)).all()


def test_forms_of_a_word_share_features():
    # Made-up words with a common beginning.
    flat, count = quality_classifier.text_features(flat_texts(pa.array(["morkalo", "morkater", "lomi"])))
    one, two, other = (set(part.tolist()) for part in np.split(flat, np.cumsum(count)[:-1]))
    assert one & two and not one & other


def test_toxic_documents_are_caught_in_each_language(spark):
    """Made-up languages: toxic texts hold words with one beginning, each form too rare to count alone."""
    rng = random.Random(6)
    letters, rows = "abdefgiklmnoprstuv", []
    for lang in ("aa", "bb", "cc", "dd"):
        words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(400)]
        stems = ["".join(rng.choices(letters, k=6)) for _ in range(3)]
        for i in range(500):
            text, toxic = rng.choices(words, k=rng.randint(60, 200)), i % 4 == 0
            for _ in range(4 if toxic else 0):
                text[rng.randrange(len(text))] = rng.choice(stems) + "".join(rng.choices(letters, k=4))
            rows.append((len(rows), " ".join(text), lang, not toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")
    scored = quality_classifier.classify(table.drop("good"), table.select("doc_id", "good").where("doc_id % 5 != 0"))
    held_out = scored.select("doc_id", "lang", "kept").join(table.select("doc_id", "good").where("doc_id % 5 = 0"), "doc_id")
    right = {(r.lang, r.good): r.right for r in held_out.groupBy("lang", "good").agg(
        F.avg((F.col("kept") == F.col("good")).cast("int")).alias("right")).collect()}
    assert len(right) == 8 and min(right.values()) > 0.75, right
