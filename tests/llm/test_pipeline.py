"""The stages on made-up documents: what each is there for takes effect, and odd rows pass."""

from __future__ import annotations

import random

from tests.llm.conftest import invented

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(8)
    clean = [invented(rng, 120) for _ in range(40)]
    passage = invented(rng, 30)
    texts = [*clean, clean[0], clean[1] + " more", passage + invented(rng, 90), passage + invented(rng, 90)]
    junk = ["buy now " * 80, "", None, "#$% " * 90]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["s1", "s2"]), len(t or "")) for i, t in enumerate(texts + junk)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = after.checkpoint()
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, single, cut, mixed = kept
    assert set(good) == set(range(44))
    assert set(single) == set(range(44)) - {40, 41}
    assert set(cut) == set(single) and passage.strip() in cut[42] and passage[:50] not in cut[43]
    assert 0.6 * len(cut) < len(mixed) < len(cut) and mixed.items() <= cut.items()
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in encoded} == mixed and all(len(r.ids) == r.n_tokens > 0 for r in encoded)


def test_further_columns_come_through(spark):
    """Columns named like those that the stages work with keep their values."""
    rng = random.Random(9)
    names = ["domain", "quality", "kept", "n_words", "component_id", "n_removed", "budget"]
    rows = [(i, invented(rng, 150), "en", "s", 900, *(f"{name} {i}" for name in names)) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{name} string" for name in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "").collect()
        assert out and all(r[name] == f"{name} {r.doc_id}" for r in out for name in names)
    last = corpus_pipeline.STAGES[-1][1](spark, docs.withColumnsRenamed({"kept": "ids", "quality": "n_tokens"}), "")
    assert last.columns.count("ids") == last.columns.count("n_tokens") == 1
    assert all(len(r.ids) == r.n_tokens > 0 and r.domain == f"domain {r.doc_id}" for r in last.collect())
