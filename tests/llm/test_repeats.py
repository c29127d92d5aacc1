"""Repeated windows of words and bytes against a brute-force search."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import zstandard

from terrasift.llm import repeats
from terrasift.llm.suffix_repeats import SuffixOrder, drop_repeated_strings, match_suffixes
from terrasift.llm.word_repeats import drop_repeated_passages, match_sorted


def brute_force(rows, size, unit):
    split = (lambda t: re.findall(rb"[^\x20\x09-\x0D]+", t)) if unit == "word" else (lambda t: [t[i:i + 1] for i in range(len(t))])
    units = {i: split((t or "").encode()) for i, t in rows}
    earliest = {}
    for i in sorted(units):
        for k in range(len(units[i]) - size + 1):
            earliest.setdefault(tuple(units[i][k:k + size]), i)
    out = {}
    for i, u in units.items():
        gone = [False] * len(u)
        for k in range(len(u) - size + 1):
            if earliest[tuple(u[k:k + size])] < i:
                gone[k:k + size] = [True] * size
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = (b" " if unit == "word" else b"").join(x for x, g in zip(u, gone) if not g)
        out[i] = (len(u), sum(gone), spans, kept)
    return out


@pytest.mark.parametrize("unit,size,run", [("word", 13, drop_repeated_passages), ("byte", 50, drop_repeated_strings),
                                           ("word", 2, drop_repeated_passages), ("byte", 9, drop_repeated_strings)])
def test_matches_brute_force(spark, made_up_rows, monkeypatch, unit, size, run):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 5000)
    docs = spark.createDataFrame(made_up_rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in run(docs, size).collect()}
    assert got == brute_force(made_up_rows, size, unit)


def test_odd_rows_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text, 1, None), (5, text, 2, "a"), (5, text, 3, "b"), (9, text, 4, None)],
                                 "doc_id long, text string, kept int, block string")
    got = sorted((r.doc_id or 99, r.n_removed, r.block or "") for r in drop_repeated_passages(docs).collect())
    assert got == [(5, 0, "a"), (5, 0, "b"), (9, 20, ""), (99, 20, "")]
    assert drop_repeated_strings(docs.limit(0)).count() == 0


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_that_share_an_id_spread_over_blocks(spark, doc_id):
    docs = spark.createDataFrame([(doc_id, f"text {i}") for i in range(400)], "doc_id long, text string")
    sizes = [r["count"] for r in repeats.in_blocks(docs, 8, "doc_id", "text").groupBy(repeats.BLOCK).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 100
    copies = docs.withColumn("text", docs.doc_id.cast("string")).repartition(40)
    assert repeats.in_blocks(copies, 8, "doc_id", "text").select(repeats.BLOCK).distinct().count() > 3


def test_order_of_arrival_does_not_matter():
    """Rows without an id reach the two reads of a block in different orders."""
    w = repeats.Windows("word", 3, 2, match_sorted)
    texts = ["a b c d e", "p q r s t", "u v w x y z", "k l m n"]
    codec = repeats.zstandard.ZstdCompressor()

    def block(number, doc_id, texts):
        return pa.table({"doc_id": pa.array([doc_id] * len(texts), pa.int64()),
                         "text": pa.array([codec.compress(t.encode()) for t in texts], pa.binary()),
                         repeats.BLOCK: pa.array([number] * len(texts), pa.int64())})

    pack = repeats._packer(w, "doc_id", "text", 1, b"")
    found = repeats._finder(w, b"")(pa.concat_tables([pack(block(0, 1, texts[:1])), pack(block(1, None, texts))]))
    found = found.filter(pc.equal(found[repeats.BLOCK], 1))
    cut = repeats._cutter(w, "doc_id", "text", ["n_units", "n_removed", "n_spans", "kept"], b"")
    for arrived in (texts, texts[::-1]):
        assert sorted(cut(block(1, None, arrived), found)["kept"].to_pylist()) == [b"", *(t.encode() for t in sorted(texts[1:]))]


def test_suffix_order():
    data = np.frombuffer(b"abracadabra abracadabra banana" * 3, np.uint8)
    at = np.arange(len(data) - 12)
    got = SuffixOrder(data, 12).mergesort(at)
    raw = data.tobytes()
    assert got.tolist() == sorted(at.tolist(), key=lambda i: (raw[i:i + 12], i))


@pytest.mark.parametrize("w", [repeats.Windows("byte", 50, 10, match_suffixes),
                               repeats.Windows("word", 13, 4, match_sorted)])
def test_work_in_pieces_changes_nothing(monkeypatch, made_up_rows, w):
    codec = zstandard.ZstdCompressor()
    rows = pa.table({"doc_id": [i for i, _ in made_up_rows], repeats.BLOCK: [0] * len(made_up_rows),
                     "text": pa.array([None if t is None else codec.compress(t.encode()) for _, t in made_up_rows], pa.binary())})

    def runs(piece_bytes, matched_bytes):
        monkeypatch.setattr(repeats, "PIECE_BYTES", piece_bytes)
        monkeypatch.setattr(repeats, "MATCHED_BYTES", matched_bytes)
        found = repeats._finder(w, b"")(repeats._packer(w, "doc_id", "text", 1, b"")(rows))
        return sorted(np.frombuffer(b"".join(found["runs"].to_pylist()), repeats._RUN).tolist())

    whole = runs(1 << 30, 1 << 30)
    assert whole and runs(300, 200) == whole
