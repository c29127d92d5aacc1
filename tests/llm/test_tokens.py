"""Token counts and ids against the tokenizer libraries, and the decoding round trip."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import encode_as_tokens
from terrasift.llm import bpe, token_counts

# Made-up fragments that meet the edges of words, spaces, special strings and bytes.
FRAGMENTS = [" ", "  ", "a", "the", "▁", "\n", "\n\n", "\t", "é", "<s>", "<unk>", "<|endoftext|>", "ﬁ", "12", "!?",
             "你好", "\x00", "don't", "'ll", "　", " ", "x" * 300, "🙂", "\r\n", "٣"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(0, 12))) for _ in range(600)]
    return [*made, *made[:50], None, ""]


def test_counts_match_the_library(spark, texts):
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_tokenizer("piece_bpe_32k.model"))
    docs = spark.createDataFrame(list(enumerate(texts)), "n_tokens long, text string").withColumnRenamed("n_tokens", "i")
    got = {r.i: r.n_tokens for r in token_counts.count_tokens(docs).collect()}
    assert got == {i: len(encoder.encode(t or "")) for i, t in enumerate(texts)}


def test_ids_match_the_library_and_decode(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_counts.default_tokenizer("byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "i long, text string").repartition(3)
    got = {r.i: r for r in bpe.decode_ids(bpe.encode_texts(docs)).collect()}
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        assert got[i].ids == ids, repr(t)
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False) == (t or "")
    assert bpe.encode_texts(docs.limit(0)).count() == 0


def test_one_worker_encodes_and_decodes(spark, texts, capsys):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "i long, text string, decoded string").repartition(3)
    both = bpe.encode_and_decode(docs)
    assert both.columns == ["i", "ids", "decoded"]
    apart = bpe.decode_ids(bpe.encode_texts(docs).drop("text"))
    assert sorted(both.collect()) == sorted(apart.select("i", "ids", "decoded").collect())
    encode_as_tokens(spark, docs.drop("decoded"), "").explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_odd_id_lists_decode(spark):
    lists = spark.createDataFrame([(1, [15496, 999999]), (2, None), (3, []), (4, [127])], "i int, ids array<int>")
    got = {r.i: r.decoded for r in bpe.decode_ids(lists).collect()}
    assert got[1] == "Hello" and got[2] == got[3] == "" and len(got[4]) == 1
