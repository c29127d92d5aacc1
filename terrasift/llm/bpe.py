"""Encoding and decoding texts with a byte-level BPE vocabulary through a table of distinct
words.

Texts are split into words by the vocabulary's pattern. Each distinct word is encoded once
by the tokenizer itself, and the table of words and their ids is stored as sorted hash
arrays. A second read of the texts joins the ids back by position. Decoding joins ids to
the bytes of their pieces, a table bounded by the vocabulary.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasift.llm import mapped_tables as tables
from terrasift.llm.text_arrays import byte_values, flat_texts, prefix_hash, range_hash
from terrasift.llm.token_counts import default_tokenizer

#: The vocabulary's published split pattern: contractions, letters, numbers, other signs, spaces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_BYTES = 1 << 20
#: Words given to the tokenizer together. Its results take about a kilobyte per word until read.
WORDS_AT_ONCE = 10_000
#: Texts decoded together.
ROWS_AT_ONCE = 1_000
Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
_IDS, _DECODED = T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())


class WordEncoder:
    """Splits texts into words and encodes single words as the tokenizer does."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.find_words = regex.compile(SPLIT_PATTERN).findall
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None

    def split(self, text: str) -> list[str]:
        if self.added is None or not self.added.search(text):
            return self.find_words(text)
        # Strings of added tokens are words of their own; what lies between is split alone.
        parts = self.added.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.find_words(part))]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each has."""
        flat, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for lo in range(0, len(words), WORDS_AT_ONCE):
            batch = self.tokenizer.encode_batch(words[lo : lo + WORDS_AT_ONCE], add_special_tokens=False)
            found = [e.ids for e in batch]
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            flat.append(np.fromiter((i for ids in found for i in ids), np.int32, int(counts[-1].sum())))
        return np.concatenate(flat), np.concatenate(counts)

    def piece_bytes(self) -> list[bytes]:
        """The bytes each id stands for."""
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        pieces = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        return [bytes(map(to_byte.get, p)) if all(c in to_byte for c in p) else p.encode() for p in pieces]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each word, of 64 and 32 bits; the first finds it, the second
    confirms it."""
    texts = flat_texts(words)
    keys, check = (range_hash(prefix_hash(byte_values(texts.data, check=c)), texts.offsets[:-1], texts.offsets[1:])
                   for c in (False, True))
    return keys, check.astype(np.uint32)


def _pieces(batch: pa.RecordBatch, column: int) -> Iterator[pa.Array]:
    """The texts of a batch, some megabytes at a time."""
    texts = batch.column(column)
    for lo, piece in flat_texts(texts).pieces(PIECE_BYTES):
        yield texts.slice(lo, len(piece))


def _split_all(encoder: WordEncoder, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words = [encoder.split(t.as_py() or "") for t in texts]
    flat = pa.array([w for found in words for w in found], pa.large_string())
    return flat.dictionary_encode(), np.fromiter(map(len, words), np.int64, len(words))


def word_table(docs: DataFrame, tokenizer_json: str, text_col: str) -> tuple[str, int]:
    """Encode each distinct word of the texts once; returns the table's folder and parts."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    # Distinct words grow about as the square root of the text.
    parts = int(size / 2**20) // 64 + 8 if size < 2**32 else int((size / 2**20) ** 0.5)
    folder = tables.new_folder(docs.sparkSession, "words")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _pieces(batch, 0):
                words = _split_all(_encoder(tokenizer_json), texts)[0].dictionary
                part = tables.part_of(_keys(words)[0], parts)
                order = np.argsort(part, kind="stable")
                cuts = np.append(np.flatnonzero(np.diff(part[order], prepend=-1)), len(order))
                words = words.take(order)
                packed = [_pack(words[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(part[order][cuts[:-1]]), pa.array(packed, pa.binary())],
                                                 ["part", "words"])

    def encode(table: pa.Table) -> pa.Table:
        words = pa.chunked_array([_unpack(w) for w in table["words"]]).unique()
        keys, check = _keys(words)
        order = np.lexsort((check, keys))
        flat, count = _encoder(tokenizer_json).encode(words.take(order).to_pylist())
        part = table["part"][0].as_py()
        # Every worker maps the whole table, so its numbers are as narrow as they can be.
        if len(flat) and flat.max() < 2**16:
            flat = flat.astype(np.uint16)
        tables.save(folder, part, key=keys[order], check=check[order], flat=flat,
                    start=np.concatenate(([0], np.cumsum(count))).astype(np.uint32))
        return pa.table({"words": [len(words)]})

    (docs.select(text_col).mapInArrow(distinct, "part long, words binary")
     .groupBy("part").applyInArrow(encode, "words long").agg(F.sum("words")).collect())
    return folder, parts


def _pack(words: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([words], ["w"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(packed: pa.Scalar) -> pa.Array:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()["w"].combine_chunks()


def _look_up(words: pa.Array, folder: str, parts: int, encoder: WordEncoder):
    """Ids of distinct words: all ids, and where and how many each word has."""
    keys, check = _keys(words)
    order = np.argsort(keys)
    start, count, flat = np.zeros(len(keys), np.int64), np.full(len(keys), -1), []
    total = 0
    for part, among in tables.by_part(keys[order], parts):
        own = order[among]
        at, there = tables.find(tables.array(folder, "key", part), keys[own])
        own, at = own[there], at[there]
        same = tables.array(folder, "check", part)[at] == check[own]
        own, at = own[same], at[same]
        first = tables.array(folder, "start", part)
        count[own] = first[at + 1] - first[at]
        start[own] = total + np.cumsum(count[own]) - count[own]
        flat.append(tables.take_lists(tables.array(folder, "flat", part), first[at], count[own]))
        total += len(flat[-1])
    missing = np.flatnonzero(count < 0)  # words whose hash another word took
    if len(missing):
        ids, n = encoder.encode(words.take(missing).to_pylist())
        flat.append(ids)
        count[missing], start[missing] = n, total + np.cumsum(n) - n
    return np.concatenate([np.zeros(0, np.int32), *flat]), start, count


def _read(tokenizer_path: str | None) -> str:
    with open(tokenizer_path or default_tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _id_joiner(docs: DataFrame, tokenizer_json: str, text_col: str) -> Batches:
    names = docs.columns
    folder, parts = word_table(docs, tokenizer_json, text_col)

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            done = 0
            for texts in _pieces(batch, names.index(text_col)):
                words, per_text = _split_all(encoder, texts)
                flat, start, count = _look_up(words.dictionary, folder, parts, encoder)
                word = words.indices.to_numpy()
                ids = tables.take_lists(flat, start[word], count[word])
                ends = np.concatenate(([0], np.cumsum(count[word])))[np.concatenate(([0], np.cumsum(per_text)))]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                rows = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*names, "ids"])

    return join_ids


def _piece_joiner(tokenizer_json: str, ids_col: str) -> Batches:
    pieces = dict(enumerate(WordEncoder(tokenizer_json).piece_bytes()))

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(lo, ROWS_AT_ONCE) for b in batches for lo in range(0, b.num_rows, ROWS_AT_ONCE)):
            texts = [b"".join([pieces.get(i, b"") for i in ids.values.to_numpy(zero_copy_only=False).tolist()]
                              if ids.is_valid else ()).decode("utf-8", "replace")
                     for ids in batch.column(batch.schema.names.index(ids_col))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return join_pieces


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text") -> DataFrame:
    """Add ``ids``, each text's token ids without begin and end tokens.

    Strings of added tokens inside a text become those tokens, as the tokenizer does by
    default. Null and empty texts have no ids. An input column named ``ids`` is replaced.
    """
    docs = docs.drop("ids")
    return docs.mapInArrow(_id_joiner(docs, _read(tokenizer_path), text_col), T.StructType([*docs.schema, _IDS]))


def decode_ids(encoded: DataFrame, tokenizer_path: str | None = None, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that each list of ids stands for, added tokens included.

    Bytes that aren't UTF-8 become replacement characters; a null list gives an empty text,
    and ids outside the vocabulary give nothing. An input column named ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_piece_joiner(_read(tokenizer_path), ids_col), T.StructType([*encoded.schema, _DECODED]))


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text") -> DataFrame:
    """Replace the texts by ``ids`` and ``decoded``, as ``encode_texts`` and ``decode_ids`` make them.

    One Python worker does both for a task. With one call after the other each task has two, which
    stay with the executor for later jobs and take its memory.
    """
    docs, tokenizer_json = docs.drop("ids", "decoded"), _read(tokenizer_path)
    join_ids, join_pieces = _id_joiner(docs, tokenizer_json, text_col), _piece_joiner(tokenizer_json, "ids")

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return join_pieces(b.drop_columns([text_col]) for b in join_ids(batches))

    return docs.mapInArrow(both, T.StructType([*docs.drop(text_col).schema, _IDS, _DECODED]))
