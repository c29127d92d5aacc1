"""Windows of documents that also start in an earlier document, found by exchanging packed
strings.

A window is ``size`` consecutive units (words or bytes) of one text. Its minimiser is the
smallest hash among its grams of ``gram`` units, so equal windows share their minimiser.
Consecutive windows with one minimiser travel as one packed string to the bucket of that
minimiser, where the caller's matcher finds the equal windows.

Documents are dealt into blocks by id and text. A block sends each distinct string once, with the
smallest and largest id that hold it, however often it occurs: a passage found in every
document costs a bucket one string per block. A bucket answers with the runs of windows
that start in an earlier document, and the block applies them to all its occurrences.
Both reads of the documents share one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasift.llm.text_arrays import (
    Texts, Words, byte_values, find_words, hash_words, prefix_hash, range_hash,
    sliding_hash, sliding_min,
)

BLOCK_BYTES = 2 << 20
#: Text per bucket. Its packed strings hold three to five times as many bytes.
BUCKET_BYTES = 2 << 20
#: Text of a block that is hashed at once.
PIECE_BYTES = 256 << 10
#: Packed strings that are matched at once, so that a bucket takes less memory.
MATCHED_BYTES = 1 << 20
#: Low bits that hold a unit's place in its block; a block has fewer than 2**31 bytes.
PLACE = np.uint64(2**31 - 1)
#: Bits of a minimiser that travel with its strings, to tell minimisers of a bucket apart.
TAG_MASK = 0xFFFFFF
LATEST = np.iinfo(np.int64).max
#: Texts, and characters of each, that the compression dictionary is made from.
DICTIONARY_TEXTS, DICTIONARY_CHARS = 1000, 4096
DICTIONARY_BYTES = 110 << 10
BLOCK, BUCKET = "repeat_block", "repeat_bucket"

_PACKED = T.StructType([
    T.StructField(BUCKET, T.LongType()), T.StructField(BLOCK, T.LongType()),
    T.StructField("n", T.IntegerType()), T.StructField("head", T.BinaryType()),
    T.StructField("packed", T.BinaryType()),
])
_FOUND = T.StructType([T.StructField(BLOCK, T.LongType()), T.StructField("runs", T.BinaryType())])
#: As the last window of a run: the last of the string.
WHOLE = -1
_RUN = np.dtype([("string", "<i4"), ("first", "<i4"), ("last", "<i4"), ("earliest", "<i8")])


@dataclass(frozen=True)
class Windows:
    """What a window is made of. ``matcher(texts, low, windows)`` gets the packed strings of
    a bucket and the smallest id of each, and returns for each repeated window the string,
    the window's number in it and the smallest id that holds an equal window."""

    unit: str
    size: int
    gram: int
    matcher: Callable


def units_of(texts: Texts, unit: str) -> Words:
    """Byte ranges of the units of the texts."""
    if unit == "word":
        return find_words(texts)
    # Half the memory of the usual 64 bits, which counts with one unit for each byte.
    at, sizes = np.arange(len(texts.data), dtype=np.int32), np.diff(texts.offsets)
    return Words(at, at + 1, np.repeat(np.arange(len(texts), dtype=np.int32), sizes), sizes)


def unit_hashes(texts: Texts, units: Words, unit: str, check: bool = False) -> np.ndarray:
    return hash_words(texts, units, check=check) if unit == "word" else byte_values(texts.data, check=check)


def whole_windows(units: Words, size: int) -> np.ndarray:
    """For each possible first unit, whether the window ends in the same text."""
    return units.text[size - 1 :] == units.text[: len(units.text) - size + 1]


def _strings(texts: Texts, w: Windows):
    """The block's packed strings: units, first and last window of each, its minimiser and
    the number of its distinct string."""
    units = units_of(texts, w.unit)
    of_text = np.concatenate(([0], np.cumsum(units.per_text)))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for lo, piece in texts.pieces(PIECE_BYTES):  # hashes take many times the memory of their texts
        at, skipped = slice(of_text[lo], of_text[lo + len(piece)]), int(texts.offsets[lo])
        own = Words(units.start[at] - skipped, units.stop[at] - skipped, units.text[at], units.per_text[lo : lo + len(piece)])
        if len(own.start) >= w.size:
            first, last, *hashes = _strings_of_piece(piece, own, w)
            found.append((first + at.start, last + at.start, *hashes))
    first, last, least, hashes = (np.concatenate(part) for part in zip(*found))
    return units, first, last, least, *_distinct(hashes)


def _strings_of_piece(texts: Texts, units: Words, w: Windows) -> tuple[np.ndarray, ...]:
    """First and last window, minimiser and hash of each packed string."""
    prefix = prefix_hash(unit_hashes(texts, units, w.unit))
    grams = sliding_hash(prefix, w.gram)
    # The place of a gram fills the low bits, so the last of equal grams is the minimiser: it
    # depends on the window alone, and no string outgrows two windows, also in periodic text.
    ranked = (grams & ~PLACE) | (PLACE - np.arange(len(grams), dtype=np.uint64))
    place = PLACE - (sliding_min(ranked, w.size - w.gram + 1) & PLACE)
    whole = whole_windows(units, w.size)
    joined = whole[1:] & whole[:-1] & (place[1:] == place[:-1])
    first = np.flatnonzero(whole & ~np.concatenate(([False], joined)))
    last = np.flatnonzero(whole & ~np.concatenate((joined, [False])))
    return first, last, grams[place[first]], range_hash(prefix, first, last + w.size)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First occurrence of each distinct value, in order of occurrence, and the number of
    its value for each occurrence."""
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(hashes, kind="stable")
    new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
    start = np.zeros(len(hashes), np.int64)
    start[order] = np.repeat(order[new], np.diff(np.append(np.flatnonzero(new), len(hashes))))
    is_first = start == np.arange(len(hashes))
    return np.flatnonzero(is_first), (np.cumsum(is_first) - 1)[start]


def _ids(table: pa.Table, id_col: str) -> np.ndarray:
    return table[id_col].cast(pa.int64()).fill_null(LATEST).to_numpy()


def _in_order(table: pa.Table, id_col: str, text_col: str) -> tuple[pa.Table, np.ndarray]:
    """The rows by id, those that share one by text: strings are numbered in this order, which
    must not depend on the order of arrival."""
    ids = _ids(table, id_col)
    order = pc.sort_indices(pa.table({"id": ids, "text": table[text_col]}),
                            sort_keys=[("id", "ascending"), ("text", "ascending")]).to_numpy()
    return table.take(order), ids[order]


def in_blocks(docs: DataFrame, blocks: int, id_col: str, text_col: str) -> DataFrame:
    """Deal the documents into blocks. Rows without an id, or with the same one, spread by their
    text, and copies of one such row by the partition they come from."""
    key = F.xxhash64(id_col, text_col, F.spark_partition_id())
    return docs.withColumn(BLOCK, F.pmod(key, F.lit(blocks)))


def _dictionary(docs: DataFrame, text_col: str) -> bytes:
    """A compression dictionary from some of the texts. The more blocks there are, the shorter
    is what one sends to a bucket, and short pieces compress badly alone. Which texts it comes
    from changes only the size of the pieces."""
    some = docs.where(F.length(text_col) > 0).select(F.substring(text_col, 1, DICTIONARY_CHARS)).limit(DICTIONARY_TEXTS)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[0].encode() for r in some.collect()], k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # too few or too similar texts
        return b""


def _with_dictionary(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _compressed(docs: DataFrame, text_col: str, dictionary: bytes) -> DataFrame:
    """The documents with their texts compressed, as both reads of the blocks get them."""
    names = docs.columns

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor(level=3, **_with_dictionary(dictionary))
        for batch in batches:
            texts = batch.column(names.index(text_col)).cast(pa.large_binary())
            packed = pa.array([codec.compress(t.as_buffer()) if t.is_valid else None for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([packed if n == text_col else c for n, c in zip(names, batch.columns)], names)

    return docs.mapInArrow(compress, T.StructType(
        [T.StructField(text_col, T.BinaryType()) if f.name == text_col else f for f in docs.schema]))


def _texts(table: pa.Table, text_col: str, dictionary: bytes) -> Texts:
    codec = zstandard.ZstdDecompressor(**_with_dictionary(dictionary))
    texts = [codec.decompress(t) if t else b"" for t in table[text_col].to_pylist()]
    return Texts(np.frombuffer(b"".join(texts), np.uint8),
                 np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64))))


def _pack_head(head: np.ndarray, tag: np.ndarray) -> bytes:
    """Numbers and ids ascend within a bucket, so their steps are small. Bytes of equal weight
    lie together, which leaves long runs of zeros."""
    head = head.copy()
    for row in (0, 2):
        head[row, 1:] -= head[row, :-1].copy()
    return (head.view(np.uint8).reshape(4, -1, 8).transpose(0, 2, 1).tobytes()
            + tag.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack_head(raw: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(raw, np.uint8)
    head = planes[: 32 * n].reshape(4, 8, n).transpose(0, 2, 1).copy().view(np.int64)[..., 0]
    for row in (0, 2):
        head[row] = np.cumsum(head[row])
    return head, planes[32 * n :].reshape(4, n).T.copy().view(np.uint32)[:, 0]


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _packer(w: Windows, id_col: str, text_col: str, buckets: int, dictionary: bytes):
    def pack(table: pa.Table) -> pa.Table:
        plain = zstandard.ZstdCompressor(level=3)
        codec = zstandard.ZstdCompressor(level=6, **_with_dictionary(dictionary))
        block = table[BLOCK][0].as_py()
        table, ids = _in_order(table, id_col, text_col)
        texts = _texts(table, text_col, dictionary)
        units, first, last, least, example, number = _strings(texts, w)
        rows: dict[str, list] = {f.name: [] for f in _PACKED}
        if len(example):
            start, stop = units.start[first[example]], units.stop[last[example] + w.size - 1]
            holder = ids[units.text[first]]
            low = holder[example]  # ids ascend, so the first occurrence has the smallest
            high = np.zeros_like(low)
            high[number] = holder
            rest, to = np.divmod(least[example], np.uint64(buckets))
            to, tag = to.astype(np.int64), rest.astype(np.uint32) & np.uint32(TAG_MASK)
            order = np.argsort(to, kind="stable")
            data = texts.data.tobytes()
            parts = [data[a:b] for a, b in zip(start[order].tolist(), stop[order].tolist())]
            head = np.stack([order, stop[order] - start[order], low[order], (high - low)[order]])
            to, tag = to[order], tag[order]
            cuts = np.flatnonzero(np.diff(to, prepend=-1)).tolist() + [len(to)]
            for a, b in zip(cuts, cuts[1:]):
                row = (to[a], block, b - a, plain.compress(_pack_head(head[:, a:b], tag[a:b])),
                       codec.compress(b"".join(parts[a:b])))
                for name, value in zip(rows, row):
                    rows[name].append(value)
        return pa.table(rows, schema=pa.schema([
            (BUCKET, pa.int64()), (BLOCK, pa.int64()), ("n", pa.int32()), ("head", pa.binary()),
            ("packed", pa.binary())]))

    return pack


def _unpack(table: pa.Table, dictionary: bytes):
    """The bucket's strings that can hold a repeat: bytes, number, smallest and largest id, row and
    tag of each."""
    plain, codec = zstandard.ZstdDecompressor(), zstandard.ZstdDecompressor(**_with_dictionary(dictionary))
    heads, tags, strings = [], [], []
    for n, head, packed in zip(*(table[c].to_pylist() for c in ("n", "head", "packed"))):
        head, tag = _unpack_head(plain.decompress(head), n)
        heads.append(head)
        tags.append(tag)
        strings.append(codec.decompress(packed))
    # A minimiser that came with one string of one document holds no repeat.
    tags = np.concatenate(tags)
    shared, kept = repeated(tags), []
    found, row, at = [], [], 0
    for i, (head, raw) in enumerate(zip(heads, strings)):
        keep = np.flatnonzero(shared[at : at + head.shape[1]] | (head[3] > 0))
        stop = np.cumsum(head[1])[keep]
        found += [raw[a:b] for a, b in zip((stop - head[1, keep]).tolist(), stop.tolist())]
        row.append(np.full(len(keep), i))
        kept.append(tags[at + keep])
        at += head.shape[1]
        heads[i] = head[:, keep]
    number, _, low, spread = np.concatenate(heads, axis=1)
    return found, number, low, low + spread, np.concatenate(row), np.concatenate(kept)


def _by_tag(strings: list[bytes], tag: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the strings in groups of about ``MATCHED_BYTES``. Equal windows share their
    minimiser, so strings with one tag stay together and groups have no repeat in common."""
    order = np.argsort(tag, kind="stable")
    ends = np.cumsum([len(strings[i]) for i in order])
    first = np.flatnonzero(np.diff(tag[order].astype(np.int64), prepend=-1))
    group = np.concatenate(([0], ends))[first] // MATCHED_BYTES
    yield from np.split(order, first[1:][np.diff(group) > 0])


def _per_key(keys: np.ndarray, wanted: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pair each wanted key with all its places in ``keys`` (numbers below ``size``)."""
    by_key = np.argsort(keys, kind="stable")
    count = np.bincount(keys, minlength=size)
    times = count[wanted]
    which = np.repeat(np.arange(len(wanted)), times)
    within = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
    return which, by_key[(np.cumsum(count) - count)[wanted[which]] + within]


def _runs(string: np.ndarray, window: np.ndarray, earliest: np.ndarray) -> np.ndarray:
    """Join consecutive windows of a string that have the same earliest id."""
    order = np.lexsort((window, string))
    string, window, earliest = string[order], window[order], earliest[order]
    new = (np.diff(string) != 0) | (np.diff(window) != 1) | (np.diff(earliest) != 0)
    first = np.flatnonzero(np.concatenate(([True], new))) if len(string) else np.zeros(0, np.int64)
    runs = np.zeros(len(first), _RUN)
    runs["string"], runs["first"], runs["earliest"] = string[first], window[first], earliest[first]
    runs["last"] = window[np.append(first[1:], len(string)) - 1] if len(first) else 0
    return runs


def _finder(w: Windows, dictionary: bytes):
    def match(strings: list[bytes], low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of windows that start earlier than in some holder of a string, and that string."""
        # Copies of one string count once; all its windows start where its first copy does.
        seen: dict[bytes, int] = {}
        copy_of = np.array([seen.setdefault(s, len(seen)) for s in strings], np.int64)
        first_id = np.full(len(seen), LATEST)
        np.minimum.at(first_id, copy_of, low)
        texts = Texts(np.frombuffer(b"".join(seen), np.uint8),
                      np.concatenate(([0], np.cumsum([len(s) for s in seen], dtype=np.int64))))
        whole = np.zeros(len(seen), _RUN)
        whole["string"], whole["last"], whole["earliest"] = np.arange(len(seen)), WHOLE, first_id
        string, window, earliest = w.matcher(texts, first_id, w)
        lower = earliest < first_id[string]
        runs = np.concatenate((whole, _runs(string[lower], window[lower], earliest[lower])))
        run, copy = _per_key(copy_of, runs["string"], len(seen))
        useful = runs["earliest"][run] < high[copy]
        return runs[run[useful]], copy[useful]

    def find(table: pa.Table) -> pa.Table:
        strings, number, low, high, row, tag = _unpack(table, dictionary)
        found = []
        for at in _by_tag(strings, tag):
            runs, copy = match([strings[i] for i in at], low[at], high[at])
            runs["string"] = number[at[copy]]
            found.append((runs, row[at[copy]]))
        runs, row = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(row, kind="stable")
        runs, row = runs[order], row[order]
        cuts = np.append(np.flatnonzero(np.diff(row, prepend=-1)), len(row))
        blocks = table[BLOCK].to_numpy()
        return pa.table({BLOCK: pa.array(blocks[row[cuts[:-1]]], pa.int64()),
                         "runs": pa.array([runs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    return find


def _covered(texts: Texts, ids: np.ndarray, runs: np.ndarray, w: Windows) -> tuple[Words, np.ndarray]:
    """Which units lie in a window that starts in a document with a smaller id."""
    units, first, last, _, example, number = _strings(texts, w)
    change = np.zeros(len(units.start) + 1, np.int64)
    if len(runs):
        run, at = _per_key(number, runs["string"], len(example))
        later = ids[units.text[first[at]]] > runs["earliest"][run]
        runs, at = runs[run[later]], at[later]
        stop = np.where(runs["last"] == WHOLE, last[at], first[at] + runs["last"])
        np.add.at(change, first[at] + runs["first"], 1)
        np.add.at(change, stop + w.size, -1)
    return units, np.cumsum(change[:-1]) > 0


def _cutter(w: Windows, id_col: str, text_col: str, result: list[str], dictionary: bytes):
    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        table, ids = _in_order(table, id_col, text_col)
        texts = _texts(table, text_col, dictionary)
        runs = np.frombuffer(b"".join(found["runs"].to_pylist()), _RUN)
        units, removed = _covered(texts, ids, runs, w)
        ends = np.cumsum(units.per_text)
        total = np.concatenate(([0], np.cumsum(removed)))
        opens = removed & ~np.concatenate(([False], removed[:-1]))
        begins = (ends - units.per_text)[units.per_text > 0]
        opens[begins] = removed[begins]
        spans = np.concatenate(([0], np.cumsum(opens)))
        data = texts.data.tobytes()
        kept = []
        for a, b in zip((ends - units.per_text).tolist(), ends.tolist()):
            keep = ~removed[a:b]
            if w.unit == "word":
                s, e = units.start[a:b][keep].tolist(), units.stop[a:b][keep].tolist()
                kept.append(b" ".join([data[i:j] for i, j in zip(s, e)]))
            else:
                kept.append(data[a:b] if keep.all() else texts.data[a:b][keep].tobytes())
        new = (pa.array(units.per_text), pa.array(total[ends] - total[ends - units.per_text]),
               pa.array(spans[ends] - spans[ends - units.per_text]), pa.array(kept, pa.binary()))
        table = table.drop_columns([text_col, BLOCK])
        for name, values in zip(result, new):
            table = table.append_column(name, values)
        return table

    return cut


def drop_repeats(docs: DataFrame, w: Windows, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the units covered by a window that also starts in a document with a smaller id.

    Windows are judged on the input, not on what is left. Returns the input's columns
    without the text, plus ``n_units``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept`` (UTF-8 bytes; words joined by one space). Input columns with these names
    are replaced. A null text counts as empty, a null id as later than every other id;
    rows that share an id never remove each other's text.
    """
    result = ["n_units", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*result)
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    blocks, buckets = size // BLOCK_BYTES + 1, size // BUCKET_BYTES + 1
    dictionary = _dictionary(docs, text_col)
    docs = _compressed(in_blocks(docs, blocks, id_col, text_col), text_col, dictionary)
    found = (docs.groupBy(BLOCK).applyInArrow(_packer(w, id_col, text_col, buckets, dictionary), _PACKED)
             .groupBy(BUCKET).applyInArrow(_finder(w, dictionary), _FOUND))
    schema = T.StructType([f for f in docs.schema if f.name not in (text_col, BLOCK)]
                          + [T.StructField(n, T.LongType()) for n in result[:3]]
                          + [T.StructField("kept", T.BinaryType())])
    return (docs.groupBy(BLOCK).cogroup(found.groupBy(BLOCK))
            .applyInArrow(_cutter(w, id_col, text_col, result, dictionary), schema))
