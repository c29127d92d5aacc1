"""Finding credentials in texts, so that they can be cut before training.

One pass of an Aho-Corasick automaton over a text finds the few places where a credential can
start. Only there are regular expressions tried, anchored to the place, so their cost follows
the hits and not the text. Kinds that carry a checksum count only if it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE_58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

#: Kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "service", "wallet"]
#: Per kind, what a match begins with, in lower case.
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "service": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
    "wallet": ["xprv"],
}
PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                         re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "service": re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]+"),
    "wallet": re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]+"),
}
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24
SERVICE_CHARS, WALLET_CHARS = 40, 111

HEX_MARK = bytes(120 if chr(c) in "0123456789abcdef" else 32 for c in range(256))


def service_checksum_holds(token: str) -> bool:
    """Service tokens end in the CRC-32 of their 30 random characters, as six base-62 digits."""
    value = 0
    for digit in token[-6:]:
        value = value * 62 + BASE_62.index(digit)
    return value == zlib.crc32(token[4:-6].encode())


def wallet_checksum_holds(key: str) -> bool:
    """Extended private keys are base-58 numbers that end in four bytes of a double SHA-256."""
    value = 0
    for digit in key:
        value = value * 58 + BASE_58.index(digit)
    data = value.to_bytes(82, "big") if value < 1 << 656 else b""
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


#: Whether a match is a credential.
HOLDS = {
    "assign": lambda m: len(m[1]) >= MIN_ASSIGNED,
    "access": lambda m: len(m[0]) >= MIN_ACCESS,
    "hex": lambda m: len(m[0]) >= MIN_HEX,
    "service": lambda m: len(m[0]) == SERVICE_CHARS and service_checksum_holds(m[0]),
    "wallet": lambda m: len(m[0]) == WALLET_CHARS and wallet_checksum_holds(m[0]),
}


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _places(text: str) -> Iterator[tuple[str, int]]:
    """Where a credential can start, per kind from left to right."""
    # One byte per character keeps places the same; no keyword has a character that is lost.
    narrow = text.encode("latin-1", "replace")
    for end, (kind, length) in _automaton().iter(narrow.lower().decode("latin-1")):
        yield kind, end + 1 - length
    marks, run = narrow.translate(HEX_MARK), b"x" * MIN_HEX
    at = marks.find(run)
    while at >= 0:
        yield "hex", at
        stop = marks.find(b" ", at)
        at = marks.find(run, stop) if stop >= 0 else -1


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each credential, in code points; those of one kind don't overlap."""
    spans, free = [], dict.fromkeys(KINDS, 0)
    for kind, at in _places(text):
        match = PATTERNS[kind].match(text, at) if at >= free[kind] else None
        if match:
            free[kind] = match.end()
            if HOLDS[kind](match):
                spans.append((kind, at, match.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("stop", T.LongType())]))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: kind, start and stop of each credential in a text, by start.

    Places count code points, and ``stop`` is exclusive. Texts are read whole. Null and empty
    texts have no credentials, repeated rows are each judged alike, and an input column named
    ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    names = docs.columns
    schema = T.StructType([*docs.schema, T.StructField("secrets", SPANS)])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "stop"), s)) for s in secrets_in(t.as_py() or "")]
                     for t in batch.column(names.index(text_col))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, arrow)], [*names, "secrets"])

    return docs.mapInArrow(scan, schema)
