"""Counting tokens of a piece vocabulary without encoding whole texts.

No piece of such a vocabulary continues past a space mark, so merges never cross the start
of a word and the count of a text is the sum over its words, each with the spaces before
it. Loading the vocabulary proves this, and finds which of its strings encode alone as one
token: words among those count directly, and only the rest are merged, once per task while
they stay in the table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE_MARK = "▁"
WORD_WITH_SPACES = re.compile(" +[^ ]*")
#: Merged words that a task keeps at a time; beyond it the table starts anew.
KEPT_WORDS = 500_000


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenCounts(dict):
    """Tokens per word, as it stands after one space. Missing words are merged."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        self.splits = not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in pieces)
        words = [p[1:] for p in pieces if p[:1] == SPACE_MARK and len(p) > 1 and SPACE_MARK not in p[1:]]
        self.whole = {w: 1 for w, ids in zip(words, self.encoder.encode(words, num_threads=1)) if len(ids) == 1}
        self.update(self.whole)

    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_WORDS + len(self.whole):
            self.clear()
            self.update(self.whole)
        self[word] = n = len(self.encoder.encode(word))
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self.splits:
            return len(self.encoder.encode(text))
        text = text.replace(SPACE_MARK, " ")
        if text[0] != " " and text[-1] != " " and "  " not in text:
            return sum(map(self.__getitem__, text.split(" ")))
        # The encoder puts one space before a text; here each word keeps all of its own.
        return sum(self[w[1:]] if w[1:2] != " " and len(w) > 1 else len(self.encoder.encode(w[1:])) if len(w) > 1
                   else self.lone_space for w in WORD_WITH_SPACES.findall(" " + text))

    @property
    def lone_space(self) -> int:
        """Tokens of one space that no word follows."""
        return len(self.encoder.encode("a ")) - len(self.encoder.encode("a"))


@lru_cache(maxsize=1)
def _counts(model: bytes) -> TokenCounts:
    return TokenCounts(model)


def count_tokens(docs: DataFrame, model_path: str | None = None, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the tokens of each text without begin and end tokens.

    The model file is read once by the driver and sent along with the code. Null and empty
    texts have no tokens. An input column named ``n_tokens`` is replaced.
    """
    with open(model_path or default_tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = docs.drop("n_tokens")
    names = docs.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(model)
        for batch in batches:
            texts = batch.column(names.index(text_col))
            tokens = [counts.count(t.as_py() or "") for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64())], [*names, "n_tokens"])

    return docs.mapInArrow(count, T.StructType([*docs.schema, T.StructField("n_tokens", T.LongType())]))

