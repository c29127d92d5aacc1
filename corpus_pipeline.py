"""Preparing a table of documents for training a language model, stage by stage.

Each stage takes the documents that the stage before it kept, with the columns of
``documents``, and returns the same columns; the last one adds the token ids. Further columns of
any name come through unchanged, but for the two that the last stage adds. Rows without an id are
judged like others, and repeated rows each count: the near-copy stage drops rows whose id is not
the smallest of their group, so rows that repeat with one id stay together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm import bpe, near_copies, quality_rules, source_mix, suffix_repeats
from terrasift.llm.queries import MIX_WEIGHTS, documents, with_domain
from terrasift.session import require_checkpoint_dir

#: Tokens of the mixture, as a share of those that reach the stage. Below 1 the weights decide
#: which sources give way.
MIX_SHARE = 0.8

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_further_columns(stage: Stage) -> Stage:
    """Rename further columns while a stage runs, so that none is taken for one of its own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        further = {c: f"further {c}" for c in docs.columns if c not in COLUMNS}
        kept = stage(spark, docs.withColumnsRenamed(further), data_dir)
        return kept.withColumnsRenamed({new: old for old, new in further.items()})

    return run_stage


@_with_further_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the voting quality rules reject, null and empty texts among them."""
    return quality_rules.judge(docs).where("kept").select(docs.columns)


@_with_further_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies. Texts without words are
    copies of nothing and stay."""
    copies = near_copies.near_copy_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


@_with_further_columns
def remove_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 50 bytes that an earlier document holds. What a cut leaves of a character
    of several bytes goes too, and so do replacement characters. Null becomes an empty text."""
    kept = suffix_repeats.drop_repeated_strings(docs)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    return kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@_with_further_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources meet their target weights. Each
    is read once at most: repeats would undo the stages before."""
    levels = ["domain", "lang", "source"]
    return source_mix.mix_sources(with_domain(docs), levels, MIX_WEIGHTS, MIX_SHARE).select(docs.columns)


def encode_as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids and their number; ``text`` is what the ids decode to. Null and
    empty texts have no ids. Input columns named ``ids``, ``n_tokens`` or ``decoded`` are replaced or dropped."""
    docs = docs.drop("ids", "n_tokens", "decoded")
    return (bpe.encode_and_decode(docs).withColumnRenamed("decoded", "text").withColumn("n_tokens", F.size("ids"))
            .select(*docs.columns, "ids", "n_tokens"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-copies", keep_one_of_near_copies),
    ("repeated strings", remove_repeated_strings),
    ("source mixture", mix_to_weights),
    ("token ids", encode_as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each keeps beside the checkpoints."""
    folder = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, data_dir)
    for i, (_, stage) in enumerate(STAGES):
        if i:
            docs.write.parquet(f"{folder}/{i}")
            docs = spark.read.parquet(f"{folder}/{i}")
        docs = stage(spark, docs, data_dir)
    return docs
