"""Replies of a site-ranking service parsed into ranked site rows.

A reply is valid when, after trimming white space, it is JSON that is either an array
of objects or an object whose ``results`` is such an array. Each field of an entry is
NULL when absent or of another JSON type. Invalid replies (and valid ones with no
entries) give one row that keeps the raw text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.sources.manifests import json_kind, json_value


NUMBERS = ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT")


def _field(entry: Column, name: str, kinds: tuple[str, ...], as_type: str) -> Column:
    """``entry.name`` when it is of one of the JSON types, else NULL."""
    value = F.try_variant_get(entry, "$." + name, "variant")
    fits = reduce(Column.__or__, (json_kind(value).startswith(kind) for kind in kinds))
    return F.when(fits, F.try_variant_get(entry, "$." + name, as_type))


def parse_replies(replies: DataFrame) -> DataFrame:
    """``reply_id, aoi_id, pos, rank, centroid_wkt, confidence, rationale, raw``."""
    trimmed = F.regexp_replace(F.col("raw"), r"^\s+|\s+$", "")
    r = replies.select("reply_id", "aoi_id", "raw", json_value(trimmed).alias("_v"))
    kind = json_kind(F.col("_v"))
    results = F.try_variant_get("_v", "$.results", "variant")
    elems = (F.when(kind.startswith("ARRAY"), F.try_variant_get("_v", "$", "array<variant>"))
             .when(kind.startswith("OBJECT") & json_kind(results).startswith("ARRAY"),
                   F.try_variant_get("_v", "$.results", "array<variant>")))
    r = r.withColumn("_elems", F.when(F.forall(elems, lambda e: json_kind(e).startswith("OBJECT")), elems))
    parsed = r.where(F.size("_elems") > 0).select(
        "reply_id", "aoi_id", F.posexplode("_elems").alias("pos", "_e"))
    entry = F.col("_e")
    entries = parsed.select(
        "reply_id", "aoi_id", F.col("pos").cast("int").alias("pos"),
        _field(entry, "rank", ("BIGINT",), "int").alias("rank"),
        _field(entry, "centroid_wkt", ("STRING",), "string").alias("centroid_wkt"),
        _field(entry, "confidence", NUMBERS, "double").alias("confidence"),
        _field(entry, "rationale", ("STRING",), "string").alias("rationale"),
        F.lit(None).cast("string").alias("raw"))
    kept_raw = r.where(F.col("_elems").isNull() | (F.size("_elems") == 0)).select(
        "reply_id", "aoi_id", F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("centroid_wkt"),
        F.lit(None).cast("double").alias("confidence"), F.lit(None).cast("string").alias("rationale"),
        "raw")
    return entries.unionByName(kept_raw)
