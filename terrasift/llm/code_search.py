"""Exact nearest binary codes by multi-index hashing.

A code is cut into segments. If two codes differ in fewer than ``segments * (r + 1)`` bits,
they differ by at most r bits in some segment, so looking up every segment within radius r
finds all of them. Each query's radius grows until its k-th verified distance is within that
bound; the rest of the table then can't hold anything nearer.

Rows with equal codes are stored once, with their k + 1 smallest ids: ties go to the smaller
id, so no other row of a code can be among the k nearest of any query.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrasift.session import require_checkpoint_dir

NEIGHBOURS = 10
CODE_BITS = 64


def sign_codes(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Add ``code``: bit i is set where number i of the vector is positive. Vectors that are
    null or shorter than 64 numbers count as filled up with zeros; further numbers don't count."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(CODE_BITS - 1)),
                       lambda i: F.when(F.get(vector_col, i) > 0, F.expr("1L")).otherwise(F.expr("0L")))
    code = F.aggregate(bits, F.expr("0L"), lambda code, bit: F.shiftleft(code, 1).bitwiseOR(bit))
    # As a generated column, the code isn't tied to the vector: Spark would keep "code equals this
    # expression" with checkpoints of the codes, and unions of those fail without the vector.
    return rows.drop("code").select("*", F.explode(F.array(code)).alias("code"))


def _first(rows: DataFrame, group: str, k: int, *order: str) -> DataFrame:
    """The first ``k`` rows of each group, numbered by ``rank``."""
    window = Window.partitionBy(group).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _constant(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _segments(rows: int) -> list[range]:
    """Bits of each segment. With about log2(rows) bits a lookup finds about one code, at any
    number of rows."""
    n = max(1, round(CODE_BITS / math.log2(rows + 2)))
    return [range(i * CODE_BITS // n, (i + 1) * CODE_BITS // n) for i in range(n)]


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "id") -> DataFrame:
    """The ``k`` rows with the nearest codes for each query, the query's own id excluded.

    Both tables have an id and a ``code`` of 64 bits. Returns ``query_id, rank, neighbour_id,
    distance``, ties by the smaller id; fewer than ``k`` rows where the table is smaller. Rows
    without an id or code are left out, and repeated rows count once.
    """
    require_checkpoint_dir(rows.sparkSession)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), "code").dropna().distinct()
    codes = (_first(rows, "code", k + 1, "id").groupBy("code").agg(F.collect_list("id").alias("ids")).checkpoint())
    segments = _segments(codes.count())
    masks = _constant([_signed(sum(1 << b for b in bits)) for bits in segments])
    index = (codes.select("code", "ids", F.posexplode(masks).alias("segment", "mask"))
             .withColumn("value", F.col("code").bitwiseAND(F.col("mask"))))

    queries = queries.select(F.col(id_col).cast("long").alias("query_id"), F.col("code").alias("query")).dropna().distinct()
    open_ = queries.select("query").distinct().checkpoint()
    found, done = None, []
    for radius in range(max(map(len, segments)) + 1):
        flips = [(i, _signed(sum(1 << b for b in bits)))
                 for i, segment in enumerate(segments) for bits in combinations(segment, radius)]
        pairs = F.arrays_zip(*(_constant(list(x)).alias(n) for x, n in zip(zip(*flips), ("segment", "flip"))))
        probes = (open_.select("query", F.explode(pairs).alias("p"))
                  .select("query", F.col("p.segment").cast("int").alias("segment"), F.col("p.flip").alias("flip"))
                  .select("query", "segment", F.col("query").bitwiseXOR(F.col("flip"))
                          .bitwiseAND(F.element_at(masks, F.col("segment") + 1)).alias("value")))
        near = (probes.join(index, ["segment", "value"])
                .select("query", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance"),
                        F.explode("ids").alias("neighbour_id")))
        if found is not None:
            near = near.unionByName(found.join(open_, "query", "left_semi"))
        found = _first(near.distinct(), "query", k + 1, "distance", "neighbour_id").drop("rank").checkpoint()
        # Everything nearer than this has been looked up.
        covered = len(segments) * (radius + 1) - 1
        enough = (found.groupBy("query").agg(F.count_if(F.col("distance") <= covered).alias("n"))
                  .where((F.col("n") > k) | F.lit(covered >= CODE_BITS)).select("query"))
        done.append(found.join(enough, "query", "left_semi"))
        open_ = open_.join(enough, "query", "left_anti").checkpoint()
        if open_.isEmpty():
            break
    nearest = reduce(DataFrame.unionByName, done)
    others = queries.join(nearest, "query").where("query_id != neighbour_id")
    return _first(others, "query_id", k, "distance", "neighbour_id").select("query_id", "rank", "neighbour_id", "distance")
