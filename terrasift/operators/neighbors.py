"""Distance joins between points without comparing every pair of an AOI.

Points are bucketed on a square grid whose side is the search radius, and each point
meets only the points of its own and the eight surrounding buckets: an equi-join on
``(aoi_id, bucket)``, then an exact distance test. Work grows with the number of
close pairs, not with the square of an AOI's size.

The nearest-neighbour search deals the points by tiles of several buckets. A tile also gets
the points in the buckets around it, so most points find their nearest there. A point with no
other within the bucket side visits the tiles within twice that, and so on until the reach spans
the AOI; a point still alone gets NULL. Only those few travel again, not what they search.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.operators.aoi import broadcast_if_small

#: A tile of the nearest-neighbour search is ``2 ** TILE_LEVEL`` buckets wide.
TILE_LEVEL = 3
OFFSETS_3X3 = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _offsets():
    return F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                               for dx, dy in OFFSETS_3X3]))


def within_distance_pairs(left: DataFrame, right: DataFrame, radius: float,
                          x: str = "x", y: str = "y", group: str = "aoi_id") -> DataFrame:
    """All ``(left row, right row)`` pairs of one group with distance ``<= radius``.

    Left and right columns other than ``group`` must not clash; both sides need ``x, y``
    columns named by ``x`` and ``y`` (renamed with ``l_``/``r_`` prefixes in the result).
    """
    side = float(radius)
    lcols = [c for c in left.columns if c != group]
    rcols = [c for c in right.columns if c != group]
    l_ = left.select(group, *[F.col(c).alias("l_" + c) for c in lcols],
                     F.floor(F.col(x) / side).alias("_bx"), F.floor(F.col(y) / side).alias("_by"))
    r_ = right.select(group, *[F.col(c).alias("r_" + c) for c in rcols],
                      F.floor(F.col(x) / side).alias("_rbx"), F.floor(F.col(y) / side).alias("_rby"))
    probes = (l_.withColumn("_o", _offsets())
              .withColumn("_bx", F.col("_bx") + F.col("_o.dx"))
              .withColumn("_by", F.col("_by") + F.col("_o.dy")).drop("_o"))
    joined = probes.join(r_, (probes[group] == r_[group]) & (probes["_bx"] == r_["_rbx"])
                         & (probes["_by"] == r_["_rby"]))
    dist = F.sqrt((F.col("l_" + x) - F.col("r_" + x)) ** 2 + (F.col("l_" + y) - F.col("r_" + y)) ** 2)
    return (joined.select(probes[group].alias(group), *[F.col("l_" + c) for c in lcols],
                          *[F.col("r_" + c) for c in rcols], dist.alias("distance"))
            .where(F.col("distance") <= F.lit(side)))


def _in_tiles(points: DataFrame, reach: int, x: str, y: str) -> DataFrame:
    """Each point once per tile ``_tx, _ty`` that has a bucket up to ``reach`` buckets away from its own."""
    for c, tile in ((x, "_tx"), (y, "_ty")):
        bucket = F.floor(F.col(c) / F.col("_h"))
        points = points.withColumn(tile, F.explode_outer(F.sequence(
            F.shiftright(bucket - reach, TILE_LEVEL), F.shiftright(bucket + reach, TILE_LEVEL))))
    return points


def _distances(probes: DataFrame, others: DataFrame, reach: int, tile: list[str], key_cols: list[str],
               x: str, y: str) -> DataFrame:
    """``probes`` with the distance ``_d`` to each other point of their tile that is at most ``reach``
    bucket sides away, or once with NULL. The tile is the whole join key, so tables dealt by it stay put."""
    there = others.select(*(F.col(c).alias("o_" + c) for c in [*tile, *key_cols]), F.col(x).alias("_ox"), F.col(y).alias("_oy"))
    apart = F.sqrt((F.col(x) - F.col("_ox")) ** 2 + (F.col(y) - F.col("_oy")) ** 2)
    met, same = apart <= F.col("_h") * reach, F.lit(True)
    for c in tile:
        met = met & (F.col(c) == F.col("o_" + c))
    for k in key_cols:
        same = same & F.col(k).eqNullSafe(F.col("o_" + k))
    return probes.join(there, met & ~same, "left").withColumn("_d", apart)


def nearest_neighbour(points: DataFrame, key_cols: list[str], x: str, y: str,
                      extent: DataFrame, group: str = "aoi_id", max_rounds: int = 64) -> DataFrame:
    """Distance from each point to its nearest other point of the same group.

    ``extent`` has one row per group with ``_diag`` (the group's diagonal) and ``_n``
    (its point count). Keys must identify points; coincident points are separate points
    at distance 0. Each round reads one row to decide whether to continue.
    """
    sides = extent.select(group, "_diag",
                          F.greatest(F.col("_diag") / F.sqrt(F.greatest(F.col("_n"), F.lit(1))),
                                     F.col("_diag") * F.lit(1e-9), F.lit(1e-12)).alias("_h")).checkpoint()
    sides = broadcast_if_small(sides, sides.count())
    tile, keys = [group, "_tx", "_ty"], [group, *key_cols, x, y]
    home = F.lit(True)
    for c, t in ((x, "_tx"), (y, "_ty")):
        home = home & F.shiftright(F.floor(F.col(c) / F.col("_h")), TILE_LEVEL).eqNullSafe(F.col(t))
    # Kept as dealt by tile (a checkpoint would forget that): every round finds the points where they are.
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (_in_tiles(points.select(*keys).join(sides, group), 1, x, y)
             .select(*tile, *key_cols, x, y, home.alias("_home"))
             .repartition(parts, *tile).persist(StorageLevel.DISK_ONLY))
    at_home = tiles.where("_home")
    nearest = _distances(at_home.join(sides, group), tiles, 1, tile, key_cols, x, y).groupBy(*tile, *key_cols, x, y)
    done: DataFrame | None = None
    for reach in (2 ** n for n in range(max_rounds)):
        # Once the reach is the diagonal every other point was a candidate.
        final = F.col("nn").isNotNull() | (F.col("_h") * reach >= F.col("_diag"))
        found = (nearest.agg(F.min("_d").alias("nn")).join(sides, group)
                 .select(*keys, "_h", "nn", final.alias("_final")).checkpoint())
        finished = found.where("_final").select(group, *key_cols, "nn")
        done = finished if done is None else done.unionByName(finished)
        pending = found.where("not _final").select(*keys, "_h")
        if pending.isEmpty():
            tiles.unpersist()
            return done
        probes = _in_tiles(pending, 2 * reach, x, y)
        nearest = _distances(probes, at_home, 2 * reach, tile, key_cols, x, y).groupBy(*keys)
    raise RuntimeError("nearest-neighbour search did not finish")


def group_diagonals(points: DataFrame, x: str, y: str, group: str = "aoi_id") -> DataFrame:
    """Per group: point count and the diagonal of the points' bounding box."""
    return points.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sqrt((F.max(x) - F.min(x)) ** 2 + (F.max(y) - F.min(y)) ** 2).alias("_diag"))
