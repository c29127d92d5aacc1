"""Deciding which points lie within a radius of each other from squares, not from pairs.

Points are put in squares of side ``radius / sqrt(2)``. The corners of what two squares hold tell
whether all of their points are within the radius of each other, or none. Only pairs of squares
that this leaves open are looked at closer: pairs with few points by comparing the points, others
by cutting both squares into 4 x 4 and asking again. Dense ground is settled by large squares, and
points meet only where the edge of a circle runs between them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pairs of squares with at most this many pairs of points are settled by comparing the points.
FEW_PAIRS = 1 << 16
#: Squares that hold a point within the radius are at most this many squares away.
REACH = 2


def in_squares(points: DataFrame, radius: float, x: str, y: str, group: str) -> DataFrame:
    """Add the coordinates ``_qx, _qy`` of each point in squares."""
    side = radius / math.sqrt(2.0) * (1 - 1e-12)
    return points.withColumns({"_qx": F.col(x) / side, "_qy": F.col(y) / side})


def square_of(level: int) -> list[Column]:
    """The square that holds a point, after ``level`` cuts; a shift by two bits gives the one before."""
    return [F.floor(F.col(q) * 4.0 ** level).alias(s) for q, s in (("_qx", "_sx"), ("_qy", "_sy"))]


def _held(points: DataFrame, level: int, x: str, y: str, group: str, side: str) -> DataFrame:
    held = points.groupBy(group, *square_of(level)).agg(
        F.count(F.lit(1)).alias("n"), F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1"))
    return held.select(F.col(group).alias(f"{side}_group"), F.col("_sx").alias(f"{side}_sx"), F.col("_sy").alias(f"{side}_sy"),
                       *(F.col(c).alias(f"{side}_{c}") for c in ("n", "x0", "x1", "y0", "y1")))


def _nearest_and_farthest() -> tuple[Column, Column]:
    near = [F.greatest(F.col(f"b_{c}0") - F.col(f"a_{c}1"), F.col(f"a_{c}0") - F.col(f"b_{c}1"), F.lit(0.0)) for c in "xy"]
    far = [F.greatest(F.col(f"b_{c}1") - F.col(f"a_{c}0"), F.col(f"a_{c}1") - F.col(f"b_{c}0")) for c in "xy"]
    return F.sqrt(near[0] ** 2 + near[1] ** 2), F.sqrt(far[0] ** 2 + far[1] ** 2)


def judged_squares(points: DataFrame, level: int, radius: float, x: str, y: str, group: str,
                   offsets: list[tuple[int, int]], open_pairs: DataFrame | None = None) -> DataFrame:
    """Pairs of squares ``a`` and ``b`` that may hold points within the radius of each other.

    ``inside`` says that all of their points are. At first all squares meet those at ``offsets``
    uncut squares; later only the parts of ``open_pairs`` meet.
    """
    a, b = (_held(points, level, x, y, group, side) for side in "ab")
    up = 2 * level if open_pairs is None else 2
    keys = {f"{s}_p{c}": F.shiftright(f"{s}_s{c}", up) for s in "ab" for c in "xy"}
    a = a.withColumns({k: v for k, v in keys.items() if k[0] == "a"})
    b = b.withColumns({k: v for k, v in keys.items() if k[0] == "b"})
    if open_pairs is None:
        steps = F.explode(F.array(*(F.struct(F.lit(dx).alias("x"), F.lit(dy).alias("y")) for dx, dy in offsets)))
        met = a.withColumn("_o", steps).withColumns({"_bx": F.col("a_px") + F.col("_o.x"), "_by": F.col("a_py") + F.col("_o.y")})
        met = met.join(b, (F.col("a_group") == F.col("b_group")) & (F.col("_bx") == F.col("b_px"))
                       & (F.col("_by") == F.col("b_py")))
    else:
        parents = open_pairs.select(F.col("a_group").alias("_g"), *(F.col(f"{s}_s{c}").alias(f"_{s}{c}") for s in "ab" for c in "xy"))
        met = (parents.join(a, (F.col("_g") == F.col("a_group")) & (F.col("_ax") == F.col("a_px")) & (F.col("_ay") == F.col("a_py")))
               .join(b, (F.col("_g") == F.col("b_group")) & (F.col("_bx") == F.col("b_px")) & (F.col("_by") == F.col("b_py"))))
    near, far = _nearest_and_farthest()
    return met.where(near <= radius).select(
        "a_group", "a_sx", "a_sy", "b_sx", "b_sy", "a_n", "b_n", (far <= radius).alias("inside"))


def few_pairs() -> Column:
    return F.col("a_n") * F.col("b_n") <= FEW_PAIRS


def close_points(pairs: DataFrame, points: DataFrame, level: int, radius: float, keys: list[str],
                 x: str, y: str, group: str) -> DataFrame:
    """Pairs of points within the radius, of the given pairs of squares: ``keys`` of the point in ``a``."""
    placed = points.select(F.col(group).alias("_g"), *square_of(level), *keys, F.col(x).alias("_x"), F.col(y).alias("_y"))
    here = placed.withColumnsRenamed({"_g": "_ga", "_sx": "_ax", "_sy": "_ay"})
    there = placed.select(F.col("_g").alias("_gb"), F.col("_sx").alias("_bx"), F.col("_sy").alias("_by"),
                          F.col("_x").alias("_ox"), F.col("_y").alias("_oy"))
    met = (pairs.join(here, (F.col("a_group") == F.col("_ga")) & (F.col("a_sx") == F.col("_ax")) & (F.col("a_sy") == F.col("_ay")))
           .join(there, (F.col("a_group") == F.col("_gb")) & (F.col("b_sx") == F.col("_bx")) & (F.col("b_sy") == F.col("_by"))))
    apart = F.sqrt((F.col("_x") - F.col("_ox")) ** 2 + (F.col("_y") - F.col("_oy")) ** 2)
    return met.where(apart <= radius).withColumn(group, F.col("a_group"))


def neighbour_counts(points: DataFrame, key_cols: list[str], radius: float,
                     x: str = "x", y: str = "y", group: str = "aoi_id") -> DataFrame:
    """Points of the same group within ``radius`` of each point, itself included, as ``neighbors``.

    A square that lies wholly within the radius of another adds its number of points to all of the
    other's at once.
    """
    placed = in_squares(points.select(group, *key_cols, x, y), radius, x, y, group).checkpoint()
    around = [(dx, dy) for dx in range(-REACH, REACH + 1) for dy in range(-REACH, REACH + 1)]
    keys, counts, open_pairs, level = [group, *key_cols], [], None, 0
    while open_pairs is None or not open_pairs.isEmpty():
        level += open_pairs is not None
        judged = judged_squares(placed, level, radius, x, y, group, around, open_pairs).checkpoint()
        whole = judged.where("inside").groupBy(F.col("a_group").alias(group), F.col("a_sx").alias("_sx"),
                                               F.col("a_sy").alias("_sy")).agg(F.sum("b_n").alias("_n"))
        counts.append(placed.select(*keys, *square_of(level)).join(whole, [group, "_sx", "_sy"]).select(*keys, "_n"))
        compared = close_points(judged.where(~F.col("inside") & few_pairs()), placed, level, radius, key_cols, x, y, group)
        counts.append(compared.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
        open_pairs = judged.where(~F.col("inside") & ~few_pairs())
    found = counts[0]
    for more in counts[1:]:
        found = found.unionByName(more)
    found = found.groupBy(*keys).agg(F.sum("_n").alias("neighbors"))
    return points.join(found, keys, "left").withColumn("neighbors", F.coalesce("neighbors", F.lit(0)).cast("long"))


def linked_cells(points: DataFrame, radius: float, x: str, y: str, group: str) -> Iterator[DataFrame]:
    """Pairs of different uncut squares that hold two points within ``radius`` of each other.

    ``points`` come from ``in_squares``. Each yielded table has ``group, ax, ay, bx, by``; a pair may
    come more than once. The search for a pair of squares ends with the first hit.
    """
    half = [(dx, dy) for dx in range(REACH + 1) for dy in range(-REACH, REACH + 1) if (dx, dy) > (0, 0)]
    open_pairs, level = None, 1
    while open_pairs is None or not open_pairs.isEmpty():
        level += open_pairs is not None
        cells = [F.shiftright(f"{s}_s{c}", 2 * level).alias(f"{s}{c}") for s in "ab" for c in "xy"]
        key = [group, "ax", "ay", "bx", "by"]
        judged = (judged_squares(points, level, radius, x, y, group, half, open_pairs)
                  .withColumn(group, F.col("a_group")).select("*", *cells).checkpoint())
        linked = judged.where("inside").select(*key).distinct()
        yield linked
        unsettled = judged.where("not inside").join(linked, key, "left_anti")
        yield close_points(unsettled.where(few_pairs()), points, level, radius, [], x, y, group).select(*key)
        open_pairs = unsettled.where(~few_pairs()).checkpoint()
