"""Density clustering (DBSCAN, Ester et al., KDD 1996) of projected points per AOI.

Semantics: a point is *core* when at least ``min_samples`` points (itself included) lie
within ``eps`` metres, edges inclusive. Clusters are the connected components of core
points linked within ``eps``. A cluster is named by its smallest core point in the
order of ``name_cols``. A non-core point within ``eps`` of a core point joins the cluster
with the smallest name among its core neighbours; otherwise it is noise (NULL). The
result does not depend on row order or partitioning.

Distribution (after Gan and Tao, SIGMOD 2015): points are put in square cells of side
``eps / sqrt(2)``, inside which every two points are within ``eps``.

* A cell holding at least ``min_samples`` points makes all of them core with no pair
  comparison at all. Only points of sparser cells count their neighbours in the 5 x 5
  surrounding cells, so each dense cell is probed by a bounded number of points.
* Core points of one cell are one graph node. Whether two neighbouring cells are linked is
  decided from the corners of squares within them, and points are compared only where
  those leave it open (see ``squares``), so pairs don't grow with the square of density.
* Components of the cell graph are joined up tile by tile.
* Border points are the non-core points, which all lie in sparse cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.operators.components import connected_squares
from terrasift.operators.neighbors import within_distance_pairs
from terrasift.operators.squares import in_squares, linked_cells

_RING = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3) if (dx, dy) != (0, 0)]


def _explode_offsets(offsets: list[tuple[int, int]]):
    return F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                               for dx, dy in offsets]))


def _neighbour_cells(df: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Rows repeated once per offset, with ``_nx, _ny`` the neighbouring cell."""
    return (df.withColumn("_o", _explode_offsets(offsets))
            .withColumn("_nx", F.col("_gx") + F.col("_o.dx"))
            .withColumn("_ny", F.col("_gy") + F.col("_o.dy")).drop("_o"))


def dbscan(points: DataFrame, key_cols: list[str], name_cols: list[str], eps: float,
           min_samples: int, x: str = "x", y: str = "y", group: str = "aoi_id") -> DataFrame:
    """Cluster ``points`` (``group, *key_cols, x, y``; keys unique within a group).

    Returns the input columns plus ``is_core`` and ``cluster``, a struct of
    ``name_cols`` naming the cluster (NULL for noise).
    """
    eps2 = F.lit(float(eps) * float(eps))
    pts = (in_squares(points, eps, x, y, group)
           .withColumn("_gx", F.floor("_qx"))
           .withColumn("_gy", F.floor("_qy"))
           .withColumn("_id", F.struct(*[F.col(c) for c in name_cols])))
    per_cell = pts.groupBy(group, "_gx", "_gy").agg(F.count(F.lit(1)).alias("_cn"))
    pts = pts.join(per_cell, [group, "_gx", "_gy"]).checkpoint(eager=True)

    # Core test for points of sparse cells: own cell plus points within eps around it.
    sparse = pts.where(F.col("_cn") < min_samples).select(group, *key_cols, x, y, "_gx", "_gy", "_cn")
    probes = _neighbour_cells(sparse, _RING)
    others = pts.select(group, F.col("_gx").alias("_nx"), F.col("_gy").alias("_ny"),
                        F.col(x).alias("_ox"), F.col(y).alias("_oy"))
    near = (probes.join(others, [group, "_nx", "_ny"])
            .where((F.col(x) - F.col("_ox")) ** 2 + (F.col(y) - F.col("_oy")) ** 2 <= eps2)
            .groupBy(group, *key_cols).agg(F.count(F.lit(1)).alias("_near")))
    labelled = (pts.join(near, [group, *key_cols], "left")
                .withColumn("is_core", (F.col("_cn") >= min_samples)
                            | (F.col("_cn") + F.coalesce("_near", F.lit(0)) >= min_samples))
                .drop("_near").checkpoint(eager=True))

    # One graph node per cell with core points; a cluster is named by its smallest core point.
    cores = labelled.where("is_core")
    cells = cores.groupBy(group, F.col("_gx").alias("x"), F.col("_gy").alias("y")).agg(F.min("_id").alias("_name"))
    links = reduce(DataFrame.unionByName, linked_cells(cores.select(group, x, y, "_qx", "_qy"), eps, x, y, group))
    joined = connected_squares(cells.select(group, "x", "y"), links, group).join(cells, [group, "x", "y"]).checkpoint()
    names = joined.groupBy(group, "rx", "ry").agg(F.min("_name").alias("cluster"))
    named = joined.join(names, [group, "rx", "ry"]).select(group, F.col("x").alias("_gx"), F.col("y").alias("_gy"), "cluster")
    core_labels = (cores.join(named, [group, "_gx", "_gy"]).select(group, *key_cols, x, y, "cluster").checkpoint(eager=True))

    # Border points: the smallest cluster name among core neighbours within eps.
    non_core = labelled.where(~F.col("is_core")).select(group, *key_cols, x, y)
    pairs = within_distance_pairs(non_core, core_labels.select(group, "cluster", x, y), eps, x, y, group)
    border = pairs.groupBy(group, *[F.col("l_" + k).alias(k) for k in key_cols]).agg(
        F.min("r_cluster").alias("_border"))
    return (labelled.join(core_labels.select(group, *key_cols, "cluster"), [group, *key_cols], "left")
            .join(border, [group, *key_cols], "left")
            .withColumn("cluster", F.coalesce("cluster", "_border"))
            .drop("_border", "_gx", "_gy", "_qx", "_qy", "_id", "_cn"))
