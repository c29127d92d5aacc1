"""The site search: from stored shots and scenes to ranked candidate sites per AOI.

Steps, all as one Spark plan per stage:

1. f1, the canopy-depression layer, over each valid AOI's 0.00027-degree grid.
2. f2, the soil index of the AOI's least cloudy summer scene, clipped and resampled
   bilinearly onto the same grid (AOIs without a usable scene have no f2).
3. Each layer is z-scored per AOI and the layers are summed per cell, a missing term
   counting as 0.
4. The ``top_n`` highest-scoring cells are taken (ties: higher cell id) and their points,
   at the chosen cell offset, are projected to the AOI's UTM zone.
5. DBSCAN groups the points; clusters are ranked by size (ties: the cluster holding the
   better-ranked cell) and the ``k`` largest become sites, with centroids in metres and
   degrees and the raw f1 and f2 values at each centroid.
6. The sites table and one JSON manifest per AOI are written, plus a score histogram of
   the top cells as a diagnostic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasift.config import (CELL_OFFSET, HISTOGRAM_BINS, SCENE_END, SCENE_START, SITE_EPS_M, SITE_MIN_SAMPLES,
                              TOP_K_SITES, TOP_N_CELLS)
from terrasift.functions.grid import cell_lat, cell_lon, cell_of
from terrasift.functions.text import wkt_point_full
from terrasift.functions.utm import aoi_metric_epsg, with_lonlat, with_utm
from terrasift.operators.aoi import aoi_grids, broadcast_if_small, valid_aois
from terrasift.operators.canopy import GRID_COLS, canopy_layer, layer_sum, zscore
from terrasift.operators.dbscan import dbscan
from terrasift.operators.histogram import equal_width_histogram
from terrasift.operators.neighbors import group_diagonals, nearest_neighbour
from terrasift.operators.ranking import above_cut, top_n_per_group
from terrasift.plans.cluster_jobs import distance_stats
from terrasift.session import output_root
from terrasift.sources.manifests import site_document
from terrasift.sources.tables import Tables

SITE_COLS = ["aoi_id", "site_rank", "cluster_label", "cluster_size", "centroid_x", "centroid_y",
             "centroid_lon", "centroid_lat", "f1_value", "f2_value", "centroid_wkt"]


def combined_score(layers: list[DataFrame]) -> DataFrame:
    """Cell-wise sum of z-scored layers ``(aoi_id, r, c, cell_id, value)``; a missing
    term counts as 0, so a cell with every term missing scores 0. Each layer is a dense
    grid layer with one row per cell."""
    return layer_sum([zscore(layer) for layer in layers], one_row_per_cell=True)


def top_cell_points(score: DataFrame, grids: DataFrame, aois: DataFrame, top_n: int,
                    offset: float) -> DataFrame:
    """Top cells per AOI as points: ``score_rank``, lon/lat at ``offset``, UTM x/y. ``score`` is read
    three times."""
    order = [F.col("value").desc(), F.col("cell_id").desc()]
    best = above_cut(score.where(F.col("value").isNotNull()), lambda cells: F.lit(top_n))
    top = top_n_per_group(best, ["aoi_id"], order, top_n)
    g = grids.select(*GRID_COLS).join(
        valid_aois(aois).select("aoi_id", aoi_metric_epsg().alias("epsg")), "aoi_id")
    pts = top.join(g, "aoi_id").select(
        "aoi_id", "score_rank", "r", "c", "value", "epsg",
        cell_lon(F.col("c"), offset).alias("longitude"), cell_lat(F.col("r"), offset).alias("latitude"))
    return with_utm(pts, "longitude", "latitude", "epsg", "x_proj", "y_proj")


def rank_clusters(points: DataFrame, eps: float, min_samples: int, k: int) -> DataFrame:
    """DBSCAN the points and keep the ``k`` largest clusters per AOI.

    Clusters are named by their best (smallest) ``score_rank``; ``cluster_label``
    numbers them 0, 1, ... in that order. Ties in size go to the better-named cluster.
    """
    clustered = dbscan(points, ["score_rank"], ["score_rank"], eps, min_samples,
                       "x_proj", "y_proj").where(F.col("cluster").isNotNull())
    summary = clustered.groupBy("aoi_id", F.col("cluster.score_rank").alias("_name")).agg(
        F.count(F.lit(1)).alias("cluster_size"), F.avg("x_proj").alias("centroid_x"),
        F.avg("y_proj").alias("centroid_y"), F.first("epsg").alias("epsg"))
    # One row per cluster: these windows see clusters, not points.
    by_name = Window.partitionBy("aoi_id").orderBy("_name")
    by_size = Window.partitionBy("aoi_id").orderBy(F.col("cluster_size").desc(), "_name")
    ranked = (summary.withColumn("cluster_label", (F.row_number().over(by_name) - 1).cast("int"))
              .withColumn("site_rank", F.row_number().over(by_size).cast("int"))
              .where(F.col("site_rank") <= k))
    return with_lonlat(ranked, "centroid_x", "centroid_y", "epsg", "centroid_lon", "centroid_lat")


def sample_layer(sites: DataFrame, layer: DataFrame, grids: DataFrame, name: str,
                 site_rows: int) -> DataFrame:
    """Add the layer's value at each site centroid (NULL off the grid or where missing).

    Only the sampled cells are read from the layer: it is semi-joined on the sites'
    cells, which are broadcast when ``site_rows`` (the counted number of sites) fits
    the broadcast threshold, so the dense layer streams through without a shuffle.
    The few values found then join back to the sites.
    """
    g = grids.select(*GRID_COLS)
    r, c = cell_of(F.col("centroid_lon"), F.col("centroid_lat"), round_places=4)
    located = sites.join(g, "aoi_id").select(*sites.columns, r.alias("_r"), c.alias("_c"))
    wanted = broadcast_if_small(
        located.select("aoi_id", "_r", "_c").where(F.col("_r").isNotNull()), site_rows, row_bytes=48)
    vals = (layer.select("aoi_id", F.col("r").alias("_r"), F.col("c").alias("_c"),
                         F.col("value").alias(name))
            .join(wanted, ["aoi_id", "_r", "_c"], "left_semi"))
    return located.join(vals, ["aoi_id", "_r", "_c"], "left").drop("_r", "_c")


def search_sites(shots: DataFrame, aois: DataFrame, f2: DataFrame | None, *,
                 top_n: int = TOP_N_CELLS, eps: float = SITE_EPS_M,
                 min_samples: int = SITE_MIN_SAMPLES, k: int = TOP_K_SITES,
                 offset: float = CELL_OFFSET, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Ranked sites per AOI and the scored top-cell points they came from.

    With ``store`` the score of every cell is kept there.
    """
    grids = aoi_grids(aois)
    f1 = canopy_layer(shots, aois, grids).persist()
    layers = [f1] + ([f2] if f2 is not None else [])
    score = combined_score(layers)
    if store:
        score.write.mode("overwrite").parquet(store)
        score = score.sparkSession.read.parquet(store)
    score = score.persist()
    points = top_cell_points(score, grids, aois, top_n, offset).checkpoint(eager=True)
    score.unpersist()
    # At most k sites per AOI: stored once, counted to size the layer lookups.
    sites = rank_clusters(points, eps, min_samples, k).checkpoint(eager=True)
    site_rows = sites.count()
    sites = sample_layer(sites, f1, grids, "f1_value", site_rows)
    if f2 is not None:
        sites = sample_layer(sites, f2, grids, "f2_value", site_rows)
    else:
        sites = sites.withColumn("f2_value", F.lit(None).cast("double"))
    sites = sites.withColumn("centroid_wkt", wkt_point_full(F.col("centroid_lon"), F.col("centroid_lat")))
    return sites.select(*SITE_COLS), points


def write_results(spark: SparkSession, sites: DataFrame, points: DataFrame, root: str) -> DataFrame:
    """Store sites per AOI, one manifest per AOI and the top-score histogram."""
    sites = sites.checkpoint(eager=True)
    sites.write.mode("overwrite").partitionBy("aoi_id").parquet(root + "/sites")
    docs = site_document(sites.select(
        "aoi_id", F.col("site_rank").alias("rank_in_script"),
        F.col("centroid_wkt").alias("centroid_wkt_epsg4326"), "cluster_size", "cluster_label",
        "f1_value", "f2_value"), "aoi_id")
    (docs.select("aoi_id", F.col("manifest").alias("value")).repartition("aoi_id")
     .write.mode("overwrite").partitionBy("aoi_id").text(root + "/manifests"))
    (equal_width_histogram(points, "aoi_id", "value", HISTOGRAM_BINS)
     .write.mode("overwrite").parquet(root + "/score_histogram"))
    return sites


def find_sites(spark: SparkSession, data_dir: str, aoi_ids: Sequence[int] | None = None, *,
               start: str = SCENE_START, end: str = SCENE_END, **parameters: float) -> DataFrame:
    """Flagship: candidate sites per AOI from combined canopy and soil anomalies.

    ``aoi_ids`` limits the search to some AOIs, ``start`` and ``end`` (whole days) the scenes;
    ``parameters`` go to ``search_sites``. A limited search is stored apart from the full one.
    """
    from terrasift.plans.imagery_jobs import only_aois, regrid_bilinear_layer
    t = Tables(spark, data_dir)
    f2 = regrid_bilinear_layer(spark, data_dir, aoi_ids, start=start, end=end).persist()
    sites, points = search_sites(t.shots, only_aois(t.aois, aoi_ids), f2, **parameters)
    job = "find_sites" if aoi_ids is None else "find_sites_of_some_aois"
    found = write_results(spark, sites, points, output_root(spark, job, data_dir))
    f2.unpersist()  # the sites are stored
    return found


def find_sites_lidar_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate sites per AOI from the canopy layer alone (the five largest clusters)."""
    t = Tables(spark, data_dir)
    sites, points = search_sites(t.shots, t.aois, None)
    stored = write_results(spark, sites, points, output_root(spark, "find_sites_lidar_only", data_dir))
    return stored.select("aoi_id", "site_rank", "cluster_size", "centroid_lon", "centroid_lat")


def anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per AOI cell: the z-scored canopy layer plus the z-scored bilinear soil index,
    the score the site search ranks cells by."""
    from terrasift.plans.imagery_jobs import regrid_bilinear_layer
    t = Tables(spark, data_dir)
    grids = aoi_grids(t.aois)
    f1 = canopy_layer(t.shots, t.aois, grids)
    return combined_score([f1, regrid_bilinear_layer(spark, data_dir)]).select("aoi_id", "r", "c", "value")


def manifest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON manifest of ranked sites per AOI (rank, WKT centroid, size, label, f1, f2)."""
    sites = find_sites(spark, data_dir)
    return site_document(sites.select(
        "aoi_id", F.col("site_rank").alias("rank_in_script"),
        F.col("centroid_wkt").alias("centroid_wkt_epsg4326"), "cluster_size", "cluster_label",
        "f1_value", "f2_value"), "aoi_id")


def nn_stats_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spacing of the top cells that the search clusters: statistics of each one's distance in
    degrees to the nearest other, per AOI. Tells whether the clustering radius suits them."""
    from terrasift.plans.imagery_jobs import regrid_bilinear_layer
    t = Tables(spark, data_dir)
    grids = aoi_grids(t.aois)
    score = combined_score([canopy_layer(t.shots, t.aois, grids), regrid_bilinear_layer(spark, data_dir)]).persist()
    points = top_cell_points(score, grids, t.aois, TOP_N_CELLS, CELL_OFFSET).checkpoint()
    score.unpersist()
    nearest = nearest_neighbour(points, ["score_rank"], "longitude", "latitude",
                                group_diagonals(points, "longitude", "latitude"))
    return distance_stats(nearest.withColumnRenamed("nn", "nn_deg"))
