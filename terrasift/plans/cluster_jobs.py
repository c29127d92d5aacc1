"""Jobs that project low-canopy shots to metres and study how they cluster.

Points are the distinct ``(aoi_id, longitude, latitude)`` of good low-canopy shots of
valid AOIs, projected to each AOI's metric UTM zone (``metric_epsg``, else the south
zone of the box centre).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasift.config import (DBSCAN_EPS_M, DBSCAN_MIN_SAMPLES, HISTOGRAM_BINS, LOW_CANOPY_M,
                              TOP_K_SITES, TOP_N_CELLS)
from terrasift.functions.utm import aoi_metric_epsg, with_lonlat, with_utm
from terrasift.operators.aoi import low_canopy_points, valid_aois
from terrasift.operators.dbscan import dbscan
from terrasift.operators.histogram import equal_width_histogram
from terrasift.operators.neighbors import group_diagonals, nearest_neighbour
from terrasift.operators.ranking import around_middle, rank_within_groups
from terrasift.operators.tiles import count_within_radius
from terrasift.sources.tables import Tables

POINT_KEYS = ["longitude", "latitude"]


def aoi_zones(aois: DataFrame) -> DataFrame:
    """``aoi_id, epsg`` of every valid AOI's metric zone."""
    return valid_aois(aois).select("aoi_id", aoi_metric_epsg().alias("epsg"))


def projected_points(shots: DataFrame, aois: DataFrame,
                     threshold: float = LOW_CANOPY_M) -> DataFrame:
    """``aoi_id, longitude, latitude, epsg, x_proj, y_proj`` of distinct low-canopy points."""
    pts = low_canopy_points(shots, aois, threshold).join(
        aoi_zones(aois), "aoi_id")
    return with_utm(pts, "longitude", "latitude", "epsg", "x_proj", "y_proj")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return projected_points(t.shots, t.aois)


def project_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good low-canopy shots projected to UTM metres in each AOI's zone."""
    return _points(spark, data_dir).select("aoi_id", "longitude", "latitude", "epsg",
                                           "x_proj", "y_proj")


def unproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected points converted back to degrees, with the round-trip error in metres."""
    back = with_lonlat(_points(spark, data_dir), "x_proj", "y_proj", "epsg", "lon_back", "lat_back")
    again = with_utm(back, "lon_back", "lat_back", "epsg", "_x2", "_y2")
    return again.select("aoi_id", "longitude", "latitude", "lon_back", "lat_back",
                        F.sqrt((F.col("_x2") - F.col("x_proj")) ** 2
                               + (F.col("_y2") - F.col("y_proj")) ** 2).alias("round_trip_m"))


def eps_neighbors(spark: SparkSession, data_dir: str, eps: float = DBSCAN_EPS_M) -> DataFrame:
    """Points within ``eps`` metres of each projected point, itself included."""
    pts = _points(spark, data_dir).select("aoi_id", *POINT_KEYS, "x_proj", "y_proj")
    return count_within_radius(pts, POINT_KEYS, eps, "x_proj", "y_proj")


def clustered_points(spark: SparkSession, data_dir: str, eps: float = DBSCAN_EPS_M,
                     min_samples: int = DBSCAN_MIN_SAMPLES) -> DataFrame:
    """Every projected point with ``is_core`` and ``cluster`` (named by its smallest
    core point in (longitude, latitude)), plus ``epsg`` and projected coordinates."""
    pts = _points(spark, data_dir)
    return dbscan(pts, POINT_KEYS, POINT_KEYS, eps, min_samples, "x_proj", "y_proj")


def dbscan_job(spark: SparkSession, data_dir: str, eps: float = DBSCAN_EPS_M,
               min_samples: int = DBSCAN_MIN_SAMPLES) -> DataFrame:
    """Density clusters of each AOI's projected low-canopy points; noise has NULL cluster."""
    c = clustered_points(spark, data_dir, eps, min_samples)
    return c.select("aoi_id", *POINT_KEYS, "is_core",
                    F.col("cluster.longitude").alias("cluster_lon"),
                    F.col("cluster.latitude").alias("cluster_lat"))


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Per cluster: size (core and border points) and centroid in metres and degrees."""
    members = clustered.where(F.col("cluster").isNotNull())
    agg = members.groupBy("aoi_id", "cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("x_proj").alias("centroid_x"), F.avg("y_proj").alias("centroid_y"),
        F.first("epsg").alias("epsg"))
    return with_lonlat(agg, "centroid_x", "centroid_y", "epsg", "centroid_lon", "centroid_lat")


def cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters and noise points per valid AOI (0 when it has no points)."""
    t = Tables(spark, data_dir)
    c = clustered_points(spark, data_dir)
    per = c.groupBy("aoi_id").agg(
        F.count_distinct("cluster").alias("clusters"),
        F.count(F.when(F.col("cluster").isNull(), 1)).alias("noise"))
    return (valid_aois(t.aois).select("aoi_id").join(per, "aoi_id", "left")
            .select("aoi_id", F.coalesce("clusters", F.lit(0)).cast("long").alias("clusters"),
                    F.coalesce("noise", F.lit(0)).cast("long").alias("noise")))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per density cluster, noise excluded."""
    s = cluster_summary(clustered_points(spark, data_dir))
    return s.select("aoi_id", F.col("cluster.longitude").alias("cluster_lon"),
                    F.col("cluster.latitude").alias("cluster_lat"), F.col("size").cast("long"))


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each cluster's UTM coordinates, and that point in degrees."""
    s = cluster_summary(clustered_points(spark, data_dir))
    return s.select("aoi_id", F.col("cluster.longitude").alias("cluster_lon"),
                    F.col("cluster.latitude").alias("cluster_lat"),
                    "centroid_x", "centroid_y", "centroid_lon", "centroid_lat")


def largest_clusters(spark: SparkSession, data_dir: str, k: int = TOP_K_SITES) -> DataFrame:
    """The ``k`` largest clusters per AOI by size (ties: smaller name), with centroids."""
    s = cluster_summary(clustered_points(spark, data_dir))
    # One row per cluster; the per-AOI window sees only cluster rows.
    w = Window.partitionBy("aoi_id").orderBy(F.col("size").desc(), F.col("cluster").asc())
    return (s.withColumn("site_rank", F.row_number().over(w)).where(F.col("site_rank") <= k)
            .select("aoi_id", F.col("site_rank").cast("int"), F.col("size").cast("long"),
                    "centroid_lon", "centroid_lat"))


def nearest_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance in degrees from each low-canopy point to the nearest other point of its AOI."""
    t = Tables(spark, data_dir)
    pts = low_canopy_points(t.shots, t.aois).withColumn("_x", F.col("longitude")).withColumn(
        "_y", F.col("latitude"))
    pts = pts.checkpoint()  # the diagonals and the search both read them
    ext = group_diagonals(pts, "_x", "_y")
    nn = nearest_neighbour(pts, POINT_KEYS, "_x", "_y", ext)
    return nn.select("aoi_id", *POINT_KEYS, F.col("nn").alias("nn_deg"))


def nn_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, exact median, min and max of nearest-neighbour distances per AOI."""
    return distance_stats(nearest_neighbor(spark, data_dir))


def distance_stats(distances: DataFrame) -> DataFrame:
    """Per AOI, statistics of ``nn_deg``; points without a neighbour are left out."""
    d = distances.where(F.col("nn_deg").isNotNull())
    basic = d.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n"), F.avg("nn_deg").alias("mean_deg"),
                                    F.min("nn_deg").alias("min_deg"), F.max("nn_deg").alias("max_deg"))
    ranked = rank_within_groups(around_middle(d.select("aoi_id", "nn_deg"), "nn_deg"), ["aoi_id"], [F.col("nn_deg").asc()])
    rank = F.col("below") + F.col("rank")
    mid = (ranked.where((rank == F.floor((F.col("rows") + 1) / 2)) | (rank == F.ceil((F.col("rows") + 1) / 2)))
           .groupBy("aoi_id").agg(F.avg("nn_deg").alias("median_deg")))
    return basic.join(mid, "aoi_id").select("aoi_id", F.col("n").cast("long"), "mean_deg",
                                            "median_deg", "min_deg", "max_deg")


def nn_histogram(spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of nearest-neighbour distances per AOI, empty bins kept."""
    d = nearest_neighbor(spark, data_dir)
    return equal_width_histogram(d, "aoi_id", "nn_deg", bins)


def score_histogram(spark: SparkSession, data_dir: str, n: int = TOP_N_CELLS,
                    bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of the top cells' canopy scores per AOI, empty bins kept."""
    from terrasift.plans.canopy_jobs import top_n_cells
    top = top_n_cells(spark, data_dir, n)
    return equal_width_histogram(top, "aoi_id", "value", bins)
