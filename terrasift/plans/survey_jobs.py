"""What a search rests on and where it points: data coverage per AOI, the datasets in use, and the
ground that each site takes up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasift.config import LOW_CANOPY_M, SITE_EPS_M, SITE_MIN_SAMPLES
from terrasift.operators.aoi import aoi_grids, good_shots
from terrasift.operators.canopy import GRID_COLS, locate_shots
from terrasift.operators.catalog import current_scenes, has_bands, least_cloudy, scene_candidates
from terrasift.operators.dbscan import dbscan
from terrasift.operators.outline import cell_outlines
from terrasift.plans.imagery_jobs import SEARCH, clipped_soil_index, regrid_bilinear_layer
from terrasift.plans.lidar_jobs import shots_from_granules
from terrasift.plans.site_search import search_sites
from terrasift.sources.tables import Tables


def dataset_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lidar granules and the scene that each AOI's data come from, so that a withdrawn dataset
    can be traced to its AOIs.

    ``used`` counts the shots that a granule gives an AOI, or the pixels of its scene that have a
    soil index. Granules without a shot in the AOI aren't listed; a scene without an index is, with 0.
    """
    t = Tables(spark, data_dir)
    taken = t.granules.select("granule_id", "acquired_at").dropDuplicates(["granule_id"])
    lidar = (shots_from_granules(t.aois, t.granules, t.beams, more=("granule_id",))
             .groupBy("aoi_id", "granule_id").agg(F.count(F.lit(1)).alias("used")).join(taken, "granule_id")
             .select("aoi_id", F.lit("lidar").alias("kind"), F.col("granule_id").alias("dataset_id"), "acquired_at", "used"))
    pixels, _ = clipped_soil_index(spark, data_dir)
    imagery = (pixels.groupBy("aoi_id", "scene_id").agg(F.count("value").alias("used"))
               .join(current_scenes(t.scenes).select("scene_id", "ts"), "scene_id")
               .select("aoi_id", F.lit("imagery").alias("kind"), F.col("scene_id").alias("dataset_id"),
                       F.col("ts").alias("acquired_at"), "used"))
    return lidar.unionByName(imagery)


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cells of each AOI lidar and imagery cover, so that a cell without shots isn't taken
    for tall forest, and why an AOI has no imagery.

    ``low_cells`` are the cells of ``shot_cells`` with low canopy. The shots' cells meet the soil
    index in one join, which leaves the dense layer in place while they are few.
    """
    t = Tables(spark, data_dir)
    grids = aoi_grids(t.aois)
    height = F.col("rh95")
    measured = good_shots(t.shots, t.aois).where(height.isNotNull() & ~F.isnan(height))
    shot_cells = (locate_shots(measured, grids).where("r is not null").groupBy("aoi_id", "r", "c")
                  .agg(F.max((height < LOW_CANOPY_M).cast("int")).alias("low"))).persist()
    by_lidar = shot_cells.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("shot_cells"), F.sum("low").alias("low_cells"))
    indexed = regrid_bilinear_layer(spark, data_dir).where(F.col("value").isNotNull() & ~F.isnan("value"))
    by_index = (indexed.select("aoi_id", "r", "c").join(shot_cells, ["aoi_id", "r", "c"], "left")
                .groupBy("aoi_id").agg(F.count(F.lit(1)).alias("index_cells"), F.count("low").alias("both_cells")))

    chosen = least_cloudy(scene_candidates(t.aois, t.scenes, **SEARCH)).select("aoi_id", has_bands().alias("_bands"))
    pixels = clipped_soil_index(spark, data_dir)[0].select("aoi_id").distinct().withColumn("_pixels", F.lit(True))
    gap = (F.when(F.col("_pixels"), None).when(F.col("_bands").isNull(), "no scene")
           .when(~F.col("_bands"), "missing band").otherwise("no pixels"))
    out = grids.select("aoi_id", (F.col("width").cast("long") * F.col("height")).alias("cells"))
    for part in (by_lidar, by_index, chosen, pixels):
        out = out.join(part, "aoi_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("shot_cells", "low_cells", "index_cells", "both_cells")]
    return out.select("aoi_id", "cells", *counts, gap.alias("imagery_gap"))


def footprints(sites: DataFrame, points: DataFrame, grids: DataFrame) -> DataFrame:
    """Outline ranked sites by the clustered cells they came from, as ``search_sites`` returns both."""
    members = dbscan(points, ["score_rank"], ["score_rank"], SITE_EPS_M, SITE_MIN_SAMPLES, "x_proj", "y_proj").where(
        "cluster is not null").withColumn("_name", F.col("cluster.score_rank"))
    by_name = Window.partitionBy("aoi_id").orderBy("_name")  # sees clusters, not points
    labels = members.select("aoi_id", "_name").distinct().withColumn("cluster_label", (F.row_number().over(by_name) - 1).cast("int"))
    wanted = sites.select("aoi_id", "site_rank", "cluster_label", "cluster_size", "centroid_x", "centroid_y")
    cells = members.join(labels, ["aoi_id", "_name"]).join(wanted, ["aoi_id", "cluster_label"]).persist()
    away = F.hypot(F.col("x_proj") - F.col("centroid_x"), F.col("y_proj") - F.col("centroid_y"))
    reach = cells.groupBy("aoi_id", "site_rank", "cluster_size").agg(F.max(away).alias("radius_m"))

    outlines = cell_outlines(cells, ["aoi_id", "site_rank"]).join(grids.select(*GRID_COLS), "aoi_id")
    places = F.transform(F.concat("corners", F.slice("corners", 1, 1)), lambda p: F.format_string(
        "%.8f %.8f", F.col("x0") + p["c"] * F.col("dx"), F.col("y0") - p["r"] * F.col("dy")))
    wkt = F.concat(F.lit("POLYGON (("), F.array_join(places, ", "), F.lit("))"))
    return reach.join(outlines, ["aoi_id", "site_rank"]).select(
        "aoi_id", "site_rank", "cluster_size", "radius_m", F.size("corners").alias("hull_corners"),
        F.col("area").alias("hull_cells"), wkt.alias("footprint_wkt"))


def site_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ground that each site of a fresh search takes up, for planning a visit or drawing a map:
    its radius, and the convex polygon around its cells in degrees and in cells."""
    t = Tables(spark, data_dir)
    f2 = regrid_bilinear_layer(spark, data_dir).persist()
    sites, points = search_sites(t.shots, t.aois, f2)
    sites = sites.checkpoint()
    f2.unpersist()
    return footprints(sites, points, aoi_grids(t.aois))
