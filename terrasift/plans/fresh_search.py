"""Jobs around a fresh site search: a report of what it found, a check that it repeats, and what
newly catalogued lidar changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.config import DRIFT_TOLERANCE_M, NO_GIT_SHA, TOP_K_SITES
from terrasift.functions.text import wkt_point
from terrasift.functions.utm import aoi_metric_epsg, with_utm
from terrasift.plans.imagery_jobs import regrid_bilinear_layer
from terrasift.plans.lidar_jobs import shots_from_granules
from terrasift.plans.report_jobs import brief_of, five_decimals
from terrasift.plans.site_search import find_sites, search_sites
from terrasift.session import output_root
from terrasift.sources.manifests import manifest_sites, provenance_document
from terrasift.sources.tables import SHOTS, Tables, table_path

SEARCHED = ["aois", "shots", "scenes", "band_tiles"]


def search_report(spark: SparkSession, data_dir: str, git_sha: str | None = None, seed: int = 42) -> DataFrame:
    """Search for sites, and report them per AOI as a provenance document and as a table of text.

    The soil index of the chosen scenes and the score of every cell are stored, and the document
    names them with the shots. ``git_sha`` is the code revision to state, ``seed`` the seed.
    """
    t = Tables(spark, data_dir)
    root = output_root(spark, "search_report", data_dir)
    index, score = root + "/soil_index", root + "/anomaly_score"
    f2 = regrid_bilinear_layer(spark, data_dir, store=index).persist()
    sites = search_sites(t.shots, t.aois, f2, store=score)[0].checkpoint()
    f2.unpersist()

    named = sites.select("aoi_id", F.col("site_rank").alias("site_order"), F.col("site_rank").alias("rank"), "centroid_wkt",
                         "cluster_label", "cluster_size", F.col("f1_value").alias("f1"), F.col("f2_value").alias("f2"),
                         wkt_point(F.col("centroid_lon"), F.col("centroid_lat")).alias("_short"))
    used = {"git_sha": F.lit(git_sha or NO_GIT_SHA), "seed_used": F.lit(seed), "shots_path": F.lit(table_path(data_dir, "shots")),
            "index_path": F.lit(index), "anomaly_path": F.lit(score), "ranking_path": F.lit(None).cast("string"),
            "pos": F.col("rank"), "f2": five_decimals(F.col("f2"))}
    documents = provenance_document(named.withColumns(used), "aoi_id").checkpoint()
    (documents.select("aoi_id", F.col("manifest").alias("value")).repartition("aoi_id")
     .write.mode("overwrite").partitionBy("aoi_id").text(root + "/documents"))
    briefs = brief_of(named.drop("centroid_wkt").withColumnRenamed("_short", "centroid_wkt"), "aoi_id")
    return briefs.join(documents, "aoi_id").select("aoi_id", F.col("sites").alias("site_count"), "brief", "manifest")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).aois.select("aoi_id", aoi_metric_epsg().alias("epsg"))


def _placed(sites: DataFrame, zones: DataFrame, mark: str) -> DataFrame:
    """Sites (``aoi_id, site_order, centroid_lon, centroid_lat``) in metres, as ``{mark}x, {mark}y``."""
    return with_utm(sites.join(zones, "aoi_id"), "centroid_lon", "centroid_lat", "epsg", f"{mark}x", f"{mark}y").select(
        "aoi_id", "site_order", f"{mark}x", f"{mark}y")


def _apart() -> Column:
    return F.sqrt((F.col("ax") - F.col("bx")) ** 2 + (F.col("ay") - F.col("by")) ** 2)


def agreement(a: DataFrame, b: DataFrame, zones: DataFrame, compared: int = TOP_K_SITES,
              tolerance_m: float = DRIFT_TOLERANCE_M) -> DataFrame:
    """Whether two lists of sites per AOI agree: ``aoi_id, a_count, b_count, drift_m, agrees``.

    They do if they are equally long and the first ``compared`` pairs by rank are each at most
    ``tolerance_m`` apart. ``drift_m`` is the largest distance that can be measured among them.
    """
    pairs = _placed(a, zones, "a").withColumn("_a", F.lit(1)).join(
        _placed(b, zones, "b").withColumn("_b", F.lit(1)), ["aoi_id", "site_order"], "full")
    first = F.col("site_order") <= compared
    sums = pairs.withColumn("apart", F.when(first, _apart())).groupBy("aoi_id").agg(
        F.count("_a").alias("a_count"), F.count("_b").alias("b_count"), F.max("apart").alias("drift_m"),
        F.count(F.when(first & F.coalesce(F.col("apart") <= tolerance_m, F.lit(False)), 1)).alias("_close"),
        F.count(F.when(first, 1)).alias("_pairs"))
    agrees = (F.col("a_count") > 0) & (F.col("a_count") == F.col("b_count")) & (F.col("_close") == F.col("_pairs"))
    return sums.select("aoi_id", F.col("a_count").cast("int"), F.col("b_count").cast("int"), "drift_m", agrees.alias("agrees"))


def _ordered(sites: DataFrame) -> DataFrame:
    return sites.select("aoi_id", F.col("site_rank").alias("site_order"), "centroid_lon", "centroid_lat")


def search_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search twice, and tell per AOI whether both searches and the latest saved run agree.

    The second search reads a stored copy of the tables with their rows in another order.
    """
    t = Tables(spark, data_dir)
    copy = output_root(spark, "search_repeatability", data_dir) + "/tables"
    for name in SEARCHED:
        table = getattr(t, name)
        plain = [c for c, kind in table.dtypes if not kind.startswith("map")]
        (table.withColumn("_place", F.xxhash64(*plain)).repartition("_place").sortWithinPartitions("_place").drop("_place")
         .write.mode("overwrite").parquet(table_path(copy, name)))
    first, second = _ordered(find_sites(spark, data_dir)), _ordered(find_sites(spark, copy))
    zones = _zones(spark, data_dir)
    again = agreement(first, second, zones)

    saved = manifest_sites(t.saved_manifests).join(t.runs.select("run_id", "aoi_id", "started_at"), "run_id").checkpoint()
    latest = saved.groupBy("aoi_id").agg(F.max(F.struct("started_at", "run_id")).alias("_r")).select("aoi_id", F.col("_r.run_id"))
    held = saved.join(latest, ["aoi_id", "run_id"], "left_semi").select("aoi_id", "site_order", "centroid_lon", "centroid_lat")
    before = agreement(first, held, zones).join(latest, "aoi_id").select(
        "aoi_id", F.col("run_id").alias("saved_run_id"), F.col("b_count").alias("saved_count"), F.col("drift_m").alias("saved_drift_m"),
        F.col("agrees").alias("saved_agrees"))
    return again.join(before, "aoi_id", "left").select(
        "aoi_id", F.col("a_count").alias("site_count"), F.col("agrees").alias("repeated"), "saved_run_id", "saved_count",
        "saved_drift_m", "saved_agrees")


def site_changes(spark: SparkSession, data_dir: str, tolerance_m: float = DRIFT_TOLERANCE_M) -> DataFrame:
    """Search again with newly catalogued lidar, and tell which sites are new, kept or lost.

    The new shots are stored. Only AOIs that gain some are searched again.
    """
    t = Tables(spark, data_dir)
    path = output_root(spark, "site_changes", data_dir) + "/added_shots"
    shots_from_granules(t.aois, t.granules, t.beams).write.mode("overwrite").parquet(path)
    added = spark.read.schema(SHOTS).parquet(path)
    gained = added.select("aoi_id").distinct().checkpoint()
    f2 = regrid_bilinear_layer(spark, data_dir).persist()
    columns = ["aoi_id", "site_rank", "cluster_size", "centroid_lon", "centroid_lat"]
    before = search_sites(t.shots, t.aois, f2)[0].select(*columns).checkpoint()
    shots = t.shots.join(gained, "aoi_id", "left_semi").select(*added.columns).unionByName(added)
    redone = search_sites(shots, t.aois.join(gained, "aoi_id", "left_semi"), f2.join(gained, "aoi_id", "left_semi"))[0]
    after = redone.select(*columns).unionByName(before.join(gained, "aoi_id", "left_anti")).checkpoint()
    f2.unpersist()

    zones = _zones(spark, data_dir)
    a, b = (_placed(_ordered(sites), zones, mark) for sites, mark in ((after, "a"), (before, "b")))
    pairs = a.withColumnRenamed("site_order", "_a").join(b.withColumnRenamed("site_order", "_b"), "aoi_id").withColumn(
        "apart", _apart()).checkpoint()

    def changed(sites: DataFrame, own: str, far: str, near: str) -> DataFrame:
        nearest = pairs.groupBy("aoi_id", F.col(own).alias("site_rank")).agg(F.min("apart").alias("apart"))
        close = F.coalesce(F.col("apart") <= tolerance_m, F.lit(False))
        return sites.join(nearest, ["aoi_id", "site_rank"], "left").select(
            "aoi_id", F.when(close, near).otherwise(far).alias("change"), *columns[1:], F.round("apart", 2).alias("distance_m"))

    return changed(after, "_a", "new", "kept").unionByName(changed(before, "_b", "lost", "kept").where("change = 'lost'"))
