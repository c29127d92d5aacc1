"""Site manifests: reading saved JSON documents back as site rows, and writing them.

Two layouts are accepted. Both hold the array ``identified_anomaly_footprints_details``;
the provenance layout adds code revision, seed and paths and names the site fields
differently. A body counts only when it is a whole, valid JSON object holding that
array.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasift.functions.text import parse_wkt_point

SITE_FIELDS = T.StructType([
    T.StructField("rank_in_script", T.IntegerType()),
    T.StructField("centroid_wkt_epsg4326", T.StringType()),
    T.StructField("cluster_size", T.LongType()),
    T.StructField("cluster_label", T.IntegerType()),
    T.StructField("f1_value", T.DoubleType()),
    T.StructField("f2_value", T.DoubleType()),
    T.StructField("cluster_label_from_dbscan", T.IntegerType()),
    T.StructField("cluster_size_in_pixels", T.LongType()),
    T.StructField("feature_f1_canopy_depression_flag", T.DoubleType()),
    T.StructField("feature_f2_soil_index_value", T.DoubleType()),
])

MANIFEST = T.StructType([
    T.StructField("identified_anomaly_footprints_details", T.ArrayType(SITE_FIELDS)),
])

SITES_KEY = "identified_anomaly_footprints_details"


def json_value(text: Column) -> Column:
    """``text`` as a variant when it is one complete JSON value, else NULL.

    Parsed as the first element of an array whose second is a random mark: whatever ends the value
    early, or follows it, keeps the mark from being the second element.
    """
    mark = uuid.uuid4().hex
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]')))
    alone = F.try_variant_get(pair, "$[1]", "string") == mark
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def json_kind(value: Column) -> Column:
    """Type of a variant as its schema names it, such as ``OBJECT<...>`` or ``STRING``."""
    return F.schema_of_variant(value)


def holds_sites(body: Column) -> Column:
    """True when a manifest is a whole JSON object with an array of sites."""
    value = json_value(body)
    return (json_kind(value).startswith("OBJECT")
            & json_kind(F.try_variant_get(value, "$." + SITES_KEY, "variant")).startswith("ARRAY"))


def manifest_sites(manifests: DataFrame) -> DataFrame:
    """One row per site of every valid manifest, in rank order.

    ``site_order`` counts from 1 by ``rank_in_script`` (missing last), ties by array
    position ``pos`` (0-based). Fields of either layout are merged. The ordering window
    covers one manifest's sites only.
    """
    parsed = manifests.select("run_id", F.from_json("body", MANIFEST).alias("_m"),
                              holds_sites(F.col("body")).alias("_ok"))
    valid = parsed.where(F.col("_ok") & F.col("_m." + SITES_KEY).isNotNull())
    sites = valid.select("run_id", F.posexplode("_m." + SITES_KEY).alias("pos", "_s"))
    w = Window.partitionBy("run_id").orderBy(F.col("_s.rank_in_script").asc_nulls_last(), "pos")
    lon, lat = parse_wkt_point(F.col("_s.centroid_wkt_epsg4326"))
    return sites.select(
        "run_id", F.col("pos").cast("int").alias("pos"),
        F.row_number().over(w).cast("int").alias("site_order"),
        F.col("_s.rank_in_script").alias("rank"),
        F.col("_s.centroid_wkt_epsg4326").alias("centroid_wkt"),
        lon.alias("centroid_lon"), lat.alias("centroid_lat"),
        F.coalesce("_s.cluster_size", "_s.cluster_size_in_pixels").alias("cluster_size"),
        F.coalesce("_s.cluster_label", "_s.cluster_label_from_dbscan").alias("cluster_label"),
        F.coalesce("_s.f1_value", "_s.feature_f1_canopy_depression_flag").alias("f1"),
        F.coalesce("_s.f2_value", "_s.feature_f2_soil_index_value").alias("f2"))


def valid_runs(manifests: DataFrame) -> DataFrame:
    """``run_id`` of every manifest that is valid (possibly with no sites)."""
    parsed = manifests.select("run_id", F.from_json("body", MANIFEST).alias("_m"),
                              holds_sites(F.col("body")).alias("_ok"))
    return parsed.where(F.col("_ok") & F.col("_m." + SITES_KEY).isNotNull()).select("run_id")


def site_document(sites: DataFrame, group_col: str) -> DataFrame:
    """One manifest document per group: its sites ordered by ``rank_in_script``.

    ``sites`` has ``rank_in_script, centroid_wkt_epsg4326, cluster_size, cluster_label,
    f1_value, f2_value``. Sites of one group are few (the largest clusters), so they are
    gathered into one array.
    """
    entry = F.struct("rank_in_script", "centroid_wkt_epsg4326", "cluster_size", "cluster_label",
                     "f1_value", "f2_value")
    docs = sites.groupBy(group_col).agg(F.array_sort(F.collect_list(entry)).alias("_sites"))
    body = F.to_json(F.struct(F.col("_sites").alias(SITES_KEY)), {"ignoreNullFields": "false"})
    return docs.select(group_col, body.alias("manifest"))


def provenance_document(details: DataFrame, group: str) -> DataFrame:
    """One document in the provenance layout per ``group``, as ``manifest``.

    ``details`` has one row per site with ``pos``, its place in the document, the fields ``rank,
    centroid_wkt, cluster_label, cluster_size, f1, f2``, and what the group's search used and made:
    ``git_sha, seed_used, shots_path, index_path, anomaly_path, ranking_path``.
    """
    source = ["git_sha", "seed_used", "shots_path", "index_path", "anomaly_path", "ranking_path"]
    entry = F.struct("pos", F.struct(
        F.col("rank").alias("rank_in_script"), F.col("centroid_wkt").alias("centroid_wkt_epsg4326"),
        F.col("cluster_label").alias("cluster_label_from_dbscan"), F.col("cluster_size").alias("cluster_size_in_pixels"),
        F.col("f1").alias("feature_f1_canopy_depression_flag"), F.col("f2").alias("feature_f2_soil_index_value")).alias("site"))
    docs = details.groupBy(group, *source).agg(F.array_sort(F.collect_list(entry)).alias("_sites"))
    body = F.to_json(F.struct(
        "git_sha", "seed_used",
        F.struct(F.col("shots_path").alias("gedi_l2a_processed_shots_file"),
                 F.col("index_path").alias("sentinel2_derived_soil_index_file_original_res")).alias("input_data_sources"),
        F.struct(F.col("anomaly_path").alias("anomaly_raster_30m_epsg4326"),
                 F.col("ranking_path").alias("gpt_site_ranking_output_json")).alias("derived_data_products"),
        F.transform("_sites", lambda e: e["site"]).alias(SITES_KEY)), {"ignoreNullFields": "false"})
    return docs.select(group, body.alias("manifest"))
