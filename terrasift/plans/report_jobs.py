"""Jobs over earlier runs and their reports: manifests read back, labels and briefs,
ranking replies, run-to-run drift checks and small AOI catalog reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.config import DRIFT_TOLERANCE_M, NO_GIT_SHA, TOP_K_SITES
from terrasift.functions.grid import cell_of
from terrasift.functions.text import (bbox_key, f1_label, f2_label, fixed_decimals_exact, parse_wkt_point,
                                      table_head, table_line, wkt_point)
from terrasift.functions.utm import aoi_metric_epsg, with_lonlat, with_utm
from terrasift.operators.aoi import aoi_grids, valid_aois
from terrasift.operators.canopy import GRID_COLS, flagged_cells
from terrasift.operators.dbscan import dbscan
from terrasift.operators.neighbors import within_distance_pairs
from terrasift.session import output_root
from terrasift.sources.manifests import manifest_sites, provenance_document, valid_runs
from terrasift.sources.rankings import parse_replies
from terrasift.sources.tables import Tables

SCAN_COLS = ["run_id", "site_order", "rank", "centroid_wkt", "centroid_lon", "centroid_lat",
             "cluster_size", "cluster_label", "f1", "f2"]


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_sites(Tables(spark, data_dir).saved_manifests)


# ---------------------------------------------------------------- manifests


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved manifests of either layout read back as site rows in rank order."""
    return _sites(spark, data_dir).select(*SCAN_COLS)


def manifest_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's saved sites restated in the provenance layout.

    One provenance document per run is also written as JSON text.
    """
    t = Tables(spark, data_dir)
    runs = t.runs.select("run_id", F.coalesce("git_sha", F.lit(NO_GIT_SHA)).alias("git_sha"),
                         F.col("seed").alias("seed_used"), "shots_path", "index_path",
                         "anomaly_path", "ranking_path")
    details = (_sites(spark, data_dir).join(runs, "run_id").withColumn("f2", five_decimals(F.col("f2")))
               .select("run_id", "pos", "git_sha", "seed_used", "shots_path", "index_path", "anomaly_path", "ranking_path",
                       "rank", "centroid_wkt", "cluster_label", "cluster_size", "f1", "f2")).persist()
    out = output_root(spark, "manifest_provenance", data_dir) + "/documents"
    (provenance_document(details, "run_id").select("run_id", F.col("manifest").alias("value")).repartition("run_id")
     .write.mode("overwrite").partitionBy("run_id").text(out))
    return details.withColumnRenamed("rank", "site_rank")


def five_decimals(f2: Column) -> Column:
    """A soil index as provenance documents state it."""
    return F.when(f2.isNotNull(), fixed_decimals_exact(f2, 5).cast("double"))


def site_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable canopy-flag and soil-index labels for each saved site."""
    return _sites(spark, data_dir).select("run_id", "site_order", f1_label(F.col("f1")).alias("f1_label"),
                                          f2_label(F.col("f2")).alias("f2_label"))


def brief_of(sites: DataFrame, group: str) -> DataFrame:
    """One markdown table of sites per ``group``. ``sites`` has ``site_order, centroid_wkt,
    cluster_size, f1, f2``; a group has few sites, so they are gathered into one text."""
    line = table_line([F.col("site_order").cast("string"), F.col("centroid_wkt"), F.col("cluster_size").cast("string"),
                       f1_label(F.col("f1")), f2_label(F.col("f2"))])
    lines = sites.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("site_order", line.alias("line")))).alias("_l"))
    return lines.select(group, F.size("_l").cast("int").alias("sites"),
                        F.concat_ws("\n", F.lit(table_head()), F.col("_l.line")).alias("brief"))


def site_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """One padded markdown table of sites per run, for a reviewer or ranking service."""
    return brief_of(_sites(spark, data_dir), "run_id")


# ---------------------------------------------------------------- AOI reports


def wkt_format(spark: SparkSession, data_dir: str, places: int = 6) -> DataFrame:
    """Each valid AOI's box centre as a WKT point with ``places`` decimals."""
    a = valid_aois(Tables(spark, data_dir).aois)
    lon = (F.col("lon_min") + F.col("lon_max")) / 2
    lat = (F.col("lat_min") + F.col("lat_max")) / 2
    return a.select("aoi_id", wkt_point(lon, lat, places).alias("centre_wkt"))


def bbox_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each AOI labelled with its box at two decimals, and how many AOIs share the label."""
    a = Tables(spark, data_dir).aois.select("aoi_id", bbox_key().alias("bbox_key"))
    sharing = a.groupBy("bbox_key").agg(F.count(F.lit(1)).alias("sharing"))
    return a.join(sharing, "bbox_key").select("aoi_id", "bbox_key", "sharing")


def pending_aois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid AOIs with no earlier run (identity is the AOI id, not its rounded box)."""
    t = Tables(spark, data_dir)
    return valid_aois(t.aois).select("aoi_id").join(t.runs.select("aoi_id"), "aoi_id", "left_anti")


def _zones(aois: DataFrame) -> DataFrame:
    return aois.select("aoi_id", aoi_metric_epsg().alias("epsg"),
                       ((F.col("lon_min") + F.col("lon_max")) / 2).alias("centre_lon"),
                       ((F.col("lat_min") + F.col("lat_max")) / 2).alias("centre_lat"))


def wkt_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metres from each saved site centroid to its AOI's box centre, in the AOI's zone."""
    t = Tables(spark, data_dir)
    s = _sites(spark, data_dir).join(t.runs.select("run_id", "aoi_id"), "run_id")
    s = s.join(_zones(t.aois), "aoi_id")
    s = with_utm(s, "centroid_lon", "centroid_lat", "epsg", "_x", "_y")
    s = with_utm(s, "centre_lon", "centre_lat", "epsg", "_cx", "_cy")
    return s.select("run_id", "site_order", "aoi_id",
                    F.sqrt((F.col("_x") - F.col("_cx")) ** 2 + (F.col("_y") - F.col("_cy")) ** 2)
                    .alias("distance_m"))


def sample_at_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canopy layer f1 at each saved site centroid; NULL off the grid or unparsed.

    Only flagged cells are looked up (a join on the cell), so the dense layer is never
    built: an on-grid cell that is not flagged holds 0.
    """
    t = Tables(spark, data_dir)
    grids = aoi_grids(t.aois)
    s = (_sites(spark, data_dir).join(t.runs.select("run_id", "aoi_id"), "run_id")
         .join(grids.select(*GRID_COLS), "aoi_id"))
    r, c = cell_of(F.col("centroid_lon"), F.col("centroid_lat"), round_places=4)
    s = s.select("run_id", "site_order", "aoi_id", r.alias("r"), c.alias("c"))
    flags = flagged_cells(t.shots, t.aois, grids).withColumn("_flag", F.lit(1.0))
    return (s.join(flags, ["aoi_id", "r", "c"], "left")
            .select("run_id", "site_order", "aoi_id",
                    F.when(F.col("r").isNotNull(), F.coalesce("_flag", F.lit(0.0))).alias("f1")))


# ---------------------------------------------------------------- rankings


def parse_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ranking replies parsed into ranked site rows; invalid replies keep raw text.

    The parsed rows are also written as a rankings table.
    """
    parsed = parse_replies(Tables(spark, data_dir).ranking_replies).persist()
    parsed.write.mode("overwrite").parquet(output_root(spark, "parse_rankings", data_dir) + "/rankings")
    return parsed


def _run_order(runs: DataFrame, valid: DataFrame) -> DataFrame:
    """Runs with a valid manifest and their ``started_at`` order key."""
    return runs.join(valid, "run_id", "left_semi").select(
        "run_id", "aoi_id", "started_at",
        F.struct(F.col("started_at"), F.col("run_id")).alias("_order"))


def ranking_vs_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest site of the AOI's latest run for each parsed ranking entry."""
    t = Tables(spark, data_dir)
    entries = parse_replies(t.ranking_replies).where(F.col("centroid_wkt").isNotNull())
    elon, elat = parse_wkt_point(F.col("centroid_wkt"))
    entries = entries.select("reply_id", "aoi_id", "pos", elon.alias("e_lon"), elat.alias("e_lat")) \
        .where(F.col("e_lon").isNotNull())
    ordered = _run_order(t.runs, valid_runs(t.saved_manifests))
    latest = ordered.groupBy("aoi_id").agg(F.max("_order").alias("_o")).select(
        "aoi_id", F.col("_o.run_id").alias("run_id"))
    sites = (_sites(spark, data_dir).where(F.col("centroid_lon").isNotNull())
             .join(latest, "run_id").select("aoi_id", "run_id", "site_order", "centroid_lon", "centroid_lat"))
    pairs = (entries.join(_zones(t.aois).select("aoi_id", "epsg"), "aoi_id")
             .join(sites, "aoi_id"))
    pairs = with_utm(with_utm(pairs, "e_lon", "e_lat", "epsg", "_ex", "_ey"),
                     "centroid_lon", "centroid_lat", "epsg", "_sx", "_sy")
    d = F.sqrt((F.col("_ex") - F.col("_sx")) ** 2 + (F.col("_ey") - F.col("_sy")) ** 2)
    best = pairs.groupBy("reply_id", "pos", "run_id").agg(
        F.min(F.struct(d.alias("distance_m"), F.col("site_order"))).alias("_b"))
    return best.select("reply_id", "pos", "run_id", F.col("_b.site_order").alias("site_order"),
                       F.col("_b.distance_m").alias("distance_m"))


# ---------------------------------------------------------------- run comparison


def _baseline_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(runs compared with their AOI's baseline, projected sites of valid runs)."""
    t = Tables(spark, data_dir)
    ordered = _run_order(t.runs, valid_runs(t.saved_manifests))
    base = ordered.groupBy("aoi_id").agg(F.min("_order").alias("_o")).select(
        "aoi_id", F.col("_o.run_id").alias("baseline_run_id"))
    others = (ordered.join(base, "aoi_id").where(F.col("run_id") != F.col("baseline_run_id"))
              .select("aoi_id", "run_id", "baseline_run_id")
              .join(_zones(t.aois).select("aoi_id", "epsg"), "aoi_id"))
    sites = _sites(spark, data_dir).select("run_id", "site_order", "centroid_lon", "centroid_lat")
    return others, sites


def _drifts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    others, sites = _baseline_pairs(spark, data_dir)
    mine = others.join(sites, "run_id").select("aoi_id", "run_id", "baseline_run_id", "epsg",
                                                "site_order", F.col("centroid_lon").alias("a_lon"),
                                                F.col("centroid_lat").alias("a_lat"))
    theirs = others.join(sites.withColumnRenamed("run_id", "baseline_run_id"), "baseline_run_id").select(
        "aoi_id", "run_id", "baseline_run_id", "epsg", "site_order",
        F.col("centroid_lon").alias("b_lon"), F.col("centroid_lat").alias("b_lat"))
    both = mine.join(theirs, ["aoi_id", "run_id", "baseline_run_id", "epsg", "site_order"], "full")
    both = with_utm(with_utm(both, "a_lon", "a_lat", "epsg", "_ax", "_ay"), "b_lon", "b_lat", "epsg", "_bx", "_by")
    drift = F.sqrt((F.col("_ax") - F.col("_bx")) ** 2 + (F.col("_ay") - F.col("_by")) ** 2)
    return both.withColumn("drift_m", drift), others


def site_register(spark: SparkSession, data_dir: str, apart_m: float = DRIFT_TOLERANCE_M) -> DataFrame:
    """The sites of all saved runs merged into one register per AOI.

    Sightings at most ``apart_m`` apart are one site, also through a chain of others. A site is
    named by its first sighting (``lead_run_id, lead_order``); it also has the number and mean
    confidence of the ranking entries near any of its sightings.
    """
    t = Tables(spark, data_dir)
    zones = valid_aois(t.aois).select("aoi_id", aoi_metric_epsg().alias("epsg"))
    seen = (_sites(spark, data_dir).where("centroid_lon is not null").join(t.runs.select("run_id", "aoi_id"), "run_id")
            .join(zones, "aoi_id").select("aoi_id", "run_id", "site_order", "rank", "epsg", "centroid_lon", "centroid_lat"))
    seen = with_utm(seen, "centroid_lon", "centroid_lat", "epsg", "x", "y")
    # With one point enough for a cluster, clusters are the chains.
    key = ["run_id", "site_order"]
    chained = dbscan(seen, key, key, apart_m, 1).checkpoint()

    lon, lat = parse_wkt_point(F.col("centroid_wkt"))
    entries = (parse_replies(t.ranking_replies).join(zones, "aoi_id")
               .select("aoi_id", "reply_id", "pos", "confidence", "epsg", lon.alias("lon"), lat.alias("lat")).where("lon is not null"))
    entries = with_utm(entries, "lon", "lat", "epsg", "x", "y").select("aoi_id", "reply_id", "pos", "confidence", "x", "y")
    near = within_distance_pairs(entries, chained.select("aoi_id", "cluster", "x", "y"), apart_m)
    ranked = (near.select("aoi_id", F.col("r_cluster").alias("cluster"), "l_reply_id", "l_pos", "l_confidence").distinct()
              .groupBy("aoi_id", "cluster").agg(F.count(F.lit(1)).alias("entries"), F.avg("l_confidence").alias("confidence")))

    sites = chained.groupBy("aoi_id", "cluster", "epsg").agg(
        F.count(F.lit(1)).alias("sightings"), F.count_distinct("run_id").alias("runs"), F.min("rank").alias("best_rank"),
        F.avg("x").alias("_x"), F.avg("y").alias("_y"))
    runs = chained.groupBy("aoi_id").agg(F.count_distinct("run_id").alias("aoi_runs"))
    merged = with_lonlat(sites, "_x", "_y", "epsg", "centroid_lon", "centroid_lat").join(runs, "aoi_id")
    return merged.join(ranked, ["aoi_id", "cluster"], "left").select(
        "aoi_id", F.col("cluster.run_id").alias("lead_run_id"), F.col("cluster.site_order").alias("lead_order"),
        *(F.col(c).cast("int") for c in ("sightings", "runs", "aoi_runs", "best_rank")), "centroid_lon", "centroid_lat",
        F.coalesce("entries", F.lit(0)).cast("int").alias("entries"), "confidence")


def run_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift in metres between each run's sites and its AOI's baseline run, by rank position."""
    d, _ = _drifts(spark, data_dir)
    return d.select("aoi_id", "run_id", "baseline_run_id", "site_order", "drift_m",
                    (F.col("drift_m") <= F.lit(DRIFT_TOLERANCE_M)).alias("within_50m"))


def check_determinism(spark: SparkSession, data_dir: str, compared: int = TOP_K_SITES,
                      tolerance_m: float = DRIFT_TOLERANCE_M) -> DataFrame:
    """Whether each run's first sites stayed within the tolerance of the baseline run."""
    d, others = _drifts(spark, data_dir)
    _, sites = _baseline_pairs(spark, data_dir)
    counts = sites.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    runs = (others.join(counts, "run_id", "left")
            .join(counts.withColumnRenamed("run_id", "baseline_run_id").withColumnRenamed("_n", "_bn"),
                  "baseline_run_id", "left")
            .select("aoi_id", "run_id", "baseline_run_id",
                    F.coalesce("_n", F.lit(0)).alias("site_count"),
                    F.coalesce("_bn", F.lit(0)).alias("baseline_site_count")))
    limit = F.least(F.lit(compared), F.col("site_count"), F.col("baseline_site_count"))
    cmp = (d.join(runs.select("run_id", "site_count", "baseline_site_count"), "run_id")
           .where(F.col("site_order") <= limit)
           .groupBy("run_id").agg(F.max("drift_m").alias("max_drift_m"),
                                  F.count(F.lit(1)).alias("_pairs"),
                                  F.count(F.when(F.col("drift_m") <= F.lit(tolerance_m), 1)).alias("_ok")))
    out = runs.join(cmp, "run_id", "left")
    passed = ((F.col("site_count") >= 1) & (F.col("baseline_site_count") >= 1)
              & (F.col("site_count") == F.col("baseline_site_count"))
              & (F.coalesce("_ok", F.lit(0)) == F.coalesce("_pairs", F.lit(0))))
    return out.select("aoi_id", "run_id", "baseline_run_id", "site_count", "baseline_site_count",
                      "max_drift_m", passed.alias("passed"))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what the simpler report jobs return. Tests compare each job with its statement.

MANIFEST_SITES_CTE = """
m AS (
  SELECT run_id, body FROM saved_manifests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.identified_anomaly_footprints_details') = 'ARRAY'),
e AS (
  SELECT run_id, CAST(i - 1 AS INTEGER) AS pos,
         json_extract(body, '$.identified_anomaly_footprints_details[' || CAST(i - 1 AS VARCHAR) || ']') AS s
  FROM (SELECT *, unnest(range(1, CAST(json_array_length(body, '$.identified_anomaly_footprints_details') AS BIGINT) + 1)) AS i FROM m)),
f AS (
  SELECT run_id, pos,
    CASE WHEN json_type(s, '$.rank_in_script') IN ('UBIGINT', 'BIGINT') THEN CAST(s ->> '$.rank_in_script' AS INTEGER) END AS rank,
    s ->> '$.centroid_wkt_epsg4326' AS centroid_wkt,
    CAST(coalesce(s ->> '$.cluster_size', s ->> '$.cluster_size_in_pixels') AS BIGINT) AS cluster_size,
    CAST(coalesce(s ->> '$.cluster_label', s ->> '$.cluster_label_from_dbscan') AS INTEGER) AS cluster_label,
    CAST(coalesce(s ->> '$.f1_value', s ->> '$.feature_f1_canopy_depression_flag') AS DOUBLE) AS f1,
    CAST(coalesce(s ->> '$.f2_value', s ->> '$.feature_f2_soil_index_value') AS DOUBLE) AS f2
  FROM e),
sites AS (
  SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY rank ASC NULLS LAST, pos) AS INTEGER) AS site_order,
         rank, centroid_wkt,
         TRY_CAST(regexp_extract(centroid_wkt, '^\\s*POINT\\s*\\(\\s*([-+0-9.eE]+)\\s+([-+0-9.eE]+)\\s*\\)\\s*$', 1) AS DOUBLE) AS centroid_lon,
         TRY_CAST(regexp_extract(centroid_wkt, '^\\s*POINT\\s*\\(\\s*([-+0-9.eE]+)\\s+([-+0-9.eE]+)\\s*\\)\\s*$', 2) AS DOUBLE) AS centroid_lat,
         cluster_size, cluster_label, f1, f2
  FROM f)
"""

MANIFEST_SCAN_SQL = "WITH" + MANIFEST_SITES_CTE + """
SELECT run_id, site_order, rank, centroid_wkt, centroid_lon, centroid_lat, cluster_size,
       cluster_label, f1, f2 FROM sites
"""

SITE_LABELS_SQL = "WITH" + MANIFEST_SITES_CTE + """
SELECT run_id, site_order,
       CASE WHEN f1 IS NULL THEN 'GEDI data N/A' WHEN f1 = 1.0 THEN 'Canopy < 30m'
            WHEN f1 = 0.0 THEN 'Canopy >= 30m' ELSE 'Unknown' END AS f1_label,
       CASE WHEN f2 IS NULL THEN 'N/A' ELSE format('{:.4f}', f2) END AS f2_label
FROM sites
"""

PENDING_AOIS_SQL = """
SELECT aoi_id FROM aois
WHERE lon_min < lon_max AND lat_min < lat_max AND aoi_id NOT IN (SELECT aoi_id FROM runs)
"""

BBOX_KEY_SQL = """
WITH k AS (
  SELECT aoi_id, format('{:.2f}', lon_min) || '_' || format('{:.2f}', lat_min) || '_' ||
                 format('{:.2f}', lon_max) || '_' || format('{:.2f}', lat_max) AS bbox_key
  FROM aois)
SELECT aoi_id, bbox_key, count(*) OVER (PARTITION BY bbox_key) AS sharing FROM k
"""
