"""Jobs over stored shots: validation, filters, the canopy layer, its statistics and
the ranked cells a site search starts from.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and
returns a DataFrame. Jobs that store tables write under ``session.output_root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.config import CELL_OFFSET, GRID_RESOLUTION_DEG, LOW_CANOPY_M, TOP_N_CELLS
from terrasift.functions.grid import cell_lat, cell_lon
from terrasift.operators.aoi import (aoi_grids, good_shots, low_canopy,
                                     shot_counts, shot_status)
from terrasift.operators.canopy import (GRID_COLS, canopy_layer, dense_cells, flagged_cells,
                                        layer_stats, locate_shots, zscore)
from terrasift.operators.ranking import above_cut, rank_within_groups, top_n_per_group
from terrasift.session import output_root
from terrasift.sources.raster import cells_to_tiles
from terrasift.sources.tables import Tables

SCORED_COLS = ["aoi_id", "score_rank", "r", "c", "longitude", "latitude", "value"]


def shots_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shots with the declared schema and label each row ``ok`` or why it is unusable.

    Rows that are not ``ok`` are written to a quarantine table for inspection.
    """
    t = Tables(spark, data_dir)
    labelled = shot_status(t.shots, t.aois)
    quarantine = output_root(spark, "shots_scan", data_dir) + "/quarantine"
    labelled.where(F.col("status") != "ok").write.mode("overwrite").parquet(quarantine)
    return labelled


def shot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shots of good quality inside their AOI's box, edges included, repeats kept."""
    t = Tables(spark, data_dir)
    return good_shots(t.shots, t.aois, only_valid=False)


def low_canopy_filter(spark: SparkSession, data_dir: str,
                      threshold: float = LOW_CANOPY_M) -> DataFrame:
    """Good shots with rh95 strictly under the threshold (NaN and NULL dropped)."""
    t = Tables(spark, data_dir)
    return low_canopy(good_shots(t.shots, t.aois), threshold).select(
        "aoi_id", "latitude", "longitude", "rh95")


def shot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good shots stored per AOI, 0 for AOIs without any."""
    t = Tables(spark, data_dir)
    return shot_counts(t.shots, t.aois)


def grid_define(spark: SparkSession, data_dir: str,
                res: float = GRID_RESOLUTION_DEG) -> DataFrame:
    """Each valid AOI's target grid at ``res`` degrees, fitted exactly to the box."""
    t = Tables(spark, data_dir)
    return aoi_grids(t.aois, res).select(
        "aoi_id", F.lit(4326).alias("epsg"), "x0", "y0", "dx", "dy", "width", "height")


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every valid AOI's grid with value 0."""
    t = Tables(spark, data_dir)
    return dense_cells(aoi_grids(t.aois)).withColumn("value", F.lit(0.0))


def coords_to_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cell of each good stored shot; NULL cell on the east or south edge."""
    t = Tables(spark, data_dir)
    shots = good_shots(t.shots, t.aois).select("aoi_id", "latitude", "longitude", "rh95")
    return locate_shots(shots, aoi_grids(t.aois))


def _canopy(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    grids = aoi_grids(t.aois)
    return canopy_layer(t.shots, t.aois, grids), grids


def canopy_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canopy-depression layer f1 over each valid AOI's whole grid.

    The layer is also stored as 64 x 64 tiles beside its grid table.
    """
    layer, grids = _canopy(spark, data_dir)
    layer = layer.persist()
    out = output_root(spark, "canopy_raster", data_dir)
    (cells_to_tiles(layer.select("aoi_id", "r", "c", "value"), ["aoi_id"])
     .withColumn("layer", F.lit("f1"))
     .write.mode("overwrite").parquet(out + "/tiles"))
    (grids.select(*GRID_COLS).withColumn("epsg", F.lit(4326))
     .write.mode("overwrite").parquet(out + "/grids"))
    return layer.select("aoi_id", "r", "c", "value")


def layer_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, flagged cells, mean and population std of f1 per valid AOI."""
    layer, _ = _canopy(spark, data_dir)
    stats = layer_stats(layer)
    return stats.select("aoi_id", F.col("cells").cast("long"),
                        F.col("total").cast("long").alias("flagged"),
                        "mean", "std")


def zscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """f1 standardised per AOI (0 everywhere for a constant layer)."""
    layer, _ = _canopy(spark, data_dir)
    return zscore(layer).select("aoi_id", "r", "c", F.col("value").alias("z"))


def cell_to_coords(spark: SparkSession, data_dir: str, offset: float = CELL_OFFSET) -> DataFrame:
    """Coordinates of each flagged cell at ``offset`` cells from its north-west corner."""
    t = Tables(spark, data_dir)
    grids = aoi_grids(t.aois)
    flags = flagged_cells(t.shots, t.aois, grids)
    return (flags.join(grids.select(*GRID_COLS), "aoi_id")
            .select("aoi_id", "r", "c",
                    cell_lon(F.col("c"), offset).alias("longitude"),
                    cell_lat(F.col("r"), offset).alias("latitude")))


def scored_canopy(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """z-scored f1 of every cell with its grid, ready for ranking."""
    layer, grids = _canopy(spark, data_dir)
    return zscore(layer), grids


def with_cell_coords(ranked: DataFrame, grids: DataFrame, offset: float) -> DataFrame:
    return (ranked.join(grids.select(*GRID_COLS), "aoi_id")
            .select("aoi_id", "score_rank", "r", "c",
                    cell_lon(F.col("c"), offset).alias("longitude"),
                    cell_lat(F.col("r"), offset).alias("latitude"), "value"))


def score_order() -> list:
    """Descending score, ties broken by the higher cell id."""
    return [F.col("value").desc_nulls_last(), F.col("cell_id").desc()]


def top_n_cells(spark: SparkSession, data_dir: str, n: int = TOP_N_CELLS,
                offset: float = CELL_OFFSET) -> DataFrame:
    """The ``min(n, cells)`` highest-scoring cells of each AOI's z-scored f1."""
    scored, grids = scored_canopy(spark, data_dir)
    best = above_cut(scored.where(F.col("value").isNotNull()), lambda cells: F.lit(n))
    ranked = top_n_per_group(best, ["aoi_id"], score_order(), n)
    return with_cell_coords(ranked, grids, offset)


def sorted_cells(spark: SparkSession, data_dir: str, offset: float = CELL_OFFSET) -> DataFrame:
    """Every valid scored cell of each AOI in descending score order."""
    scored, grids = scored_canopy(spark, data_dir)
    valid = scored.where(F.col("value").isNotNull())
    ranked = rank_within_groups(valid, ["aoi_id"], score_order(), rank_col="score_rank")
    return with_cell_coords(ranked, grids, offset)


def top_fraction_cells(spark: SparkSession, data_dir: str, p: float = 0.01,
                       offset: float = CELL_OFFSET) -> DataFrame:
    """The first ``floor(cells * p)`` cells of each AOI in score order (maybe none)."""
    scored, grids = scored_canopy(spark, data_dir)
    valid = scored.where(F.col("value").isNotNull())
    best = above_cut(valid, lambda cells: F.floor(cells * F.lit(float(p))))
    ranked = rank_within_groups(best, ["aoi_id"], score_order(), rank_col="score_rank")
    kept = ranked.where("score_rank <= wanted")
    return with_cell_coords(kept, grids, offset)


def approx_rh95_quantiles(spark: SparkSession, data_dir: str,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of rh95 per AOI, for monitoring.

    Uses mergeable quantile sketches; rank error is at most ``n / accuracy``.
    """
    t = Tables(spark, data_dir)
    rh = F.col("rh95")
    shots = good_shots(t.shots, t.aois).where(rh.isNotNull() & ~F.isnan(rh))
    return shots.groupBy("aoi_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rh95", 0.5, accuracy).alias("q50"),
        F.percentile_approx("rh95", 0.95, accuracy).alias("q95"))


# Below this many distinct cells an AOI's count is made exact.
EXACT_BELOW = 1000


def approx_flagged_cells(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct low-canopy cells per AOI, for sizing a search.

    A HyperLogLog sketch per AOI gives the estimate; AOIs whose estimate is small
    (where a relative error matters most) are recounted exactly.
    """
    t = Tables(spark, data_dir)
    grids = aoi_grids(t.aois)
    low = low_canopy(good_shots(t.shots, t.aois)).select("aoi_id", "longitude", "latitude")
    cells = (locate_shots(low, grids).where(F.col("r").isNotNull())
             .select("aoi_id", (F.col("r").cast("long") * 1_000_000_000 + F.col("c")).alias("cell")))
    approx = cells.groupBy("aoi_id").agg(F.approx_count_distinct("cell", rsd).alias("approx"))
    margin = int(EXACT_BELOW * (1 + 10 * rsd)) + 1
    small = approx.where(F.col("approx") < margin).select("aoi_id")
    exact = (cells.join(small, "aoi_id").distinct()
             .groupBy("aoi_id").agg(F.count(F.lit(1)).alias("exact")))
    return (approx.join(exact, "aoi_id", "left")
            .select("aoi_id", F.coalesce("exact", "approx").cast("long").alias("cells_approx")))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what the jobs above return. Tests compare each job with its statement.

GRID_CTE = """
grid AS (
  SELECT aoi_id, lon_min, lat_min, lon_max, lat_max,
         CAST(ceil((lon_max - lon_min) / 0.00027::DOUBLE) AS INTEGER) AS width,
         CAST(ceil((lat_max - lat_min) / 0.00027::DOUBLE) AS INTEGER) AS height
  FROM aois WHERE lon_min < lon_max AND lat_min < lat_max),
g AS (
  SELECT *, (lon_max - lon_min) / width AS dx, (lat_max - lat_min) / height AS dy FROM grid),
good AS (
  SELECT s.aoi_id, s.latitude, s.longitude, s.rh95, s.quality_flag
  FROM shots s JOIN g USING (aoi_id)
  WHERE s.quality_flag >= 1 AND s.longitude BETWEEN g.lon_min AND g.lon_max
    AND s.latitude BETWEEN g.lat_min AND g.lat_max),
flags AS (
  SELECT DISTINCT aoi_id, r, c FROM (
    SELECT good.aoi_id,
           CAST(floor((g.lat_max - latitude) / g.dy) AS INTEGER) AS r,
           CAST(floor((longitude - g.lon_min) / g.dx) AS INTEGER) AS c, g.width, g.height
    FROM good JOIN g USING (aoi_id)
    WHERE rh95 < 30.0::DOUBLE AND NOT isnan(rh95))
  WHERE r >= 0 AND r < height AND c >= 0 AND c < width),
cells AS (
  SELECT g.aoi_id, r.r::INTEGER AS r, c.c::INTEGER AS c, r.r * g.width + c.c AS cell_id
  FROM g, LATERAL range(g.height) r(r), LATERAL range(g.width) c(c)),
f1 AS (
  SELECT cells.*, CASE WHEN flags.r IS NULL THEN 0.0 ELSE 1.0 END AS value
  FROM cells LEFT JOIN flags USING (aoi_id, r, c)),
stats AS (
  SELECT aoi_id, count(*) AS cells, sum(value) AS flagged, avg(value) AS mean,
         stddev_pop(value) AS std, min(value) AS mn, max(value) AS mx
  FROM f1 GROUP BY aoi_id),
z AS (
  SELECT f1.aoi_id, r, c, cell_id,
         CASE WHEN mn = mx THEN 0.0 ELSE (value - mean) / std END AS value
  FROM f1 JOIN stats USING (aoi_id)),
ranked AS (
  SELECT z.*, row_number() OVER (PARTITION BY aoi_id ORDER BY value DESC, cell_id DESC) AS score_rank,
         count(*) OVER (PARTITION BY aoi_id) AS n_cells
  FROM z),
ranked_xy AS (
  SELECT ranked.aoi_id, score_rank, r, c, g.lon_min + (c + 1.0::DOUBLE) * g.dx AS longitude,
         g.lat_max - (r + 1.0::DOUBLE) * g.dy AS latitude, value, n_cells
  FROM ranked JOIN g USING (aoi_id))
"""

SHOTS_SCAN_SQL = """
SELECT s.aoi_id, s.latitude, s.longitude, s.rh95, s.quality_flag,
  CASE WHEN a.aoi_id IS NULL OR NOT (a.lon_min < a.lon_max AND a.lat_min < a.lat_max) THEN 'no_aoi'
       WHEN NOT (s.longitude BETWEEN a.lon_min AND a.lon_max AND s.latitude BETWEEN a.lat_min AND a.lat_max) THEN 'outside'
       WHEN NOT (s.quality_flag >= 1) THEN 'bad_quality'
       WHEN s.rh95 IS NULL OR isnan(s.rh95) THEN 'no_height'
       ELSE 'ok' END AS status
FROM shots s LEFT JOIN aois a USING (aoi_id)
"""

SHOT_FILTER_SQL = """
SELECT s.aoi_id, s.latitude, s.longitude, s.rh95, s.quality_flag
FROM shots s JOIN aois a USING (aoi_id)
WHERE s.quality_flag >= 1 AND s.longitude BETWEEN a.lon_min AND a.lon_max
  AND s.latitude BETWEEN a.lat_min AND a.lat_max
"""

LOW_CANOPY_FILTER_SQL = "WITH" + GRID_CTE + """
SELECT aoi_id, latitude, longitude, rh95 FROM good WHERE rh95 < 30.0::DOUBLE AND NOT isnan(rh95)
"""

SHOT_COUNT_SQL = """
SELECT a.aoi_id, count(s.aoi_id) AS shots
FROM aois a LEFT JOIN shots s
  ON s.aoi_id = a.aoi_id AND s.quality_flag >= 1
 AND s.longitude BETWEEN a.lon_min AND a.lon_max AND s.latitude BETWEEN a.lat_min AND a.lat_max
GROUP BY a.aoi_id
"""

GRID_DEFINE_SQL = "WITH" + GRID_CTE + """
SELECT aoi_id, 4326 AS epsg, lon_min AS x0, lat_max AS y0, dx, dy, width, height FROM g
"""

GRID_CELLS_SQL = "WITH" + GRID_CTE + """
SELECT aoi_id, r, c, cell_id, 0.0 AS value FROM cells
"""

COORDS_TO_CELL_SQL = "WITH" + GRID_CTE + """
SELECT aoi_id, latitude, longitude, rh95,
       CASE WHEN ok THEN r END AS r, CASE WHEN ok THEN c END AS c
FROM (
  SELECT good.aoi_id, latitude, longitude, rh95, r, c,
         r >= 0 AND r < height AND c >= 0 AND c < width AS ok
  FROM (SELECT good.*, CAST(floor((g.lat_max - latitude) / g.dy) AS INTEGER) AS r,
               CAST(floor((longitude - g.lon_min) / g.dx) AS INTEGER) AS c, g.width, g.height
        FROM good JOIN g USING (aoi_id)) good)
"""

CANOPY_RASTER_SQL = "WITH" + GRID_CTE + "SELECT aoi_id, r, c, value FROM f1"

LAYER_STATS_SQL = "WITH" + GRID_CTE + """
SELECT aoi_id, cells, CAST(flagged AS BIGINT) AS flagged, mean, std FROM stats
"""

ZSCORE_SQL = "WITH" + GRID_CTE + "SELECT aoi_id, r, c, value AS z FROM z"

CELL_TO_COORDS_SQL = "WITH" + GRID_CTE + """
SELECT flags.aoi_id, r, c, g.lon_min + (c + 1.0::DOUBLE) * g.dx AS longitude,
       g.lat_max - (r + 1.0::DOUBLE) * g.dy AS latitude
FROM flags JOIN g USING (aoi_id)
"""

TOP_N_CELLS_SQL = "WITH" + GRID_CTE + """
SELECT aoi_id, score_rank, r, c, longitude, latitude, value FROM ranked_xy WHERE score_rank <= 2000
"""

SORTED_CELLS_SQL = "WITH" + GRID_CTE + """
SELECT aoi_id, score_rank, r, c, longitude, latitude, value FROM ranked_xy
"""

TOP_FRACTION_CELLS_SQL = "WITH" + GRID_CTE + """
SELECT aoi_id, score_rank, r, c, longitude, latitude, value FROM ranked_xy
WHERE score_rank <= floor(n_cells * 0.01::DOUBLE)
"""
