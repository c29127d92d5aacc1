"""Jobs that turn catalogued lidar granules into stored shots per AOI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.config import LIDAR_PRODUCT, LIDAR_SUFFIXES, LIDAR_VERSION
from terrasift.operators.aoi import inside_box
from terrasift.operators.catalog import granules_for_aois, lidar_granules
from terrasift.session import output_root
from terrasift.sources.lidar import flatten_beams, profile_rh95, with_dataset_keys
from terrasift.sources.tables import SHOTS, Tables

SHOT_COLS = ["aoi_id", "latitude", "longitude", "rh95", "quality_flag"]


def _suffix_ok() -> F.Column:
    ok = F.lit(False)
    for s in LIDAR_SUFFIXES:
        ok = ok | F.col("path").endswith(s)
    return ok


def beam_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beams of lidar files that can yield shots, with their shot count."""
    t = Tables(spark, data_dir)
    files = t.granules.where(_suffix_ok()).select("granule_id").distinct()
    beams = with_dataset_keys(t.beams.where(F.col("rh").isNotNull()))
    kept = beams.where(F.col("beam").startswith("BEAM") & F.col("complete")).join(
        files, "granule_id", "left_semi")
    return kept.select("granule_id", "beam",
                       F.size(F.col("geolocation")[F.col("lat_key")]).cast("int").alias("shots"))


def dataset_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latitude, longitude and quality datasets each beam's shots come from."""
    t = Tables(spark, data_dir)
    return with_dataset_keys(t.beams).select("granule_id", "beam", "lat_key", "lon_key",
                                             "quality_key", "complete")


def beam_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per shot position of every complete beam."""
    t = Tables(spark, data_dir)
    return flatten_beams(t.beams)


def rh95_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """rh95 of every relative-height profile longer than 95 values."""
    t = Tables(spark, data_dir)
    return profile_rh95(t.beams)


def granule_search(spark: SparkSession, data_dir: str, product: str = LIDAR_PRODUCT,
                   version: str = LIDAR_VERSION) -> DataFrame:
    """Per valid AOI, the catalogued granules of a product and version meeting its box."""
    t = Tables(spark, data_dir)
    g = t.granules.where((F.col("short_name") == product) & (F.col("version") == version)) \
        .dropDuplicates(["granule_id"])
    return granules_for_aois(t.aois, g).select("aoi_id", "granule_id", "path", "acquired_at")


def shots_from_granules(aois: DataFrame, granules: DataFrame, beams: DataFrame,
                        more: tuple[str, ...] = ()) -> DataFrame:
    """Good shots inside each valid AOI from the lidar files whose footprint meets it.

    A shot inside two AOIs appears under each; identical shots are all kept; NaN rh95 is
    kept, and shots whose profile is too short are dropped. ``more`` names further columns
    to keep, such as ``granule_id``.
    """
    files = lidar_granules(granules, LIDAR_PRODUCT, LIDAR_VERSION, LIDAR_SUFFIXES)
    pairs = granules_for_aois(aois, files).select(
        "aoi_id", "granule_id", *[F.col("a_" + c).alias(c)
                                  for c in ("lon_min", "lat_min", "lon_max", "lat_max")])
    shots = flatten_beams(beams.join(files.select("granule_id"), "granule_id",
                                     "left_semi"))
    usable = shots.where(F.col("rh_len") > 95).where(F.col("quality_flag") >= 1)
    return (usable.join(pairs, "granule_id")
            .where(inside_box())
            .select(*[F.col(c).cast(SHOTS[c].dataType) for c in SHOT_COLS], *more))


def ingest_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store good shots per AOI from the lidar catalog, skipping AOIs already stored.

    Shots are written partitioned by ``aoi_id`` with dynamic partition overwrite, so a run
    replaces only the AOIs it processes; an AOI without shots writes nothing. A stopped
    run leaves whole partitions only, and the next run picks up the AOIs still missing.
    Returns the stored shots.
    """
    t = Tables(spark, data_dir)
    store = output_root(spark, "ingest_shots", data_dir) + "/shots"
    aois = t.aois
    try:
        done = spark.read.schema(SHOTS).parquet(store).select("aoi_id").distinct()
        aois = aois.join(done, "aoi_id", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    store_shots(shots_from_granules(aois, t.granules, t.beams), store)
    return spark.read.schema(SHOTS).parquet(store).select(*SHOT_COLS)


def store_shots(shots: DataFrame, path: str) -> None:
    """Write shots partitioned by ``aoi_id``, replacing only the AOIs present.

    Dynamic partition overwrite leaves other AOIs' partitions untouched, and an AOI with
    no shots writes nothing. Rows are range-partitioned on ``(aoi_id, latitude)`` first,
    so each AOI lands in few files while a hot AOI is still split over several tasks.
    """
    (shots.repartitionByRange("aoi_id", "latitude").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("aoi_id").parquet(path))


def shots_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored shots plus the shots ingest would produce, every duplicate kept."""
    t = Tables(spark, data_dir)
    stored = t.shots.select(*SHOT_COLS).withColumn("source", F.lit("stored"))
    ingested = shots_from_granules(t.aois, t.granules, t.beams).withColumn("source", F.lit("ingested"))
    return stored.unionByName(ingested)


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what the beam jobs return. Tests compare each job with its statement.

BEAM_KEYS_CTE = """
bk AS (
  SELECT granule_id, beam, geolocation, flags, rh,
    list_min(list_filter(map_keys(geolocation), lambda k: starts_with(k, 'lat_lowestmode'))) AS lat_key,
    list_min(list_filter(map_keys(geolocation), lambda k: starts_with(k, 'lon_lowestmode'))) AS lon_key,
    list_min(list_filter(map_keys(flags), lambda k: starts_with(k, 'quality_flag'))) AS quality_key
  FROM beams)
"""

DATASET_RESOLVE_SQL = "WITH" + BEAM_KEYS_CTE + """
SELECT granule_id, beam, lat_key, lon_key, quality_key,
       lat_key IS NOT NULL AND lon_key IS NOT NULL AND quality_key IS NOT NULL AS complete
FROM bk
"""

BEAM_FILTER_SQL = "WITH" + BEAM_KEYS_CTE + """
SELECT granule_id, beam, CAST(len(geolocation[lat_key]) AS INTEGER) AS shots
FROM bk
WHERE starts_with(beam, 'BEAM') AND lat_key IS NOT NULL AND lon_key IS NOT NULL
  AND quality_key IS NOT NULL AND rh IS NOT NULL
  AND granule_id IN (SELECT granule_id FROM granules WHERE suffix(path, '.h5') OR suffix(path, '.HDF5'))
"""

BEAM_FLATTEN_SQL = "WITH" + BEAM_KEYS_CTE + """
, fl AS (
  SELECT granule_id, beam, geolocation[lat_key] AS lat, geolocation[lon_key] AS lon,
         flags[quality_key] AS q, rh
  FROM bk
  WHERE starts_with(beam, 'BEAM') AND lat_key IS NOT NULL AND lon_key IS NOT NULL
    AND quality_key IS NOT NULL)
SELECT granule_id, beam, CAST(i - 1 AS INTEGER) AS shot_index, lat[i] AS latitude, lon[i] AS longitude,
       q[i] AS quality_flag, CAST(len(rh[i]) AS INTEGER) AS rh_len,
       CASE WHEN len(rh[i]) > 95 THEN CAST(rh[i][96] AS DOUBLE) END AS rh95
FROM (SELECT *, unnest(range(1, len(lat) + 1)) AS i FROM fl)
"""

RH95_EXTRACT_SQL = """
SELECT granule_id, beam, CAST(i - 1 AS INTEGER) AS shot_index, CAST(rh[i][96] AS DOUBLE) AS rh95
FROM (SELECT *, unnest(range(1, len(rh) + 1)) AS i FROM beams)
WHERE len(rh[i]) > 95
"""

GRANULE_SEARCH_SQL = """
SELECT DISTINCT a.aoi_id, g.granule_id, g.path, g.acquired_at
FROM aois a JOIN granules g
  ON g.lon_min <= a.lon_max AND g.lon_max >= a.lon_min AND g.lat_min <= a.lat_max AND g.lat_max >= a.lat_min
WHERE a.lon_min < a.lon_max AND a.lat_min < a.lat_max
  AND g.short_name = 'GEDI02_A' AND g.version = '002'
"""

INGESTED_SHOTS_CTE = "WITH" + BEAM_KEYS_CTE.rstrip() + """,
files AS (
  SELECT DISTINCT granule_id, lon_min, lat_min, lon_max, lat_max FROM granules
  WHERE short_name = 'GEDI02_A' AND version = '002' AND (suffix(path, '.h5') OR suffix(path, '.HDF5'))),
fl AS (
  SELECT granule_id, geolocation[lat_key] AS lat, geolocation[lon_key] AS lon, flags[quality_key] AS q, rh
  FROM bk WHERE starts_with(beam, 'BEAM') AND lat_key IS NOT NULL AND lon_key IS NOT NULL
    AND quality_key IS NOT NULL),
sh AS (
  SELECT granule_id, lat[i] AS latitude, lon[i] AS longitude, q[i] AS quality_flag,
         CAST(rh[i][96] AS DOUBLE) AS rh95, len(rh[i]) AS n
  FROM (SELECT *, unnest(range(1, len(lat) + 1)) AS i FROM fl)),
ing AS (
  SELECT a.aoi_id, sh.latitude, sh.longitude, sh.rh95, sh.quality_flag
  FROM sh JOIN files f USING (granule_id)
  JOIN aois a ON f.lon_min <= a.lon_max AND f.lon_max >= a.lon_min
             AND f.lat_min <= a.lat_max AND f.lat_max >= a.lat_min
  WHERE a.lon_min < a.lon_max AND a.lat_min < a.lat_max AND sh.n > 95 AND sh.quality_flag >= 1
    AND sh.longitude BETWEEN a.lon_min AND a.lon_max AND sh.latitude BETWEEN a.lat_min AND a.lat_max)
"""

INGEST_SHOTS_SQL = INGESTED_SHOTS_CTE + "SELECT aoi_id, latitude, longitude, rh95, quality_flag FROM ing"

SHOTS_UNION_SQL = INGESTED_SHOTS_CTE + """
SELECT aoi_id, latitude, longitude, rh95, quality_flag, 'stored' AS source FROM shots
UNION ALL
SELECT aoi_id, latitude, longitude, rh95, quality_flag, 'ingested' AS source FROM ing
"""
