"""The current scene catalog, merged from revisions in batches or as a stream.

The stored catalog keeps one row per scene: the revision with the greatest
``updated_at`` (ties: greater cloud cover, NULL lowest) and the set of revision times
seen. Merging is an aggregation over the stored rows and the new batch, so merging in
any order or batch split gives the same catalog, and merging a batch twice changes
nothing. Each merge writes a new numbered version and never rewrites the one it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.config import SCENE_COLLECTION, SCENE_END, SCENE_START
from terrasift.operators.catalog import has_bands, least_cloudy, scene_candidates
from terrasift.plans.imagery_jobs import CURRENT_SCENES_CTE
from terrasift.session import names_in, output_root
from terrasift.sources.tables import SCENES, Tables
from terrasift.streaming.sources import stream_table

SCENE_COLS = [f.name for f in SCENES.fields]
_ORDER_COLS = ["updated_at", "cloud_cover", "ts", "collection", "epsg",
               "lon_min", "lat_min", "lon_max", "lat_max"]


def merge_revisions(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge scene revisions into a stored catalog (``SCENE_COLS``, ``seen``)."""
    rows = batch.select(*SCENE_COLS, F.array(F.col("updated_at")).alias("seen"))
    if stored is not None:
        rows = stored.select(*SCENE_COLS, "seen").unionByName(rows)
    others = [c for c in SCENE_COLS if c != "scene_id"]
    merged = rows.groupBy("scene_id").agg(
        F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in _ORDER_COLS])).alias("_r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"))
    return merged.select("scene_id", "_r.*", "seen")


def _versions(spark: SparkSession, root: str) -> tuple[int | None, int]:
    """The latest complete version, and the first number not taken by any."""
    numbers = [int(n.removeprefix("version-")) for n in names_in(spark, root) if n.startswith("version-")]
    whole = [n for n in numbers if "_SUCCESS" in names_in(spark, f"{root}/version-{n}")]
    return max(whole, default=None), max(numbers, default=-1) + 1


def read_catalog(spark: SparkSession, root: str) -> DataFrame | None:
    latest, _ = _versions(spark, root)
    return None if latest is None else spark.read.parquet(f"{root}/version-{latest}")


def upsert(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the catalog stored under ``root`` and return the new one.

    A version counts once its writer has marked it complete, so a merge that stops midway
    leaves the version before it in force.
    """
    merged = merge_revisions(read_catalog(spark, root), batch)
    merged.write.parquet(f"{root}/version-{_versions(spark, root)[1]}")
    return read_catalog(spark, root)


def with_revisions(catalog: DataFrame) -> DataFrame:
    return catalog.select(*SCENE_COLS, F.size("seen").cast("int").alias("revisions"))


def scene_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scene table into the stored catalog and return the current catalog."""
    t = Tables(spark, data_dir)
    root = output_root(spark, "scene_catalog_upsert", data_dir) + "/catalog"
    return with_revisions(upsert(spark, root, t.scenes))


def usable_choice(aois: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per AOI, the least cloudy usable summer scene: collection and date range match,
    footprint meets the box and both soil bands exist."""
    cands = scene_candidates(aois, catalog.select(*SCENE_COLS), collection=SCENE_COLLECTION,
                             start=SCENE_START, end=SCENE_END).where(has_bands())
    return least_cloudy(cands).select("aoi_id", "scene_id", "cloud_cover", "ts")


def scene_catalog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scene revisions into the catalog and keep each AOI's current choice.

    Every micro-batch merges its revisions into the stored catalog and rewrites the
    choice table from the merged catalog, so a late revision can change the choice.
    The stream's checkpoint lets a restart pick up only unseen files.
    """
    t = Tables(spark, data_dir)
    root = output_root(spark, "scene_catalog_stream", data_dir)
    catalog_root, choice_path = root + "/catalog", root + "/choice"
    aois = t.aois

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        catalog = upsert(spark, catalog_root, batch)
        usable_choice(aois, catalog).write.mode("overwrite").parquet(choice_path)

    query = (stream_table(spark, data_dir, "scenes").writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", root + "/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    catalog = read_catalog(spark, catalog_root)
    if catalog is None:
        return spark.createDataFrame([], "aoi_id long, scene_id string, cloud_cover double, ts timestamp")
    return spark.read.parquet(choice_path)


# Reference SQL (DuckDB dialect, tables registered as views under their names) for the
# current catalog and the per-AOI choice the stream keeps.
SCENE_CATALOG_STREAM_SQL = "WITH" + CURRENT_SCENES_CTE.replace(
    "AND cur.collection = 'sentinel-2-l2a'",
    "AND cur.collection = 'sentinel-2-l2a' AND map_contains(cur.assets, 'red') "
    "AND map_contains(cur.assets, 'nir')") + "SELECT aoi_id, scene_id, cloud_cover, ts FROM best"

SCENE_CATALOG_UPSERT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scene_id
                               ORDER BY updated_at DESC, cloud_cover DESC NULLS LAST) AS rn
  FROM scenes),
revs AS (SELECT scene_id, CAST(count(DISTINCT updated_at) AS INTEGER) AS revisions
         FROM scenes GROUP BY scene_id)
SELECT r.scene_id, collection, ts, cloud_cover, assets, lon_min, lat_min, lon_max, lat_max, epsg,
       updated_at, revisions
FROM ranked r JOIN revs USING (scene_id) WHERE rn = 1
"""
