"""Jobs over the optical scene catalog and band tiles: scene choice, tile inspection,
the soil index, clipping to AOIs and regridding onto the AOI grids."""

from __future__ import annotations



from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasift.config import BAND_NODATA, SCENE_COLLECTION, SCENE_END, SCENE_START, TILE_SIZE
from terrasift.functions.grid import cell_lat, cell_lon
from terrasift.functions.utm import with_utm
from terrasift.operators.aoi import aoi_grids, small_table
from terrasift.operators.canopy import GRID_COLS, canopy_layer, dense_cells, zscore
from terrasift.operators.catalog import (band_hrefs, chosen_scenes, current_scenes, has_bands, in_day_range,
                                         least_cloudy, scene_candidates)
from terrasift.operators.imagery import (clip_tiles, clip_windows, nearest_source_pixel, projected_envelopes,
                                         scene_grids, soil_index_pixels, soil_index_tiles)
from terrasift.operators.resample import (bilinear, block_cells, grid_blocks, median_cells, median_of_blocks, nearest,
                                          resample)
from terrasift.session import output_root
from terrasift.sources.raster import cells_to_tiles, read_tiles_back, scan_tiles
from terrasift.sources.tables import Tables

SEARCH = dict(collection=SCENE_COLLECTION, start=SCENE_START, end=SCENE_END)


def only_aois(aois: DataFrame, aoi_ids: Sequence[int] | None) -> DataFrame:
    return aois if aoi_ids is None else aois.where(F.col("aoi_id").isin(*aoi_ids))


# ---------------------------------------------------------------- catalog


def scene_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current scenes of the collection and date range whose footprint meets each AOI."""
    t = Tables(spark, data_dir)
    return scene_candidates(t.aois, t.scenes, **SEARCH).select("aoi_id", "scene_id", "ts", "cloud_cover")


def least_cloudy_scene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each AOI's least cloudy candidate scene (unknown cloud cover counts as 101)."""
    t = Tables(spark, data_dir)
    return least_cloudy(scene_candidates(t.aois, t.scenes, **SEARCH)).select(
        "aoi_id", "scene_id", "cloud_cover", "ts")


def band_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red and near-infrared hrefs of each AOI's chosen scene, only when both exist."""
    t = Tables(spark, data_dir)
    return band_hrefs(chosen_scenes(t.aois, t.scenes, **SEARCH))


def day_range(spark: SparkSession, data_dir: str, start: str = SCENE_START,
              end: str = SCENE_END) -> DataFrame:
    """Current scenes flagged by whether they fall in the whole-day date range."""
    t = Tables(spark, data_dir)
    return current_scenes(t.scenes).select("scene_id", "ts",
                                           in_day_range(F.col("ts"), start, end).alias("in_range"))


# ---------------------------------------------------------------- band tiles


def raster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band tiles as one row per pixel with absolute row and column."""
    t = Tables(spark, data_dir)
    return scan_tiles(t.band_tiles, ["scene_id", "band"])


def nodata_mask(spark: SparkSession, data_dir: str, nodata: int = BAND_NODATA) -> DataFrame:
    """Band pixels with the nodata value turned into NULL."""
    px = raster_scan(spark, data_dir)
    value = F.when(F.col("value") != F.lit(nodata), F.col("value").cast("double"))
    return px.select("scene_id", "band", "r", "c", value.alias("value"),
                     value.isNotNull().alias("valid"))


def raster_profile(spark: SparkSession, data_dir: str, nodata: int = BAND_NODATA) -> DataFrame:
    """Per scene band: CRS, grid size, pixel counts and the range of valid pixels.

    Computed per tile with array functions, then merged, so pixels are never exploded.
    """
    t = Tables(spark, data_dir)
    valid = F.filter("pixels", lambda p: p != F.lit(nodata))
    per_tile = t.band_tiles.select(
        "scene_id", "band", "epsg", (F.col("r0") + F.col("h")).alias("_rh"),
        (F.col("c0") + F.col("w")).alias("_cw"), F.size("pixels").alias("_n"),
        F.size(valid).alias("_v"), F.array_min(valid).alias("_mn"), F.array_max(valid).alias("_mx"))
    return per_tile.groupBy("scene_id", "band").agg(
        F.first("epsg").alias("epsg"), F.max("_rh").cast("int").alias("height"),
        F.max("_cw").cast("int").alias("width"), F.sum("_n").cast("long").alias("pixels"),
        F.sum("_v").cast("long").alias("valid"), F.min("_mn").cast("int").alias("min_value"),
        F.max("_mx").cast("int").alias("max_value"))


def raster_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct pixel values of each scene band, ranked from 1.

    Values are made distinct per tile first; the per-band ranking sees at most one row
    per distinct 16-bit value.
    """
    t = Tables(spark, data_dir)
    vals = (t.band_tiles.select("scene_id", "band", F.explode(F.array_distinct("pixels")).alias("value"))
            .distinct())
    w = Window.partitionBy("scene_id", "band").orderBy("value")
    return vals.select("scene_id", "band", F.row_number().over(w).cast("int").alias("value_rank"),
                       F.col("value").cast("int").alias("value"))


def raster_preview(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """The top-left ``size x size`` pixels of each scene band (tiles pruned first)."""
    t = Tables(spark, data_dir)
    tiles = t.band_tiles.where((F.col("r0") < size) & (F.col("c0") < size))
    px = scan_tiles(tiles, ["scene_id", "band"])
    return px.where((F.col("r") < size) & (F.col("c") < size))


def alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each scene's red and nir bands have the same grid shape."""
    t = Tables(spark, data_dir)
    ext = t.band_tiles.where(F.col("band").isin("red", "nir")).groupBy("scene_id").agg(
        *[F.max(F.when(F.col("band") == b, F.col("r0") + F.col("h"))).cast("int").alias(f"{b}_height")
          for b in ("red", "nir")],
        *[F.max(F.when(F.col("band") == b, F.col("c0") + F.col("w"))).cast("int").alias(f"{b}_width")
          for b in ("red", "nir")])
    both = ext.where(F.col("red_height").isNotNull() & F.col("nir_height").isNotNull())
    return both.select("scene_id", "red_height", "red_width", "nir_height", "nir_width",
                       ((F.col("red_height") == F.col("nir_height"))
                        & (F.col("red_width") == F.col("nir_width"))).alias("aligned"))


def soil_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soil index ``(red - nir) / (red + nir)`` of every pixel present in both bands."""
    t = Tables(spark, data_dir)
    return soil_index_pixels(t.band_tiles)


def raster_sink(spark: SparkSession, data_dir: str, tile: int = TILE_SIZE) -> DataFrame:
    """Soil index of each scene stored as tiles of at most ``tile`` pixels a side.

    Tiles are written with the scene's grid origin and CRS; reading them back gives the
    soil index pixels again.
    """
    t = Tables(spark, data_dir)
    tiles = cells_to_tiles(soil_index_pixels(t.band_tiles), ["scene_id"], tile).persist()
    grid = (scene_grids(t.band_tiles).where(F.col("band") == "red")
            .select("scene_id", "epsg", "x0", "y0", "pixel_size"))
    out = output_root(spark, "raster_sink", data_dir)
    tiles.join(grid, "scene_id", "left").write.mode("overwrite").parquet(out + "/tiles")
    return tiles


# ---------------------------------------------------------------- clipping


def project_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope of each AOI box in the UTM zone of each candidate scene."""
    t = Tables(spark, data_dir)
    cands = scene_candidates(t.aois, t.scenes, **SEARCH).select("aoi_id", "scene_id", "epsg")
    boxes = t.aois.select("aoi_id", "lon_min", "lat_min", "lon_max", "lat_max")
    return projected_envelopes(cands.join(boxes, "aoi_id"))


def soil_windows(spark: SparkSession, data_dir: str, aoi_ids: Sequence[int] | None = None,
                 **search: str) -> DataFrame:
    """Clip window of each AOI's chosen scene (assets with red and nir), with its grid.

    ``aoi_ids`` limits the AOIs; ``search`` may replace the collection, start or end date.
    """
    t = Tables(spark, data_dir)
    chosen = chosen_scenes(only_aois(t.aois, aoi_ids), t.scenes, **SEARCH | search).select("aoi_id", "scene_id", "epsg")
    boxes = t.aois.select("aoi_id", "lon_min", "lat_min", "lon_max", "lat_max")
    env = projected_envelopes(chosen.join(boxes, "aoi_id"))
    grid = (scene_grids(t.band_tiles).where(F.col("band") == "red")
            .select("scene_id", "x0", "y0", "pixel_size"))
    return small_table(clip_windows(env, grid).join(chosen.select("aoi_id", "epsg"), "aoi_id"))


def raster_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen scene bands cut to each AOI's projected envelope, outward to whole pixels."""
    t = Tables(spark, data_dir)
    win = soil_windows(spark, data_dir)
    tiles = t.band_tiles.where(F.col("band").isin("red", "nir"))
    return clip_tiles(tiles, win).select("aoi_id", "band", "r", "c", "value")


def clipped_soil_index(spark: SparkSession, data_dir: str, aoi_ids: Sequence[int] | None = None,
                       stored: DataFrame | None = None, **search: str) -> tuple[DataFrame, DataFrame]:
    """Soil index of each AOI's chosen scene inside its clip window, and the windows.

    AOIs in ``stored`` have windows but are not read again.

    Rows: ``aoi_id, scene_id, r, c`` (window-relative), ``src_r, src_c`` (scene pixel)
    and ``value``.
    """
    t = Tables(spark, data_dir)
    win = soil_windows(spark, data_dir, aoi_ids, **search)
    todo = win if stored is None else win.join(stored, "aoi_id", "left_anti")
    w = todo.select("aoi_id", "scene_id", "r_lo", "r_hi", "c_lo", "c_hi",
                                      "r_top", "c_left")
    meets = ((F.col("r0") <= F.col("r_hi")) & (F.col("r0") + F.col("h") - 1 >= F.col("r_lo"))
             & (F.col("c0") <= F.col("c_hi")) & (F.col("c0") + F.col("w") - 1 >= F.col("c_lo")))
    bounds = ["r_lo", "r_hi", "c_lo", "c_hi", "r_top", "c_left"]
    hit = (t.band_tiles.where(F.col("band").isin("red", "nir")).join(w, "scene_id").where(meets)
           .select("aoi_id", "scene_id", *bounds, "band", "r0", "c0", "h", "w", "pixels"))
    # The window bounds depend on (aoi_id, scene_id) alone, so they ride along as raster
    # keys and the pixels are filtered without joining the windows again.
    px = soil_index_pixels(hit, ["aoi_id", "scene_id", *bounds])
    inside = px.where(
        F.col("r").between(F.col("r_lo"), F.col("r_hi")) & F.col("c").between(F.col("c_lo"), F.col("c_hi")))
    cells = inside.select("aoi_id", "scene_id", (F.col("r") - F.col("r_top")).alias("r"),
                          (F.col("c") - F.col("c_left")).alias("c"), F.col("r").alias("src_r"),
                          F.col("c").alias("src_c"), "value")
    return cells, win


def ingest_soil_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each AOI's clipped soil index as tiles with its grid, skipping stored AOIs.

    AOIs without a usable scene are listed in a ``no_scene`` table. Each run writes only
    AOIs missing from the store, with dynamic partition overwrite, so a stopped run can
    be resumed and never duplicates an AOI.
    """
    t = Tables(spark, data_dir)
    root = output_root(spark, "ingest_soil_index", data_dir)
    grids_path, tiles_path = root + "/grids", root + "/tiles"
    stored = _stored_aois(spark, grids_path)
    cells, win = clipped_soil_index(spark, data_dir, stored=stored)
    todo = win if stored is None else win.join(stored, "aoi_id", "left_anti")
    grid_rows = todo.select("aoi_id", "scene_id", "epsg", "wx0", "wy0", "pixel_size")
    tiles = cells_to_tiles(cells.select("aoi_id", "scene_id", "r", "c", "value"),
                           ["aoi_id", "scene_id"])
    # Tiles first, then the grid rows that mark an AOI as stored.
    tiles.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "aoi_id").parquet(tiles_path)
    grid_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "aoi_id").parquet(grids_path)
    (t.aois.select("aoi_id").join(win.select("aoi_id"), "aoi_id", "left_anti")
     .write.mode("overwrite").parquet(root + "/no_scene"))
    stored_grids = spark.read.parquet(grids_path)
    stored_cells = read_tiles_back(spark.read.parquet(tiles_path), ["aoi_id", "scene_id"])
    return stored_cells.join(stored_grids, ["aoi_id", "scene_id"]).select(
        "aoi_id", "scene_id", "epsg", "wx0", "wy0", "r", "c", "value")


def _stored_aois(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select("aoi_id").distinct()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


# ---------------------------------------------------------------- regridding


def _targets(spark: SparkSession, data_dir: str, win: DataFrame) -> DataFrame:
    """Cells of AOIs with a chosen scene, with true centres projected to the scene CRS."""
    t = Tables(spark, data_dir)
    all_grids = aoi_grids(t.aois)
    grids = all_grids.join(win.select("aoi_id"), "aoi_id")
    cells = dense_cells(grids, sized_by=all_grids).join(grids.select(*GRID_COLS), "aoi_id")
    src = win.select("aoi_id", "epsg", "x0", "y0", "pixel_size", "xmin", "xmax",
                                        "ymin", "ymax")
    centred = cells.select("aoi_id", "r", "c", "cell_id", "width", "height",
                           cell_lon(F.col("c"), 0.5).alias("_lon"), cell_lat(F.col("r"), 0.5).alias("_lat"))
    return with_utm(centred.join(src, "aoi_id"), "_lon", "_lat", "epsg", "_x", "_y")


def regrid_nearest_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soil index on each AOI grid: the source pixel under each target cell centre."""
    cells, win = clipped_soil_index(spark, data_dir)
    targets = nearest_source_pixel(_targets(spark, data_dir, win), "_x", "_y")
    src = cells.select("aoi_id", "src_r", "src_c", F.col("value").alias("_v"))
    return (targets.join(src, ["aoi_id", "src_r", "src_c"], "left")
            .select("aoi_id", "r", "c", "cell_id", F.col("_v").alias("value")))


def regrid_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen-scene soil index brought onto each AOI grid by nearest pixel."""
    return regrid_nearest_layer(spark, data_dir).select("aoi_id", "r", "c", "value")


def regrid_bilinear_layer(spark: SparkSession, data_dir: str, aoi_ids: Sequence[int] | None = None,
                          store: str | None = None, **search: str) -> DataFrame:
    """Soil index on each AOI grid by bilinear (tent-kernel) resampling.

    The kernel half-width in source pixels is ``max(1, target cell size / pixel size)``
    per axis, so downsampling averages every source pixel under a target cell. Weights
    are renormalised over the source pixels that hold a value. With ``store`` the soil index of the
    chosen scenes is kept there as tiles of their own pixels.
    """
    t = Tables(spark, data_dir)
    win = soil_windows(spark, data_dir, aoi_ids, **search)
    wide = (F.col("xmax") - F.col("xmin")) / F.col("width") / F.col("pixel_size")
    high = (F.col("ymax") - F.col("ymin")) / F.col("height") / F.col("pixel_size")
    blocks = grid_blocks(aoi_grids(t.aois)).join(win, "aoi_id").withColumns(
        {"kx": F.greatest(F.lit(1.0), wide), "ky": F.greatest(F.lit(1.0), high)})
    tiles = soil_index_tiles(t.band_tiles.join(win.select("scene_id").distinct(), "scene_id", "left_semi"))
    if store:
        tiles.write.mode("overwrite").parquet(store)
        tiles = spark.read.parquet(store)
    return block_cells(resample(blocks, tiles, bilinear))


def regrid_bilinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen-scene soil index on each AOI grid by bilinear resampling (feature f2)."""
    return regrid_bilinear_layer(spark, data_dir).select("aoi_id", "r", "c", "value")


def soil_index_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median soil index of all summer scenes per AOI cell, so that clouds in one don't decide.

    Each scene gives a cell the index of its pixel under the cell's centre, unless a band lacks the
    pixel or has no data there. scenes counts the indices. The composite is also stored as tiles
    beside its grid table. Only AOIs with a scene that has both bands are covered.
    """
    t = Tables(spark, data_dir)
    matches = scene_candidates(t.aois, t.scenes, **SEARCH).where(has_bands())
    matches = matches.select("aoi_id", "scene_id", "epsg").distinct()
    pixels = (scene_grids(t.band_tiles).where("band = 'red'")
              .select("scene_id", "x0", "y0", "pixel_size", (F.col("height") - 1).alias("r_hi"), (F.col("width") - 1).alias("c_hi")))
    zero, one = F.lit(0), F.lit(1.0)
    sources = matches.join(pixels, "scene_id").withColumns({"r_lo": zero, "c_lo": zero, "kx": one, "ky": one})
    grids = aoi_grids(t.aois).join(matches.select("aoi_id").distinct(), "aoi_id", "left_semi")
    blocks = grid_blocks(grids)
    tiles = soil_index_tiles(t.band_tiles.join(matches, "scene_id", "left_semi"), nodata=BAND_NODATA)
    per_scene = resample(blocks.join(sources, "aoi_id"), tiles, nearest)
    found = median_of_blocks(blocks.join(per_scene.select("aoi_id", "br", "bc", "cells"), ["aoi_id", "br", "bc"], "left"))

    root = output_root(spark, "soil_index_composite", data_dir)
    found.write.mode("overwrite").parquet(root + "/blocks")
    composite = median_cells(spark.read.parquet(root + "/blocks"))
    cells_to_tiles(composite, ["aoi_id"]).write.mode("overwrite").parquet(root + "/tiles")
    grids.select(*GRID_COLS).withColumn("epsg", F.lit(4326)).write.mode("overwrite").parquet(root + "/grids")
    return composite


def anomaly_score_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per AOI cell: z-scored canopy layer plus z-scored nearest-pixel soil index."""
    t = Tables(spark, data_dir)
    f2 = regrid_nearest_layer(spark, data_dir)
    grids = aoi_grids(t.aois).join(soil_windows(spark, data_dir).select("aoi_id"), "aoi_id")
    z1 = zscore(canopy_layer(t.shots, t.aois, grids)).select("aoi_id", "r", "c", F.col("value").alias("z1"))
    z2 = zscore(f2).select("aoi_id", "r", "c", F.col("value").alias("z2"))
    return z1.join(z2, ["aoi_id", "r", "c"], "full").select(
        "aoi_id", "r", "c", "z1", "z2",
        (F.coalesce("z1", F.lit(0.0)) + F.coalesce("z2", F.lit(0.0))).alias("score"))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what the catalog and tile jobs return. Tests compare each job with its statement.

CURRENT_SCENES_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY scene_id
                                 ORDER BY updated_at DESC, cloud_cover DESC NULLS LAST) AS rn
    FROM scenes) WHERE rn = 1),
cand AS (
  SELECT a.aoi_id, cur.*
  FROM aois a JOIN cur
    ON cur.lon_min <= a.lon_max AND cur.lon_max >= a.lon_min
   AND cur.lat_min <= a.lat_max AND cur.lat_max >= a.lat_min
  WHERE a.lon_min < a.lon_max AND a.lat_min < a.lat_max
    AND cur.collection = 'sentinel-2-l2a'
    AND cur.ts BETWEEN TIMESTAMPTZ '2023-06-01 00:00:00+00' AND TIMESTAMPTZ '2023-08-31 23:59:59+00'),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY aoi_id
                                 ORDER BY coalesce(cloud_cover, 101.0) ASC, ts DESC, scene_id ASC) AS rn
    FROM cand) WHERE rn = 1)
"""

SCENE_SEARCH_SQL = "WITH" + CURRENT_SCENES_CTE + "SELECT aoi_id, scene_id, ts, cloud_cover FROM cand"

LEAST_CLOUDY_SCENE_SQL = "WITH" + CURRENT_SCENES_CTE + "SELECT aoi_id, scene_id, cloud_cover, ts FROM best"

BAND_ASSETS_SQL = "WITH" + CURRENT_SCENES_CTE + """
SELECT aoi_id, scene_id, band, assets[band] AS href
FROM best, (VALUES ('red'), ('nir')) b(band)
WHERE map_contains(assets, 'red') AND map_contains(assets, 'nir')
"""

DAY_RANGE_SQL = "WITH" + CURRENT_SCENES_CTE + """
SELECT scene_id, ts,
       ts BETWEEN TIMESTAMPTZ '2023-06-01 00:00:00+00' AND TIMESTAMPTZ '2023-08-31 23:59:59+00' AS in_range
FROM cur
"""

PIXELS_CTE = """
px AS (
  SELECT scene_id, band, CAST(r0 + p // w AS INTEGER) AS r, CAST(c0 + p % w AS INTEGER) AS c,
         CAST(v AS INTEGER) AS value
  FROM (SELECT scene_id, band, r0, c0, w, unnest(pixels) AS v,
               unnest(range(len(pixels))) AS p FROM band_tiles))
"""

RASTER_SCAN_SQL = "WITH" + PIXELS_CTE + "SELECT scene_id, band, r, c, value FROM px"

NODATA_MASK_SQL = "WITH" + PIXELS_CTE + """
SELECT scene_id, band, r, c, CASE WHEN value <> 0 THEN CAST(value AS DOUBLE) END AS value,
       value <> 0 AS valid
FROM px
"""

RASTER_PROFILE_SQL = "WITH" + PIXELS_CTE + """
, ext AS (SELECT scene_id, band, first(epsg) AS epsg, CAST(max(r0 + h) AS INTEGER) AS height,
                 CAST(max(c0 + w) AS INTEGER) AS width FROM band_tiles GROUP BY ALL)
SELECT ext.scene_id, ext.band, epsg, height, width, count(*) AS pixels,
       count(*) FILTER (WHERE value <> 0) AS valid,
       min(value) FILTER (WHERE value <> 0) AS min_value,
       max(value) FILTER (WHERE value <> 0) AS max_value
FROM px JOIN ext USING (scene_id, band)
GROUP BY ext.scene_id, ext.band, epsg, height, width
"""

RASTER_DISTINCT_SQL = "WITH" + PIXELS_CTE + """
SELECT scene_id, band, CAST(row_number() OVER (PARTITION BY scene_id, band ORDER BY value) AS INTEGER)
       AS value_rank, value
FROM (SELECT DISTINCT scene_id, band, value FROM px)
"""

RASTER_PREVIEW_SQL = "WITH" + PIXELS_CTE + """
SELECT scene_id, band, r, c, value FROM px WHERE r < 5 AND c < 5
"""

ALIGNMENT_CHECK_SQL = """
WITH e AS (
  SELECT scene_id,
         max(r0 + h) FILTER (WHERE band = 'red') AS red_height,
         max(c0 + w) FILTER (WHERE band = 'red') AS red_width,
         max(r0 + h) FILTER (WHERE band = 'nir') AS nir_height,
         max(c0 + w) FILTER (WHERE band = 'nir') AS nir_width
  FROM band_tiles GROUP BY scene_id)
SELECT scene_id, CAST(red_height AS INTEGER) AS red_height, CAST(red_width AS INTEGER) AS red_width,
       CAST(nir_height AS INTEGER) AS nir_height, CAST(nir_width AS INTEGER) AS nir_width,
       red_height = nir_height AND red_width = nir_width AS aligned
FROM e WHERE red_height IS NOT NULL AND nir_height IS NOT NULL
"""

SOIL_INDEX_SQL = "WITH" + PIXELS_CTE + """
SELECT rd.scene_id, rd.r, rd.c,
       CASE WHEN rd.value + nr.value <> 0
            THEN CAST(rd.value - nr.value AS DOUBLE) / CAST(rd.value + nr.value AS DOUBLE) END AS value
FROM px rd JOIN px nr ON rd.scene_id = nr.scene_id AND rd.r = nr.r AND rd.c = nr.c
WHERE rd.band = 'red' AND nr.band = 'nir'
"""
