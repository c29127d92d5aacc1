"""Optical imagery on band tiles: soil index, projected boxes, clipping and regridding.

Band tiles hold ``h x w`` row-major pixels of one band at ``(r0, c0)`` of a scene's UTM
pixel grid (origin ``x0, y0`` top-left, square pixels of ``pixel_size`` metres).
Pixel ``(r, c)`` covers ``x`` in ``[x0 + c*p, x0 + (c+1)*p)`` and ``y`` in
``(y0 - (r+1)*p, y0 - r*p]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.config import EDGE_POINTS
from terrasift.functions.utm import with_utm
from terrasift.sources.raster import cells_to_tiles, read_tiles_back, scan_tiles

SCENE_GRID = ["scene_id", "epsg", "x0", "y0", "pixel_size"]


def index_value(red: Column, nir: Column) -> Column:
    """``(red - nir) / (red + nir)`` in double; NULL where the sum is 0. Not clipped."""
    r = red.cast("double")
    n = nir.cast("double")
    return F.when((r + n) != 0, (r - n) / (r + n))


def soil_index_tiles(tiles: DataFrame, keys: list[str] | None = None, nodata: int | None = None) -> DataFrame:
    """Soil index as tiles: ``*keys, r0, c0, h, w, pixels``.

    ``pixels`` is NULL where red and near infrared add up to 0 or one of them is ``nodata``, and
    NaN where a band lacks the pixel. ``keys`` (default ``scene_id``) identify one raster. The bands
    are read once and gathered per tile; only tiles that lie differently in the two bands are
    taken apart into pixels.
    """
    keys = keys or ["scene_id"]
    key = [*keys, "r0", "c0", "h", "w"]
    bands = [F.first(F.when(F.col("band") == band, F.col("pixels")), ignorenulls=True).alias(band) for band in ("red", "nir")]
    both = tiles.where(F.col("band").isin("red", "nir")).groupBy(*key).agg(*bands)

    def index(red: Column, nir: Column) -> Column:
        value = index_value(red, nir)
        return value if nodata is None else F.when((red != nodata) & (nir != nodata), value)

    aligned = both.where("red is not null and nir is not null").select(*key, F.zip_with("red", "nir", index).alias("pixels"))
    red = scan_tiles(both.where("nir is null").withColumnRenamed("red", "pixels"), keys).withColumnRenamed("value", "red")
    nir = scan_tiles(both.where("red is null").withColumnRenamed("nir", "pixels"), keys).withColumnRenamed("value", "nir")
    loose = red.join(nir, [*keys, "r", "c"]).select(*keys, "r", "c", index(F.col("red"), F.col("nir")).alias("value"))
    return aligned.unionByName(cells_to_tiles(loose, keys))


def soil_index_pixels(tiles: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``*keys, r, c, value`` for every pixel present in both the red and nir band."""
    return read_tiles_back(soil_index_tiles(tiles, keys), keys or ["scene_id"])


def scene_grids(tiles: DataFrame) -> DataFrame:
    """Per scene and band: ``epsg, x0, y0, pixel_size`` and the extent ``height, width``."""
    return tiles.groupBy("scene_id", "band").agg(
        F.first("epsg").alias("epsg"), F.first("x0").alias("x0"), F.first("y0").alias("y0"),
        F.first("pixel_size").alias("pixel_size"),
        F.max(F.col("r0") + F.col("h")).cast("int").alias("height"),
        F.max(F.col("c0") + F.col("w")).cast("int").alias("width"))


def projected_envelopes(pairs: DataFrame, epsg_col: str = "epsg",
                        points_per_edge: int = EDGE_POINTS) -> DataFrame:
    """Envelope ``xmin, ymin, xmax, ymax`` of each AOI box projected to ``epsg_col``.

    ``pairs`` has ``aoi_id, scene_id``, the AOI box and the target EPSG. Each box edge is
    sampled at ``points_per_edge`` evenly spaced points, corners included.
    """
    steps = F.sequence(F.lit(0), F.lit(points_per_edge - 1))
    t = F.col("_i") / F.lit(float(points_per_edge - 1))
    lon0, lon1, lat0, lat1 = (F.col("lon_min"), F.col("lon_max"), F.col("lat_min"), F.col("lat_max"))
    edge_pts = F.array(
        F.struct((lon0 + (lon1 - lon0) * t).alias("lon"), lat0.alias("lat")),
        F.struct((lon0 + (lon1 - lon0) * t).alias("lon"), lat1.alias("lat")),
        F.struct(lon0.alias("lon"), (lat0 + (lat1 - lat0) * t).alias("lat")),
        F.struct(lon1.alias("lon"), (lat0 + (lat1 - lat0) * t).alias("lat")))
    pts = (pairs.select("aoi_id", "scene_id", F.col(epsg_col).alias("_epsg"),
                        *[F.col(c) for c in ("lon_min", "lat_min", "lon_max", "lat_max")],
                        F.explode(steps).alias("_i"))
           .select("aoi_id", "scene_id", "_epsg", F.explode(edge_pts).alias("_pt"))
           .select("aoi_id", "scene_id", "_epsg", F.col("_pt.lon").alias("_lon"),
                   F.col("_pt.lat").alias("_lat")))
    proj = with_utm(pts, "_lon", "_lat", "_epsg", "_x", "_y")
    return proj.groupBy("aoi_id", "scene_id").agg(
        F.min("_x").alias("xmin"), F.min("_y").alias("ymin"),
        F.max("_x").alias("xmax"), F.max("_y").alias("ymax"))


def clip_windows(envelopes: DataFrame, grid: DataFrame) -> DataFrame:
    """Pixel window of each envelope on a scene grid, rounded outward to whole pixels.

    ``grid`` has ``scene_id, x0, y0, pixel_size`` (one row per scene). Returns
    ``c_lo, c_hi, r_lo, r_hi`` (inclusive) and the window corner ``wx0, wy0`` after the
    window is limited to non-negative rows and columns.
    """
    p = F.col("pixel_size")
    w = envelopes.join(grid, "scene_id")
    w = (w.withColumn("c_lo", F.floor((F.col("xmin") - F.col("x0")) / p).cast("int"))
          .withColumn("c_hi", (F.ceil((F.col("xmax") - F.col("x0")) / p) - 1).cast("int"))
          .withColumn("r_lo", F.floor((F.col("y0") - F.col("ymax")) / p).cast("int"))
          .withColumn("r_hi", (F.ceil((F.col("y0") - F.col("ymin")) / p) - 1).cast("int"))
          .withColumn("r_top", F.greatest("r_lo", F.lit(0)))
          .withColumn("c_left", F.greatest("c_lo", F.lit(0)))
          .withColumn("wx0", F.col("x0") + F.col("c_left") * p)
          .withColumn("wy0", F.col("y0") - F.col("r_top") * p))
    return w


def clip_tiles(tiles: DataFrame, windows: DataFrame, value_type: str = "int") -> DataFrame:
    """Pixels of ``tiles`` inside each window, with ``r, c`` relative to the window corner.

    ``windows`` has ``aoi_id, scene_id, r_lo, r_hi, c_lo, c_hi, r_top, c_left``. Tiles
    are pruned to those meeting a window before their pixels are exploded.
    """
    win = windows.select("aoi_id", "scene_id", "r_lo", "r_hi", "c_lo", "c_hi",
                                            "r_top", "c_left")
    meets = ((F.col("r0") <= F.col("r_hi")) & (F.col("r0") + F.col("h") - 1 >= F.col("r_lo"))
             & (F.col("c0") <= F.col("c_hi")) & (F.col("c0") + F.col("w") - 1 >= F.col("c_lo")))
    hit = tiles.join(win, "scene_id").where(meets)
    px = scan_tiles(hit, ["aoi_id", "scene_id", "band"], value_type,
                    keep_cols=["r_lo", "r_hi", "c_lo", "c_hi", "r_top", "c_left"])
    inside = (F.col("r").between(F.col("r_lo"), F.col("r_hi"))
              & F.col("c").between(F.col("c_lo"), F.col("c_hi")))
    return px.where(inside).select(
        "aoi_id", "scene_id", "band",
        (F.col("r") - F.col("r_top")).alias("r"), (F.col("c") - F.col("c_left")).alias("c"),
        F.col("r").alias("src_r"), F.col("c").alias("src_c"), "value")


def nearest_source_pixel(targets: DataFrame, x: str, y: str) -> DataFrame:
    """Add ``src_r, src_c``: the pixel holding each projected target point.

    ``targets`` carries the source grid columns ``x0, y0, pixel_size``.
    """
    p = F.col("pixel_size")
    return (targets.withColumn("src_c", F.floor((F.col(x) - F.col("x0")) / p).cast("int"))
            .withColumn("src_r", F.floor((F.col("y0") - F.col(y)) / p).cast("int")))
