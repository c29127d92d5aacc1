"""Catalog lookups: current scene revisions, box-overlap search and scene choice.

Matching AOIs to catalog footprints is a spatial join on grids of several levels, each with
cells twice as wide as the one before. A box lies on the level whose cells are just as
wide as it, so it touches four of them at most, and two boxes meet on the level of the larger
one: small AOIs don't meet all footprints of a wide cell, nor do wide footprints fill many
narrow ones. Each pair is reported once, by the cell holding the lower-left corner of the
boxes' intersection, so no de-duplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.config import (MISSING_CLOUD_COVER, SCENE_COLLECTION, SCENE_END, SCENE_START,
                              SOIL_BANDS)
from terrasift.operators.aoi import valid_aois

BOX = ["lon_min", "lat_min", "lon_max", "lat_max"]


#: Cells are ``2 ** level`` degrees wide.
LEVELS = (-12, 9)


def _own_level(prefix: str) -> Column:
    wide = F.greatest(*(F.col(f"{prefix}{c}_max") - F.col(f"{prefix}{c}_min") for c in ("lon", "lat")), F.lit(2.0 ** LEVELS[0]))
    return F.least(F.ceil(F.log2(wide)), F.lit(LEVELS[1])).cast("int")


def _cells(df: DataFrame, prefix: str, top: Column, mark: str) -> DataFrame:
    """Each box on its own level and those up to ``top``, one row per cell: level, cell, and whether
    the level is its own."""
    level, x, y, own = (f"_{mark}{c}" for c in ("level", "x", "y", "own"))
    df = df.withColumn(own, _own_level(prefix)).withColumn(level, F.explode(F.sequence(own, F.greatest(own, top))))

    def touched(axis: str) -> Column:
        return F.explode(F.sequence(*(F.floor(F.col(f"{prefix}{axis}_{end}") / F.pow(F.lit(2.0), level)) for end in ("min", "max"))))

    return df.withColumn(x, touched("lon")).withColumn(y, touched("lat")).withColumn(own, F.col(own) == F.col(level))


def overlapping_boxes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of rows whose closed boxes meet (touching counts).

    ``left`` has box columns prefixed ``a_`` and ``right`` prefixed ``b_``; other columns
    pass through and must not clash. Boxes must not be inverted. ``left`` is the smaller table: it
    is read twice, and its boxes stand on every level above their own.
    """
    widest = left.agg(F.max(_own_level("a_"))).scalar()
    lc, rc = _cells(left, "a_", F.lit(LEVELS[1]), "a"), _cells(right, "b_", F.coalesce(widest, F.lit(LEVELS[0])), "b")
    joined = lc.join(rc, (F.col("_alevel") == F.col("_blevel")) & (F.col("_ax") == F.col("_bx")) & (F.col("_ay") == F.col("_by")))
    meets = ((F.col("b_lon_min") <= F.col("a_lon_max")) & (F.col("b_lon_max") >= F.col("a_lon_min"))
             & (F.col("b_lat_min") <= F.col("a_lat_max")) & (F.col("b_lat_max") >= F.col("a_lat_min")))
    cell = F.pow(F.lit(2.0), "_alevel")
    owner = ((F.floor(F.greatest("a_lon_min", "b_lon_min") / cell) == F.col("_ax"))
             & (F.floor(F.greatest("a_lat_min", "b_lat_min") / cell) == F.col("_ay")))
    return (joined.where((F.col("_aown") | F.col("_bown")) & meets & owner)
            .drop(*(f"_{mark}{c}" for mark in "ab" for c in ("level", "x", "y", "own"))))


def aoi_boxes(aois: DataFrame) -> DataFrame:
    """Valid AOIs with ``a_``-prefixed box columns."""
    return valid_aois(aois).select("aoi_id", *[F.col(c).alias("a_" + c) for c in BOX])


def current_scenes(scenes: DataFrame) -> DataFrame:
    """One row per scene_id: its revision with the greatest ``updated_at``.

    Between different rows with the same ``updated_at`` the greater cloud cover wins
    (NULL lowest). ``revisions`` counts the distinct ``updated_at`` values seen. This is
    a plain aggregation, so partial results merge before the shuffle.
    """
    order = F.struct(F.col("updated_at"), F.col("cloud_cover"))
    cols = [c for c in scenes.columns if c != "scene_id"]
    return scenes.groupBy("scene_id").agg(
        F.max_by(F.struct(*cols), order).alias("_row"),
        F.count_distinct("updated_at").cast("int").alias("revisions"),
    ).select("scene_id", "_row.*", "revisions")


def day_range_bounds(start: str = SCENE_START, end: str = SCENE_END) -> tuple[Column, Column]:
    """Whole-day range: ``start 00:00:00`` to ``end 23:59:59`` UTC, as timestamps."""
    lo = F.to_timestamp(F.lit(f"{start} 00:00:00+00:00"))
    hi = F.to_timestamp(F.lit(f"{end} 23:59:59+00:00"))
    return lo, hi


def in_day_range(ts: Column, start: str = SCENE_START, end: str = SCENE_END) -> Column:
    lo, hi = day_range_bounds(start, end)
    return (ts >= lo) & (ts <= hi)


def scene_candidates(aois: DataFrame, scenes: DataFrame, collection: str = SCENE_COLLECTION,
                     start: str = SCENE_START, end: str = SCENE_END) -> DataFrame:
    """Per valid AOI, current scenes of ``collection`` in the date range meeting its box.

    Returns ``aoi_id`` and all scene columns. No cap on the number of scenes.
    """
    current = current_scenes(scenes).where(
        (F.col("collection") == collection) & in_day_range(F.col("ts"), start, end))
    right = current.select(*[F.col(c).alias("b_" + c) if c in BOX else F.col(c)
                             for c in current.columns])
    pairs = overlapping_boxes(aoi_boxes(aois), right)
    return pairs.select("aoi_id", *[F.col("b_" + c).alias(c) if c in BOX else F.col(c)
                                    for c in current.columns])


def least_cloudy(candidates: DataFrame) -> DataFrame:
    """Per AOI, the candidate with the lowest cloud cover (unknown counts as 101),
    ties by later ``ts`` then smaller ``scene_id``. An aggregation, not a window."""
    key = F.struct(F.coalesce(F.col("cloud_cover"), F.lit(MISSING_CLOUD_COVER)).alias("k1"),
                   (-F.unix_micros("ts")).alias("k2"), F.col("scene_id").alias("k3"))
    cols = [c for c in candidates.columns if c != "aoi_id"]
    return (candidates.groupBy("aoi_id").agg(F.min_by(F.struct(*cols), key).alias("_s"))
            .select("aoi_id", "_s.*"))


def has_bands(bands: tuple[str, ...] = SOIL_BANDS) -> Column:
    cond = F.lit(True)
    for b in bands:
        cond = cond & F.map_contains_key(F.col("assets"), F.lit(b))
    return cond


def chosen_scenes(aois: DataFrame, scenes: DataFrame, bands: tuple[str, ...] = SOIL_BANDS,
                  **search) -> DataFrame:
    """Each AOI's least cloudy candidate, kept only if its assets hold every band.

    There is no fallback to another scene when a band is missing.
    """
    return least_cloudy(scene_candidates(aois, scenes, **search)).where(has_bands(bands))


def band_hrefs(chosen: DataFrame, bands: tuple[str, ...] = SOIL_BANDS) -> DataFrame:
    """``aoi_id, scene_id, band, href`` for the requested bands of each chosen scene."""
    wanted = F.array(*[F.lit(b) for b in bands])
    return (chosen.select("aoi_id", "scene_id", F.explode(wanted).alias("band"), "assets")
            .select("aoi_id", "scene_id", "band", F.col("assets")[F.col("band")].alias("href")))


def lidar_granules(granules: DataFrame, product: str, version: str,
                   suffixes: tuple[str, ...]) -> DataFrame:
    """Distinct catalog granules of one product and version stored as lidar files."""
    suffix_ok = F.lit(False)
    for s in suffixes:
        suffix_ok = suffix_ok | F.col("path").endswith(s)
    return (granules.where((F.col("short_name") == product) & (F.col("version") == version)
                           & suffix_ok)
            .dropDuplicates(["granule_id"]))


def granules_for_aois(aois: DataFrame, granules: DataFrame) -> DataFrame:
    """Per valid AOI, the granules whose footprint meets its box."""
    right = granules.select(*[F.col(c).alias("b_" + c) if c in BOX else F.col(c)
                              for c in granules.columns])
    return overlapping_boxes(aoi_boxes(aois), right)
