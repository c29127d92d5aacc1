"""AOI lookups and the shot filters every lidar job starts from.

Shots carry their ``aoi_id``, so matching a shot to its box is an equi-join. Lookup
tables (AOIs, grids, per-AOI statistics) are left to Spark's size-checked join planning:
the planner broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, adaptive execution re-checks the actual size
of a computed side at run time, and anything larger is shuffle-joined, with adaptive
skew handling splitting a hot AOI's partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.config import GRID_RESOLUTION_DEG, LOW_CANOPY_M
from terrasift.functions.grid import valid_box, with_grid


_SIZE_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
               "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def broadcast_threshold(spark) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes (-1: disabled)."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")).strip().lower()
    digits = text.rstrip("abcdefghijklmnopqrstuvwxyz")
    unit = text[len(digits):] or "b"
    return int(float(digits) * _SIZE_UNITS.get(unit, 1))


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int = 64) -> DataFrame:
    """``df`` marked for broadcast when ``rows`` rows of about ``row_bytes`` bytes fit
    under the session's broadcast threshold; otherwise returned as is, so the join
    that uses it shuffles. ``rows`` must be a counted (not estimated) row count."""
    limit = broadcast_threshold(df.sparkSession)
    if limit >= 0 and rows * row_bytes <= limit:
        return F.broadcast(df)
    return df


def small_table(df: DataFrame) -> DataFrame:
    """Keep a small derived lookup (one row per AOI or scene) for reuse.

    It is persisted so the several joins that read it compute it once; adaptive
    execution sees its real size when choosing each join.
    """
    return df.persist()


BOX_COLS = ["aoi_id", "lon_min", "lat_min", "lon_max", "lat_max"]


def valid_aois(aois: DataFrame) -> DataFrame:
    """AOIs whose box has positive extent (an inverted box is a bad request)."""
    return aois.where(valid_box())


def aoi_grids(aois: DataFrame, res: float = GRID_RESOLUTION_DEG) -> DataFrame:
    """One grid row per valid AOI: box, ``width, height, dx, dy, x0, y0``."""
    return with_grid(valid_aois(aois).select(*BOX_COLS), res)


def inside_box(lon: Column | None = None, lat: Column | None = None) -> Column:
    """Point inside its AOI box, all four edges included."""
    lon = F.col("longitude") if lon is None else lon
    lat = F.col("latitude") if lat is None else lat
    return (lon.between(F.col("lon_min"), F.col("lon_max"))
            & lat.between(F.col("lat_min"), F.col("lat_max")))


def good_shots(shots: DataFrame, aois: DataFrame, only_valid: bool = True,
               keep_box: bool = False) -> DataFrame:
    """Shots of good quality that lie inside their AOI's box, repeats kept.

    The quality test is a literal filter, so it reaches the Parquet scan.
    """
    boxes = (valid_aois(aois) if only_valid else aois).select(*BOX_COLS)
    out = (shots.where(F.col("quality_flag") >= 1)
           .join(boxes, "aoi_id")
           .where(inside_box()))
    if keep_box:
        return out
    return out.select(*shots.columns)


def low_canopy(df: DataFrame, threshold: float = LOW_CANOPY_M) -> DataFrame:
    """Keep ``rh95 < threshold``, strictly. NaN and NULL never pass."""
    rh = F.col("rh95")
    return df.where(rh.isNotNull() & ~F.isnan(rh) & (rh < F.lit(float(threshold))))


def low_canopy_points(shots: DataFrame, aois: DataFrame,
                      threshold: float = LOW_CANOPY_M) -> DataFrame:
    """Distinct ``(aoi_id, longitude, latitude)`` of good low-canopy shots."""
    return (low_canopy(good_shots(shots, aois), threshold)
            .select("aoi_id", "longitude", "latitude").distinct())


def shot_status(shots: DataFrame, aois: DataFrame) -> DataFrame:
    """Label every shot row with the first validation test it fails, or ``ok``.

    ``no_aoi``: unknown AOI or an inverted box; ``outside``: outside the box;
    ``bad_quality``: quality below 1; ``no_height``: rh95 NULL or NaN.
    """
    boxes = valid_aois(aois).select(*BOX_COLS)
    joined = shots.join(boxes, "aoi_id", "left")
    rh = F.col("rh95")
    status = (F.when(F.col("lon_min").isNull(), "no_aoi")
              .when(~inside_box(), "outside")
              .when(~(F.col("quality_flag") >= 1), "bad_quality")
              .when(rh.isNull() | F.isnan(rh), "no_height")
              .otherwise("ok"))
    return joined.select(*shots.columns, status.alias("status"))


def shot_counts(shots: DataFrame, aois: DataFrame) -> DataFrame:
    """Good shots per AOI, every AOI listed (0 when none).

    The box test joins the small AOI table (broadcast by the planner), and the count is
    partial per task before its shuffle, so a hot AOI costs one row per task.
    """
    counts = good_shots(shots, aois, only_valid=False).groupBy("aoi_id").agg(
        F.count(F.lit(1)).alias("shots"))
    return (aois.select("aoi_id").join(counts, "aoi_id", "left")
            .select("aoi_id", F.coalesce("shots", F.lit(0)).cast("long").alias("shots")))
