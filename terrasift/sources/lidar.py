"""Lidar granule contents as nested tables, flattened to one row per shot.

A beam row holds name-addressed parallel arrays: ``geolocation`` (latitude, longitude,
...), ``flags`` (quality, ...) and ``rh``, one relative-height profile per shot. The
dataset used for each quantity is the smallest key (byte order) with its prefix.
Everything here is column expressions over the beam rows; shots are produced with
``posexplode``, so no beam is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.config import BEAM_PREFIX, LAT_PREFIX, LON_PREFIX, QUALITY_PREFIX, RH95_INDEX


def first_key(map_col: str, prefix: str) -> Column:
    """Smallest key of ``map_col`` starting with ``prefix``; NULL when none or no map."""
    keys = F.filter(F.map_keys(F.col(map_col)), lambda k: k.startswith(prefix))
    return F.array_min(keys)


def with_dataset_keys(beams: DataFrame) -> DataFrame:
    """Add ``lat_key, lon_key, quality_key`` and ``complete`` (all three present)."""
    out = (beams.withColumn("lat_key", first_key("geolocation", LAT_PREFIX))
           .withColumn("lon_key", first_key("geolocation", LON_PREFIX))
           .withColumn("quality_key", first_key("flags", QUALITY_PREFIX)))
    return out.withColumn("complete", F.col("lat_key").isNotNull() & F.col("lon_key").isNotNull()
                          & F.col("quality_key").isNotNull())


def complete_beams(beams: DataFrame) -> DataFrame:
    """Beams named ``BEAM*`` holding latitude, longitude and quality datasets."""
    return (with_dataset_keys(beams)
            .where(F.col("beam").startswith(BEAM_PREFIX) & F.col("complete")))


def flatten_beams(beams: DataFrame) -> DataFrame:
    """One row per shot of each complete beam, before any quality or box test.

    ``rh95`` is element 95 (0-based) of the shot's profile widened to double, NULL when
    the profile has 95 or fewer values.
    """
    b = complete_beams(beams).select(
        "granule_id", "beam",
        F.col("geolocation")[F.col("lat_key")].alias("_lat"),
        F.col("geolocation")[F.col("lon_key")].alias("_lon"),
        F.col("flags")[F.col("quality_key")].alias("_q"), "rh")
    shots = b.select("granule_id", "beam", "_lon", "_q", "rh",
                     F.posexplode("_lat").alias("shot_index", "latitude"))
    profile = F.try_element_at(F.col("rh"), F.col("shot_index") + 1)
    rh_len = F.size(profile)
    return shots.select(
        "granule_id", "beam", F.col("shot_index").cast("int").alias("shot_index"),
        "latitude",
        F.try_element_at(F.col("_lon"), F.col("shot_index") + 1).alias("longitude"),
        F.try_element_at(F.col("_q"), F.col("shot_index") + 1).alias("quality_flag"),
        F.when(profile.isNotNull(), rh_len).cast("int").alias("rh_len"),
        F.when(rh_len > RH95_INDEX, F.try_element_at(profile, F.lit(RH95_INDEX + 1)))
        .cast("double").alias("rh95"))


def profile_rh95(beams: DataFrame) -> DataFrame:
    """rh95 of every profile longer than 95 values, for any beam row."""
    p = beams.select("granule_id", "beam", F.posexplode("rh").alias("shot_index", "_prof"))
    return (p.where(F.size("_prof") > RH95_INDEX)
            .select("granule_id", "beam", F.col("shot_index").cast("int").alias("shot_index"),
                    F.try_element_at(F.col("_prof"), F.lit(RH95_INDEX + 1)).cast("double").alias("rh95")))
