"""Raster tiles as a storage format for cell tables.

A tile holds a row-major block of at most ``TILE_SIZE x TILE_SIZE`` pixels of one layer
with its origin ``(r0, c0)`` and size ``(h, w)``. Scanning turns tiles into one row per
pixel with absolute ``(r, c)``; sinking groups cells by tile and rebuilds the arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.config import TILE_SIZE


def scan_tiles(tiles: DataFrame, key_cols: list[str], value_type: str = "int",
               keep_cols: list[str] | None = None) -> DataFrame:
    """One row per tile pixel: ``*key_cols, r, c, value`` (plus ``keep_cols``).

    ``r = r0 + p div w`` and ``c = c0 + p mod w`` for array position ``p``.
    """
    keep = keep_cols or []
    exploded = tiles.select(*key_cols, *keep, "r0", "c0", "w",
                            F.posexplode("pixels").alias("_p", "_v"))
    return exploded.select(
        *key_cols, *keep,
        (F.col("r0") + F.floor(F.col("_p") / F.col("w"))).cast("int").alias("r"),
        (F.col("c0") + F.col("_p") % F.col("w")).cast("int").alias("c"),
        F.col("_v").cast(value_type).alias("value"))


def cells_to_tiles(cells: DataFrame, key_cols: list[str], tile: int = TILE_SIZE,
                   value_type: str = "double") -> DataFrame:
    """Group cells ``(*key_cols, r, c, value)`` into tiles of at most ``tile`` pixels a side.

    Tile ``(r div tile, c div tile)`` starts at ``(tile*tile_r, tile*tile_c)`` and extends
    to the last pixel present. In ``pixels`` NULL values are NULL and absent pixels are NaN, so a
    NaN value counts as absent.
    """
    t = F.lit(tile)
    tagged = cells.select(*key_cols, "r", "c", F.col("value").cast(value_type).alias("value"),
                          (F.floor(F.col("r") / t) * t).cast("int").alias("r0"),
                          (F.floor(F.col("c") / t) * t).cast("int").alias("c0"))
    grouped = tagged.groupBy(*key_cols, "r0", "c0").agg(
        (F.max("r") - F.col("r0") + 1).alias("h"),
        (F.max("c") - F.col("c0") + 1).alias("w"),
        F.count(F.lit(1)).alias("_n"),
        F.collect_list(F.struct(
            ((F.col("r") - F.col("r0")) * F.lit(tile) + (F.col("c") - F.col("c0"))).alias("k"),
            "r", "c", "value")).alias("_px"))
    # Position inside the final h x w array, now that w is known.
    with_pos = grouped.withColumn(
        "_px", F.array_sort(F.transform(
            "_px", lambda x: F.struct(
                ((x["r"] - F.col("r0")) * F.col("w") + (x["c"] - F.col("c0"))).alias("p"),
                x["value"].alias("v")))))
    size = F.col("h") * F.col("w")
    absent = F.array_except(F.sequence(F.lit(0), size - 1), F.transform("_px", lambda x: x["p"]))
    filled = F.array_sort(F.concat("_px", F.transform(absent, lambda p: F.struct(
        p.alias("p"), F.lit("NaN").cast(value_type).alias("v")))))
    pixels = F.transform(F.when(F.col("_n") == size, F.col("_px")).otherwise(filled), lambda x: x["v"])
    return with_pos.select(*key_cols, "r0", "c0", F.col("h").cast("int").alias("h"),
                           F.col("w").cast("int").alias("w"), pixels.alias("pixels"))


def read_tiles_back(tiles: DataFrame, key_cols: list[str]) -> DataFrame:
    """Inverse of ``cells_to_tiles``: the pixels that were stored, NULL values included."""
    return scan_tiles(tiles, key_cols, value_type="double").where("value is null or not isnan(value)")
