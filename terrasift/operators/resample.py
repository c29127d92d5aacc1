"""Bringing rasters onto AOI grids block by block.

A target grid is cut into blocks, and each block meets the source tiles under it with a margin for
the kernel. A task lays these tiles out as one array and computes all cells of the block from it by
index, so what is shuffled are tiles and blocks, never a row per cell and source pixel.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.config import TILE_SIZE
from terrasift.functions.grid import cell_id
from terrasift.functions.utm import project_points, with_utm

#: Cells along the side of a block.
BLOCK_CELLS = 64
#: Pixels by which a block's outline may bulge between its corners, and more.
BULGE = 2.0

TARGET = ["gx0", "gy0", "dx", "dy", "width", "height"]
SOURCE = ["scene_id", "epsg", "x0", "y0", "pixel_size", "r_lo", "r_hi", "c_lo", "c_hi", "kx", "ky"]
#: Array of doubles per block, row by row; NaN where there is no value.
BLOCK = "aoi_id long, scene_id string, br int, bc int, width int, height int, cells array<double>"


def grid_blocks(grids: DataFrame) -> DataFrame:
    """One row per block of each AOI grid: ``aoi_id, br, bc`` and the grid as ``TARGET`` columns."""
    def steps(size: str):
        return F.sequence(F.lit(0), F.floor((F.col(size) - 1) / BLOCK_CELLS).cast("int"))

    named = grids.select("aoi_id", F.col("x0").alias("gx0"), F.col("y0").alias("gy0"), "dx", "dy", "width", "height")
    return named.withColumn("br", F.explode(steps("height"))).withColumn("bc", F.explode(steps("width")))


def _over_tiles(blocks: DataFrame) -> DataFrame:
    """Add ``fr, fc``, the frames of ``TILE_SIZE`` pixels that a block reads, one row each."""
    def edge(side: str, start: str, size: str, at: int):
        return F.least((F.col(side) + at) * BLOCK_CELLS, F.col(size)) * F.col(start)

    for i, (a, b) in enumerate(((0, 0), (0, 1), (1, 0), (1, 1))):
        blocks = blocks.withColumns({"_lon": F.col("gx0") + edge("bc", "dx", "width", a),
                                     "_lat": F.col("gy0") - edge("br", "dy", "height", b)})
        blocks = with_utm(blocks, "_lon", "_lat", "epsg", f"_x{i}", f"_y{i}")
    u = [(F.col(f"_x{i}") - F.col("x0")) / F.col("pixel_size") for i in range(4)]
    v = [(F.col("y0") - F.col(f"_y{i}")) / F.col("pixel_size") for i in range(4)]

    def frames(places: list, kernel: str, low: str, high: str):
        first = F.greatest(F.floor(F.least(*places) - F.col(kernel) - BULGE), F.col(low))
        last = F.least(F.floor(F.greatest(*places) + F.col(kernel) + BULGE), F.col(high))
        return F.when(first <= last, F.sequence(F.floor(first / TILE_SIZE), F.floor(last / TILE_SIZE)))

    return (blocks.withColumn("fr", F.explode_outer(frames(v, "ky", "r_lo", "r_hi")))
            .withColumn("fc", F.explode_outer(frames(u, "kx", "c_lo", "c_hi")))
            .drop("_lon", "_lat", *(f"_{c}{i}" for c in "xy" for i in range(4))))


def _source(table: pa.Table, spec: dict) -> tuple[np.ndarray, int, int]:
    """The tiles of a block as one array, with its first row and column; NaN outside the window."""
    tiles = table.filter(pc.is_valid(table["pixels"]))
    if not tiles.num_rows:
        return np.full((1, 1), np.nan), 0, 0
    r0, c0, h, w = (tiles[c].to_numpy() for c in ("r0", "c0", "h", "w"))
    top, left = int(r0.min()), int(c0.min())
    laid = np.full((int((r0 + h).max()) - top, int((c0 + w).max()) - left), np.nan)
    for i, pixels in enumerate(tiles["pixels"]):
        values = pixels.values.to_numpy(zero_copy_only=False).reshape(h[i], w[i])
        part = laid[r0[i] - top:r0[i] - top + h[i], c0[i] - left:c0[i] - left + w[i]]
        np.copyto(part, values, where=~np.isnan(values))
    rows, columns = np.arange(laid.shape[0]) + top, np.arange(laid.shape[1]) + left
    laid[(rows < spec["r_lo"]) | (rows > spec["r_hi"])] = np.nan
    laid[:, (columns < spec["c_lo"]) | (columns > spec["c_hi"])] = np.nan
    return laid, top, left


def _take(laid: np.ndarray, r: np.ndarray, c: np.ndarray) -> np.ndarray:
    inside = (r >= 0) & (r < laid.shape[0]) & (c >= 0) & (c < laid.shape[1])
    return np.where(inside, laid[np.where(inside, r, 0), np.where(inside, c, 0)], np.nan)


def nearest(laid: np.ndarray, v: np.ndarray, u: np.ndarray, ky: float, kx: float) -> np.ndarray:
    """The pixel that holds each place."""
    return _take(laid, np.floor(v).astype(np.int64), np.floor(u).astype(np.int64))


def bilinear(laid: np.ndarray, v: np.ndarray, u: np.ndarray, ky: float, kx: float) -> np.ndarray:
    """Mean of the pixels around each place, weighed by a tent of half-width ``ky, kx`` pixels.

    Only pixels with a value count.
    """
    total, weights = np.zeros(u.shape), np.zeros(u.shape)
    r0, c0 = (np.ceil(at - k - 0.5).astype(np.int64) for at, k in ((v, ky), (u, kx)))
    for r in range(int(2 * ky) + 1):
        wy = np.maximum(0.0, 1 - np.abs(r0 + r + 0.5 - v) / ky)
        for c in range(int(2 * kx) + 1):
            weight = wy * np.maximum(0.0, 1 - np.abs(c0 + c + 0.5 - u) / kx)
            value = _take(laid, r0 + r, c0 + c)
            weight[np.isnan(value)] = 0
            total += weight * np.nan_to_num(value)
            weights += weight
    return np.divide(total, weights, out=np.full(u.shape, np.nan), where=weights > 0)


def resample(blocks: DataFrame, tiles: DataFrame, kernel: Callable[..., np.ndarray]) -> DataFrame:
    """Values of each block's cells, as ``BLOCK`` rows.

    ``blocks`` come from ``grid_blocks`` with the ``SOURCE`` columns: a scene, its pixel grid, the
    window of pixels to read and the half-widths of the kernel in pixels. A grid may have several
    scenes. ``tiles`` hold the scenes' values (``scene_id, r0, c0, h, w, pixels``).
    """
    def computed(table: pa.Table) -> pa.Table:
        spec = table.slice(0, 1).to_pylist()[0]
        laid, top, left = _source(table, spec)
        rows = np.arange(spec["br"] * BLOCK_CELLS, min((spec["br"] + 1) * BLOCK_CELLS, spec["height"]))
        columns = np.arange(spec["bc"] * BLOCK_CELLS, min((spec["bc"] + 1) * BLOCK_CELLS, spec["width"]))
        lat, lon = np.meshgrid(spec["gy0"] - (rows + 0.5) * spec["dy"], spec["gx0"] + (columns + 0.5) * spec["dx"], indexing="ij")
        x, y = project_points(lon, lat, spec["epsg"])
        u, v = (x - spec["x0"]) / spec["pixel_size"], (spec["y0"] - y) / spec["pixel_size"]
        cells = kernel(laid, v - top, u - left, spec["ky"], spec["kx"]).ravel()
        own = table.select(["aoi_id", "scene_id", "br", "bc", "width", "height"]).slice(0, 1)
        return own.append_column("cells", pa.array([cells], pa.list_(pa.float64())))

    def frames(start: str, size: str):
        return F.explode(F.sequence(F.floor(F.col(start) / TILE_SIZE), F.floor((F.col(start) + F.col(size) - 1) / TILE_SIZE)))

    placed = (tiles.select("scene_id", "r0", "c0", "h", "w", "pixels")
              .withColumn("fr", frames("r0", "h")).withColumn("fc", frames("c0", "w")))
    met = _over_tiles(blocks.select("aoi_id", "br", "bc", *TARGET, *SOURCE)).join(placed, ["scene_id", "fr", "fc"], "left")
    return met.drop("fr", "fc").groupBy("aoi_id", "scene_id", "br", "bc").applyInArrow(computed, BLOCK)


def median_of_blocks(blocks: DataFrame) -> DataFrame:
    """Per block of a grid, the exact median of its cells over all scenes, and how many have a value.

    blocks has one row per scene (cells), or one without cells where there is no scene.
    """
    def median(table: pa.Table) -> pa.Table:
        spec = table.slice(0, 1).select(["aoi_id", "br", "bc", "width"])
        size = [min(BLOCK_CELLS, table[whole][0].as_py() - table[at][0].as_py() * BLOCK_CELLS)
                for whole, at in (("height", "br"), ("width", "bc"))]
        cells = table["cells"].drop_null()
        stack = np.sort(np.array([c.values.to_numpy(zero_copy_only=False) for c in cells]).reshape(len(cells), size[0] * size[1]), 0)
        # NaN sorts last, so the first n of each column are its values.
        n = (~np.isnan(stack)).sum(0)
        value = np.full(len(n), np.nan)
        some = np.flatnonzero(n)
        value[some] = (stack[(n[some] - 1) // 2, some] + stack[n[some] // 2, some]) / 2
        return (spec.append_column("cells", pa.array([value], pa.list_(pa.float64())))
                .append_column("scenes", pa.array([n], pa.list_(pa.int32()))))

    return (blocks.select("aoi_id", "br", "bc", "width", "height", "cells").groupBy("aoi_id", "br", "bc")
            .applyInArrow(median, "aoi_id long, br int, bc int, width int, cells array<double>, scenes array<int>"))


def median_cells(blocks: DataFrame) -> DataFrame:
    """aoi_id, r, c, scenes, value of each cell of median_of_blocks."""
    both = F.arrays_zip(F.col("scenes"), F.transform("cells", lambda v: F.when(~F.isnan(v), v)).alias("value"))
    cells = blocks.select("aoi_id", *_places(), F.posexplode(both).alias("_p", "_v"))
    return cells.select("aoi_id", *_cell(), "_v.scenes", "_v.value")


def _places() -> list[Column]:
    """Where a block starts, and how wide it is."""
    return [(F.col("br") * BLOCK_CELLS).alias("_r"), (F.col("bc") * BLOCK_CELLS).alias("_c"),
            F.least(F.lit(BLOCK_CELLS), F.col("width") - F.col("bc") * BLOCK_CELLS).alias("_w")]


def _cell() -> list[Column]:
    return [(F.col("_r") + F.floor(F.col("_p") / F.col("_w"))).cast("int").alias("r"),
            (F.col("_c") + F.col("_p") % F.col("_w")).cast("int").alias("c")]


def block_cells(blocks: DataFrame) -> DataFrame:
    """aoi_id, r, c, cell_id, value of each cell of BLOCK rows; NaN becomes NULL."""
    cells = blocks.select("aoi_id", "width", *_places(), F.posexplode("cells").alias("_p", "value"))
    return cells.select("aoi_id", "width", "value", *_cell()).select(
        "aoi_id", "r", "c", cell_id(F.col("r"), F.col("c")).alias("cell_id"), F.when(~F.isnan("value"), F.col("value")).alias("value"))
