"""The canopy-depression layer (f1) and generic per-AOI layer statistics.

A layer is a cell table ``(aoi_id, r, c, value)`` paired with the grid table of its AOI.
The dense grid is generated on the executors: one row per grid row is exploded,
spread over partitions sized from the total cell count, then exploded into columns, so
no task ever holds a whole large raster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.config import LOW_CANOPY_M
from terrasift.functions.grid import cell_id, cell_of
from terrasift.operators.aoi import good_shots, low_canopy

# Target number of cells per partition of a generated dense grid.
CELLS_PER_PARTITION = 2_000_000

GRID_COLS = ["aoi_id", "x0", "y0", "dx", "dy", "width", "height"]


def _grid_rows(grids: DataFrame, cells_per_partition: int,
               sized_by: DataFrame | None) -> tuple[DataFrame, int]:
    """One row per grid row (``aoi_id, width, r``) and the partition count for its cells."""
    counted = grids if sized_by is None else sized_by
    total = counted.agg(F.sum(F.col("width").cast("long") * F.col("height"))).first()[0] or 0
    parts = max(1, math.ceil(total / cells_per_partition))
    rows = grids.select("aoi_id", "width", F.explode(F.sequence(F.lit(0), F.col("height") - 1)).alias("r"))
    return rows, parts


def dense_cells(grids: DataFrame, cells_per_partition: int = CELLS_PER_PARTITION,
                sized_by: DataFrame | None = None) -> DataFrame:
    """Every cell of every grid: ``aoi_id, r, c, cell_id``.

    Rows are exploded first and repartitioned into enough partitions for the total
    cell count before columns are exploded. ``sized_by`` is a cheaper grid table whose
    cell count bounds that of ``grids`` (for instance all AOI grids when ``grids`` is
    a filtered subset); the count is then read from it, so an expensive filter is not
    evaluated once just for sizing.
    """
    rows, parts = _grid_rows(grids, cells_per_partition, sized_by)
    rows = rows.repartition(parts, "aoi_id", "r")
    return (rows.select("aoi_id", "r", "width",
                        F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("c"))
            .select("aoi_id", "r", "c", cell_id(F.col("r"), F.col("c")).alias("cell_id")))


def locate_shots(shots: DataFrame, grids: DataFrame, round_places: int | None = None) -> DataFrame:
    """Add ``r, c`` (NULL off the grid) to rows with ``aoi_id, longitude, latitude``."""
    with_grid = shots.join(grids.select(*GRID_COLS), "aoi_id")
    r, c = cell_of(F.col("longitude"), F.col("latitude"), round_places)
    return with_grid.select(*shots.columns, r.alias("r"), c.alias("c"))


def flagged_cells(shots: DataFrame, aois: DataFrame, grids: DataFrame,
                  threshold: float = LOW_CANOPY_M) -> DataFrame:
    """Distinct ``(aoi_id, r, c)`` holding at least one good low-canopy shot.

    Shots are reduced to distinct cells before any shuffle (partial aggregation), so
    the hot AOI's many shots become at most one row per cell per task.
    """
    return _low_canopy_cells(shots, aois, grids, threshold).distinct()


def _low_canopy_cells(shots: DataFrame, aois: DataFrame, grids: DataFrame,
                      threshold: float) -> DataFrame:
    """``aoi_id, r, c`` of every good low-canopy shot on its AOI's grid (one per shot)."""
    low = low_canopy(good_shots(shots, aois), threshold).select("aoi_id", "longitude", "latitude")
    located = locate_shots(low, grids)
    return located.where(F.col("r").isNotNull()).select("aoi_id", "r", "c")


def canopy_layer(shots: DataFrame, aois: DataFrame, grids: DataFrame,
                 threshold: float = LOW_CANOPY_M,
                 cells_per_partition: int = CELLS_PER_PARTITION) -> DataFrame:
    """f1 over the whole grid: 1.0 where a cell holds a good low-canopy shot, else 0.0.

    Presence, not a count. AOIs without such shots get a full grid of 0.

    The flags meet the grid one grid row at a time: flagged columns are gathered per
    ``(aoi_id, r)`` and joined to the grid rows, and only then is each row exploded
    into its cells (the flagged columns as 1, the rest of the row as 0). No join or
    shuffle ever runs on the dense cells, whatever the number of flags.
    """
    # A set per grid row, merged from per-task sets: one shuffle of the flagged cells.
    flags = (_low_canopy_cells(shots, aois, grids, threshold)
             .groupBy("aoi_id", "r").agg(F.collect_set("c").alias("_flagged")))
    rows, parts = _grid_rows(grids, cells_per_partition, None)
    rows = rows.join(flags, ["aoi_id", "r"], "left").repartition(parts, "aoi_id", "r")
    flagged = F.coalesce(F.col("_flagged"), F.array().cast("array<int>"))
    unflagged = F.array_except(F.sequence(F.lit(0), F.col("width") - 1), flagged)
    cells = F.concat(F.transform(flagged, lambda c: F.struct(c.alias("c"), F.lit(1.0).alias("value"))),
                     F.transform(unflagged, lambda c: F.struct(c.alias("c"), F.lit(0.0).alias("value"))))
    return (rows.select("aoi_id", "r", "width", F.explode(cells).alias("_cell"))
            .select("aoi_id", "r", F.col("_cell.c").alias("c"),
                    cell_id(F.col("r"), F.col("_cell.c")).alias("cell_id"), F.col("_cell.value").alias("value")))


def layer_stats(layer: DataFrame) -> DataFrame:
    """Per AOI: cell count, valid count, sum, mean and population std of valid cells,
    min and max.

    NULL and NaN cells are left out. Aggregation is partial per task, then merged.
    """
    v = F.when(~F.isnan("value"), F.col("value"))
    return layer.groupBy("aoi_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(v).alias("valid"),
        F.sum(v).alias("total"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("std"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )


def zscore(layer: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Standardise ``value`` per AOI; a constant layer gives 0, missing stays NULL.

    The statistics have one row per AOI; adaptive execution sees their actual size once
    computed and broadcasts them when small, otherwise shuffles.
    """
    stats = stats if stats is not None else layer_stats(layer)
    s = stats.select("aoi_id", "mean", "std", "min_value", "max_value")
    v = F.when(~F.isnan("value"), F.col("value"))
    z = (F.when(v.isNull(), F.lit(None).cast("double"))
         .when(F.col("min_value") == F.col("max_value"), F.lit(0.0))
         .otherwise((v - F.col("mean")) / F.col("std")))
    others = [c for c in layer.columns if c != "value"]
    return layer.join(s, "aoi_id").select(*others, z.alias("value"))


def layer_sum(layers: list[DataFrame], one_row_per_cell: bool = False) -> DataFrame:
    """Cell-wise unweighted sum of layers ``(aoi_id, r, c, cell_id, value)``.

    Missing values (NULL or NaN) count as 0, so a cell missing in every layer sums to 0.
    The layers are stacked and summed per cell with partial aggregation. When the
    caller knows each layer holds one row per cell (``one_row_per_cell``), a single
    layer needs no grouping, so its cells are not shuffled.
    """
    if not layers:
        raise ValueError("layer_sum needs at least one layer")
    if one_row_per_cell and len(layers) == 1:
        v = F.when(~F.isnan("value"), F.col("value"))
        return layers[0].select("aoi_id", "r", "c", "cell_id", F.coalesce(v, F.lit(0.0)).alias("value"))
    stacked = layers[0].select("aoi_id", "r", "c", "cell_id", "value")
    for layer in layers[1:]:
        stacked = stacked.unionByName(layer.select("aoi_id", "r", "c", "cell_id", "value"))
    v = F.when(~F.isnan("value"), F.col("value"))
    return stacked.groupBy("aoi_id", "r", "c", "cell_id").agg(
        F.coalesce(F.sum(v), F.lit(0.0)).alias("value"))
