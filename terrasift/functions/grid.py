"""Column expressions for north-up grids in degrees.

A grid fits an AOI box exactly: ``width = ceil(dlon / res)`` and ``dx = dlon / width``
(so ``dx`` is at most ``res``); likewise for rows. ``(x0, y0)`` is the top-left corner,
row ``r`` grows southward and ``cell_id = r * width + c``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.config import GRID_RESOLUTION_DEG


def valid_box(prefix: str = "") -> Column:
    """True when the box has positive extent in both directions."""
    return ((F.col(f"{prefix}lon_min") < F.col(f"{prefix}lon_max"))
            & (F.col(f"{prefix}lat_min") < F.col(f"{prefix}lat_max")))


def with_grid(aois: DataFrame, res: float = GRID_RESOLUTION_DEG) -> DataFrame:
    """Add the grid columns ``x0, y0, dx, dy, width, height`` to a box table."""
    res_lit = F.lit(float(res))
    dlon = F.col("lon_max") - F.col("lon_min")
    dlat = F.col("lat_max") - F.col("lat_min")
    return (aois
            .withColumn("width", F.ceil(dlon / res_lit).cast("int"))
            .withColumn("height", F.ceil(dlat / res_lit).cast("int"))
            .withColumn("dx", dlon / F.col("width"))
            .withColumn("dy", dlat / F.col("height"))
            .withColumn("x0", F.col("lon_min"))
            .withColumn("y0", F.col("lat_max")))


def col_index(lon: Column) -> Column:
    """Fractional-free column index of a longitude (needs grid columns in scope)."""
    return F.floor((lon - F.col("x0")) / F.col("dx"))


def row_index(lat: Column) -> Column:
    return F.floor((F.col("y0") - lat) / F.col("dy"))


def on_grid(r: Column, c: Column) -> Column:
    return ((c >= 0) & (c < F.col("width")) & (r >= 0) & (r < F.col("height")))


def cell_of(lon: Column, lat: Column, round_places: int | None = None) -> tuple[Column, Column]:
    """``(r, c)`` of the cell holding a point, both NULL when it is off the grid.

    With ``round_places`` the fractional index is rounded first, so a point that sits on
    a cell edge up to floating-point noise lands in the cell it names.
    """
    fc = (lon - F.col("x0")) / F.col("dx")
    fr = (F.col("y0") - lat) / F.col("dy")
    if round_places is not None:
        fc = F.round(fc, round_places)
        fr = F.round(fr, round_places)
    c = F.floor(fc)
    r = F.floor(fr)
    inside = on_grid(r, c)
    return (F.when(inside, r.cast("int")), F.when(inside, c.cast("int")))


def cell_lon(c: Column, offset: float) -> Column:
    """Longitude of column ``c`` at ``offset`` cells east of its west edge."""
    return F.col("x0") + (c + F.lit(float(offset))) * F.col("dx")


def cell_lat(r: Column, offset: float) -> Column:
    """Latitude of row ``r`` at ``offset`` cells south of its north edge."""
    return F.col("y0") - (r + F.lit(float(offset))) * F.col("dy")


def cell_id(r: Column, c: Column) -> Column:
    return r.cast("long") * F.col("width") + c
