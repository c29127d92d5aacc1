"""Text formats: box labels, WKT points, site labels and padded table cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'POINT (lon lat)' with optional white space around the numbers.
WKT_POINT = r"^\s*POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)\s*$"

# Site label texts for the canopy flag and a missing soil index value.
F1_LOW = "Canopy < 30m"
F1_HIGH = "Canopy >= 30m"
F1_MISSING = "GEDI data N/A"
F1_OTHER = "Unknown"
F2_MISSING = "N/A"

# Columns of the site table handed to reviewers, with the width each is padded to.
BRIEF_COLUMNS = {"Site": 4, "Location": 34, "Cells": 7, "Canopy": 15, "Soil index": 10}


def fixed_decimals_exact(x: Column, places: int) -> Column:
    """``x`` with exactly ``places`` decimals, correctly rounded from the double's exact
    binary value (ties to even), with no digit grouping."""
    return F.regexp_replace(F.format_number(x, places), ",", "")


def fixed_decimals_half_up(x: Column, places: int) -> Column:
    """``x`` with exactly ``places`` decimals, rounding half away from zero on the
    shortest decimal form of the double."""
    return F.format_string(f"%.{places}f", x)


def bbox_key(places: int = 2) -> Column:
    """``lon_min_lat_min_lon_max_lat_max`` with each bound at ``places`` decimals."""
    return F.concat_ws("_", *[fixed_decimals_exact(F.col(c), places)
                              for c in ("lon_min", "lat_min", "lon_max", "lat_max")])


def wkt_point(lon: Column, lat: Column, places: int = 6) -> Column:
    return F.concat(F.lit("POINT ("), fixed_decimals_half_up(lon, places), F.lit(" "),
                    fixed_decimals_half_up(lat, places), F.lit(")"))


def wkt_point_full(lon: Column, lat: Column) -> Column:
    """WKT point with the coordinates' full shortest decimal form."""
    return F.concat(F.lit("POINT ("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")"))


def parse_wkt_point(wkt: Column) -> tuple[Column, Column]:
    """``(lon, lat)`` of a WKT point; both NULL when the text does not parse."""
    ok = wkt.rlike(WKT_POINT)
    lon = F.when(ok, F.regexp_extract(wkt, WKT_POINT, 1).try_cast("double"))
    lat = F.when(ok, F.regexp_extract(wkt, WKT_POINT, 2).try_cast("double"))
    both = lon.isNotNull() & lat.isNotNull()
    return F.when(both, lon), F.when(both, lat)


def f1_label(f1: Column) -> Column:
    return (F.when(f1.isNull(), F.lit(F1_MISSING)).when(f1 == 1.0, F.lit(F1_LOW))
            .when(f1 == 0.0, F.lit(F1_HIGH)).otherwise(F.lit(F1_OTHER)))


def f2_label(f2: Column, places: int = 4) -> Column:
    return F.when(f2.isNull(), F.lit(F2_MISSING)).otherwise(fixed_decimals_exact(f2, places))


def pad_right(s: Column, width: int) -> Column:
    """Pad with spaces to ``width``; longer text is kept whole, never cut."""
    return F.rpad(s, F.greatest(F.length(s), F.lit(width)), " ")


def table_line(cells: list[Column]) -> Column:
    """One line of the site table, its cells in the order of ``BRIEF_COLUMNS``."""
    padded = [pad_right(F.coalesce(c, F.lit("")), width) for c, width in zip(cells, BRIEF_COLUMNS.values())]
    return F.concat(F.lit("| "), F.concat_ws(" | ", *padded), F.lit(" |"))


def table_head() -> str:
    """Header and rule of the site table."""
    names = " | ".join(name.ljust(width) for name, width in BRIEF_COLUMNS.items())
    return f"| {names} |\n|" + "|".join("-" * (width + 2) for width in BRIEF_COLUMNS.values()) + "|"
