"""Outlines of groups of grid cells: the smallest convex polygon around them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Corner = tuple[int, int]


def convex_hull(points: list[Corner]) -> list[Corner]:
    """Corners of the convex hull in order, without points on a straight side. Whole numbers keep
    every turn exact."""
    points = sorted(set(points))

    def half(ordered: list[Corner]) -> list[Corner]:
        chain: list[Corner] = []
        for x, y in ordered:
            while len(chain) > 1 and ((chain[-1][0] - chain[-2][0]) * (y - chain[-2][1])
                                      <= (chain[-1][1] - chain[-2][1]) * (x - chain[-2][0])):
                chain.pop()
            chain.append((x, y))
        return chain[:-1]

    return half(points) + half(points[::-1])


def enclosed_area(corners: list[Corner]) -> float:
    """Area of a polygon whose corners are given in order."""
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(corners, corners[1:] + corners[:1]))) / 2


def cell_outlines(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of cells (``r, c``): ``corners`` (array of column and row edges) and ``area``.

    Cells count as whole squares of side 1. Only the ends of each grid row are gathered.
    """
    rows = cells.groupBy(*keys, "r").agg(F.min("c").alias("first"), (F.max("c") + 1).alias("last"))

    def outline(group: pd.DataFrame) -> pd.DataFrame:
        ends = zip(group["r"].tolist(), group["first"].tolist(), group["last"].tolist())
        hull = convex_hull([(c, edge) for r, first, last in ends for c in (first, last) for edge in (r, r + 1)])
        return group[keys].head(1).assign(corners=[[{"c": c, "r": r} for c, r in hull]], area=enclosed_area(hull))

    corner = T.StructType([T.StructField("c", T.LongType()), T.StructField("r", T.LongType())])
    schema = T.StructType([*cells.select(*keys).schema, T.StructField("corners", T.ArrayType(corner)),
                           T.StructField("area", T.DoubleType())])
    return rows.groupBy(*keys).applyInPandas(outline, schema)
