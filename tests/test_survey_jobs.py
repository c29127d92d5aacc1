"""Data coverage, datasets in use and site outlines, against the jobs and rows they summarise."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from terrasift.operators.outline import cell_outlines
from terrasift.plans import canopy_jobs, imagery_jobs, lidar_jobs, survey_jobs
from terrasift.plans.site_search import find_sites
from terrasift.sources.tables import Tables
from tests.conftest import data_dir
from tests.frames import duck_views


def test_outlines_of_cells(spark):
    groups = {
        "rectangle": ([(r, c) for r in (4, 5) for c in (7, 8, 9)], 4, 6.0),
        "corner to corner": ([(0, 0), (1, 1)], 6, 3.0),
        "one": ([(3, 2)], 4, 1.0),
        "far apart": ([(0, 0), (0, 9), (0, 0)], 4, 10.0),
        "cross": ([(1, 0), (1, 1), (1, 2), (0, 1), (2, 1)], 8, 7.0),
    }
    cells = spark.createDataFrame([(g, r, c) for g, (at, _, _) in groups.items() for r, c in at], "g string, r int, c int")
    got = {o.g: (len(o.corners), o.area) for o in cell_outlines(cells, ["g"]).collect()}
    assert got == {g: (corners, area) for g, (_, corners, area) in groups.items()}
    assert cell_outlines(cells.limit(0), ["g"]).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_datasets_in_use(spark, name):
    folder = data_dir(name)
    rows = survey_jobs.dataset_usage(spark, folder).collect()
    assert len({(r.aoi_id, r.kind, r.dataset_id) for r in rows}) == len(rows) > 0
    shots = Counter()
    for r in rows:
        shots[r.aoi_id] += r.used * (r.kind == "lidar")
    stored = duck_views(folder).execute(f"SELECT aoi_id, count(*) FROM ({lidar_jobs.INGEST_SHOTS_SQL}) GROUP BY 1").fetchall()
    assert +shots == dict(stored)
    pixels = imagery_jobs.clipped_soil_index(spark, folder)[0].groupBy("aoi_id", "scene_id").agg(F.count("value").alias("n"))
    assert {(r.aoi_id, r.dataset_id): r.used for r in rows if r.kind == "imagery"} == {(r.aoi_id, r.scene_id): r.n for r in pixels.collect()}
    times = {r.scene_id: r.ts for r in imagery_jobs.least_cloudy_scene(spark, folder).collect()}
    assert all(r.acquired_at == times[r.dataset_id] for r in rows if r.kind == "imagery")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_coverage(spark, name):
    folder = data_dir(name)
    rows = {r.aoi_id: r for r in survey_jobs.search_coverage(spark, folder).collect()}
    layer = canopy_jobs.canopy_raster(spark, folder).groupBy("aoi_id").agg(F.count("*").alias("cells"), F.sum("value").alias("low"))
    assert {a: (r.cells, r.low_cells) for a, r in rows.items()} == {r.aoi_id: (r.cells, r.low) for r in layer.collect()}
    held = {(r.aoi_id, r.r, r.c) for r in imagery_jobs.regrid_bilinear(spark, folder).where("value is not null").collect()}
    located = canopy_jobs.coords_to_cell(spark, folder).where("r is not null and rh95 is not null and not isnan(rh95)")
    shots = {(r.aoi_id, r.r, r.c) for r in located.collect()}
    for at, column in ((held, "index_cells"), (shots, "shot_cells"), (held & shots, "both_cells")):
        assert {a: r[column] for a, r in rows.items() if r[column]} == dict(Counter(a for a, _, _ in at))
    chosen = {r.aoi_id for r in imagery_jobs.least_cloudy_scene(spark, folder).collect()}
    both = {r.aoi_id for r in imagery_jobs.band_assets(spark, folder).collect()}
    read = {r.aoi_id for r in imagery_jobs.clipped_soil_index(spark, folder)[0].select("aoi_id").distinct().collect()}
    assert {a: r.imagery_gap for a, r in rows.items()} == {
        a: None if a in read else "no scene" if a not in chosen else "missing band" if a not in both else "no pixels" for a in rows}


def test_footprints_of_found_sites(spark):
    folder = data_dir("sf0.001")
    found = {(r.aoi_id, r.site_rank): r for r in find_sites(spark, folder).collect()}
    boxes = {r.aoi_id: r for r in Tables(spark, folder).aois.collect()}
    rows = survey_jobs.site_footprints(spark, folder).collect()
    assert {(r.aoi_id, r.site_rank): r.cluster_size for r in rows} == {k: r.cluster_size for k, r in found.items()}
    for r in rows:
        ring = [tuple(map(float, p.split())) for p in r.footprint_wkt.removeprefix("POLYGON ((").removesuffix("))").split(", ")]
        site, box = found[r.aoi_id, r.site_rank], boxes[r.aoi_id]
        assert ring[0] == ring[-1] and len(ring) == r.hull_corners + 1
        assert all(box.lon_min - 1e-7 <= x <= box.lon_max + 1e-7 and box.lat_min - 1e-7 <= y <= box.lat_max + 1e-7 for x, y in ring)
        # Everything lies within the radius and a cell's diagonal of the centroid, and a corner near it.
        metres = [math.hypot((x - site.centroid_lon) * 111_320 * math.cos(math.radians(y)), (y - site.centroid_lat) * 110_600) for x, y in ring]
        assert r.radius_m - 50 < max(metres) < r.radius_m * 1.01 + 50
        assert r.hull_cells >= r.cluster_size and r.hull_cells * 2 == int(r.hull_cells * 2)
