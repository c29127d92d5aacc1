"""Catalog and band-tile jobs against reference SQL; clipping and regridding against
a plain Python model of the same geometry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from terrasift.functions.utm import project_point, project_points
from terrasift.plans import imagery_jobs as ij
from tests.conftest import data_dir
from tests.frames import assert_matches_sql, duck_views

CASES = [
    (ij.scene_search, ij.SCENE_SEARCH_SQL, ["aoi_id", "scene_id"]),
    (ij.least_cloudy_scene, ij.LEAST_CLOUDY_SCENE_SQL, ["aoi_id"]),
    (ij.band_assets, ij.BAND_ASSETS_SQL, ["aoi_id", "band"]),
    (ij.day_range, ij.DAY_RANGE_SQL, ["scene_id"]),
    (ij.raster_scan, ij.RASTER_SCAN_SQL, ["scene_id", "band", "r", "c"]),
    (ij.nodata_mask, ij.NODATA_MASK_SQL, ["scene_id", "band", "r", "c"]),
    (ij.raster_profile, ij.RASTER_PROFILE_SQL, ["scene_id", "band"]),
    (ij.raster_distinct, ij.RASTER_DISTINCT_SQL, ["scene_id", "band", "value_rank"]),
    (ij.raster_preview, ij.RASTER_PREVIEW_SQL, ["scene_id", "band", "r", "c"]),
    (ij.alignment_check, ij.ALIGNMENT_CHECK_SQL, ["scene_id"]),
    (ij.soil_index, ij.SOIL_INDEX_SQL, ["scene_id", "r", "c"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, key)


def _windows(folder):
    """Clip windows computed in plain Python from DuckDB rows."""
    con = duck_views(data_dir(folder))
    chosen = con.execute("WITH" + ij.CURRENT_SCENES_CTE + """
        SELECT best.aoi_id, best.scene_id, best.epsg, a.lon_min, a.lat_min, a.lon_max, a.lat_max
        FROM best JOIN aois a USING (aoi_id)
        WHERE map_contains(assets, 'red') AND map_contains(assets, 'nir')""").fetchall()
    grid = {r[0]: r[1:] for r in con.execute(
        "SELECT scene_id, first(x0), first(y0), first(pixel_size) FROM band_tiles WHERE band = 'red' GROUP BY 1").fetchall()}
    out = {}
    for aoi, scene, epsg, lo0, la0, lo1, la1 in chosen:
        pts = []
        for i in range(21):
            t = i / 20
            pts += [(lo0 + (lo1 - lo0) * t, la0), (lo0 + (lo1 - lo0) * t, la1),
                    (lo0, la0 + (la1 - la0) * t), (lo1, la0 + (la1 - la0) * t)]
        xy = [project_point(lon, lat, epsg) for lon, lat in pts]
        xmin, xmax = min(p[0] for p in xy), max(p[0] for p in xy)
        ymin, ymax = min(p[1] for p in xy), max(p[1] for p in xy)
        x0, y0, ps = grid[scene]
        out[aoi] = dict(scene=scene, epsg=epsg, x0=x0, y0=y0, ps=ps,
                        c_lo=math.floor((xmin - x0) / ps), c_hi=math.ceil((xmax - x0) / ps) - 1,
                        r_lo=math.floor((y0 - ymax) / ps), r_hi=math.ceil((y0 - ymin) / ps) - 1,
                        box=(lo0, la0, lo1, la1))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_raster_clip_and_ingest_match_python_windows(spark, folder):
    d = data_dir(folder)
    wins = _windows(folder)
    con = duck_views(d)
    clip = ij.raster_clip(spark, d).toPandas()
    assert set(clip["aoi_id"]) == set(wins)
    for aoi, w in wins.items():
        rows = clip[(clip.aoi_id == aoi) & (clip.band == "red")]
        px = con.execute(f"""
            WITH {ij.PIXELS_CTE.strip()} SELECT r, c, value FROM px
            WHERE scene_id = '{w['scene']}' AND band = 'red'
              AND r BETWEEN {w['r_lo']} AND {w['r_hi']} AND c BETWEEN {w['c_lo']} AND {w['c_hi']}""").df()
        assert len(rows) == len(px)
        top, left = max(w["r_lo"], 0), max(w["c_lo"], 0)
        got = {(r.r + top, r.c + left): r.value for r in rows.itertuples()}
        want = {(r.r, r.c): r.value for r in px.itertuples()}
        assert got == want
    ingested = ij.ingest_soil_index(spark, d).toPandas()
    assert set(ingested["aoi_id"]) == set(wins)
    again = ij.ingest_soil_index(spark, d).toPandas()
    assert len(again) == len(ingested)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_regrid_nearest_matches_python(spark, folder):
    d = data_dir(folder)
    wins = _windows(folder)
    con = duck_views(d)
    got = ij.regrid_nearest(spark, d).toPandas()
    for aoi, w in wins.items():
        lo0, la0, lo1, la1 = w["box"]
        width = math.ceil((lo1 - lo0) / 0.00027)
        height = math.ceil((la1 - la0) / 0.00027)
        dx, dy = (lo1 - lo0) / width, (la1 - la0) / height
        idx = {(r, c): v for r, c, v in con.execute(f"WITH {ij.PIXELS_CTE.strip()}" + f"""
            , s AS (SELECT rd.r, rd.c, CASE WHEN rd.value + nr.value <> 0 THEN
                      CAST(rd.value - nr.value AS DOUBLE) / (rd.value + nr.value) END AS v
                    FROM px rd JOIN px nr USING (scene_id, r, c)
                    WHERE rd.band = 'red' AND nr.band = 'nir' AND scene_id = '{w['scene']}')
            SELECT r, c, v FROM s WHERE r BETWEEN {w['r_lo']} AND {w['r_hi']}
              AND c BETWEEN {w['c_lo']} AND {w['c_hi']}""").fetchall()}
        sub = got[got.aoi_id == aoi]
        assert len(sub) == width * height
        for row in sub.sample(min(len(sub), 300), random_state=1).itertuples():
            x, y = project_point(lo0 + (row.c + 0.5) * dx, la1 - (row.r + 0.5) * dy, w["epsg"])
            key = (math.floor((w["y0"] - y) / w["ps"]), math.floor((x - w["x0"]) / w["ps"]))
            want = idx.get(key)
            if want is None or (isinstance(want, float) and math.isnan(want)):
                assert row.value is None or math.isnan(row.value)
            else:
                assert math.isclose(row.value, want, rel_tol=1e-12)


def test_anomaly_and_bilinear_cover_grids(spark):
    d = data_dir("sf0.001")
    score = ij.anomaly_score_nearest(spark, d).toPandas()
    near = ij.regrid_nearest(spark, d).toPandas()
    assert len(score) == len(near)
    bil = ij.regrid_bilinear(spark, d).toPandas()
    assert len(bil) == len(near)
    assert bil["value"].notna().mean() > 0.9
    assert ((bil["value"].dropna() >= -1) & (bil["value"].dropna() <= 1)).all()


def test_anomaly_score_is_z1_plus_z2(spark):
    from pyspark.sql import functions as F
    from terrasift.operators.canopy import zscore
    from terrasift.plans import canopy_jobs as cj
    from terrasift.plans.site_search import anomaly_score
    d = data_dir("sf0.001")
    score = anomaly_score(spark, d)
    z1 = cj.zscore_job(spark, d)
    z2 = zscore(ij.regrid_bilinear_layer(spark, d)).select("aoi_id", "r", "c", F.col("value").alias("z2"))
    both = (score.join(z1, ["aoi_id", "r", "c"]).join(z2, ["aoi_id", "r", "c"], "left")
            .select((F.col("value") - F.col("z") - F.coalesce("z2", F.lit(0.0))).alias("d")).toPandas())
    assert len(both) == z1.count() == score.count()
    assert both["d"].abs().max() < 1e-9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_composite_is_the_median_of_all_scenes(spark, folder):
    d = data_dir(folder)
    con = duck_views(d)
    rasters = {}
    for scene, band, r0, c0, h, w, pixels in con.execute(
            "select scene_id, band, r0, c0, h, w, pixels from band_tiles").fetchall():
        laid = rasters.setdefault((scene, band), np.zeros((500, 500)))
        laid[r0:r0 + h, c0:c0 + w] = np.reshape(pixels, (h, w))
    grids = {s: g for s, *g in con.execute("select distinct scene_id, x0, y0, pixel_size from band_tiles where band = 'red'").fetchall()}
    boxes = {a: b for a, *b in con.execute("select aoi_id, lon_min, lat_min, lon_max, lat_max from aois").fetchall()}
    current = {s: (a, e) for s, a, e in con.execute(
        "select scene_id, assets, epsg from scenes qualify row_number() over (partition by scene_id order by updated_at desc) = 1").fetchall()}
    per_aoi = {}
    for r in ij.scene_search(spark, d).collect():
        assets, epsg = current[r.scene_id]
        if dict(assets).get("red") and dict(assets).get("nir"):
            per_aoi.setdefault(r.aoi_id, []).append((r.scene_id, epsg))
    found = ij.soil_index_composite(spark, d).toPandas()
    assert set(found.aoi_id) == set(per_aoi)
    for aoi, scenes in per_aoi.items():
        lo0, la0, lo1, la1 = boxes[aoi]
        width, height = math.ceil((lo1 - lo0) / 0.00027), math.ceil((la1 - la0) / 0.00027)
        lat, lon = np.meshgrid(la1 - (np.arange(height) + 0.5) * ((la1 - la0) / height),
                               lo0 + (np.arange(width) + 0.5) * ((lo1 - lo0) / width), indexing="ij")
        layers = []
        for scene, epsg in scenes:
            if scene not in grids:
                continue
            x0, y0, size = grids[scene]
            x, y = project_points(lon, lat, epsg)
            r, c = np.floor((y0 - y) / size).astype(int), np.floor((x - x0) / size).astype(int)
            inside = (r >= 0) & (r < 500) & (c >= 0) & (c < 500)
            red, nir = (np.where(inside, rasters[scene, b][r * inside, c * inside], 0) for b in ("red", "nir"))
            ok = (red != 0) & (nir != 0) & (red + nir != 0)
            layers.append(np.where(ok, (red - nir) / np.where(ok, red + nir, 1), np.nan))
        mine = found[found.aoi_id == aoi].sort_values(["r", "c"])
        assert len(mine) == width * height
        stack = np.array(layers or [np.full((height, width), np.nan)])
        assert (mine.scenes.to_numpy().reshape(height, width) == (~np.isnan(stack)).sum(0)).all()
        import warnings
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            assert np.allclose(mine.value.to_numpy(float).reshape(height, width), np.nanmedian(stack, 0), rtol=1e-12, equal_nan=True)


def test_bands_that_cover_different_ground(spark, tmp_path):
    """Made-up tiles: pixels that one band lacks are NaN when stored and absent when read back."""
    from terrasift.sources.raster import cells_to_tiles, read_tiles_back
    from terrasift.operators.imagery import soil_index_pixels

    tiles = spark.createDataFrame([("s", "red", 0, 0, 2, 2, [3, 0, 3, 3]), ("s", "nir", 0, 0, 1, 2, [1, 0]), ("s", "nir", 1, 1, 1, 1, [1])],
                                  "scene_id string, band string, r0 int, c0 int, h int, w int, pixels array<smallint>")
    index = soil_index_pixels(tiles)
    stored = cells_to_tiles(index, ["scene_id"])
    (row,) = stored.collect()
    assert (row.h, row.w) == (2, 2) and row.pixels[:2] == [0.5, None] and math.isnan(row.pixels[2]) and row.pixels[3] == 0.5
    assert sorted(map(tuple, read_tiles_back(stored, ["scene_id"]).collect())) == sorted(map(tuple, index.collect()))
