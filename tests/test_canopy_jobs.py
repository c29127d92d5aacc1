"""Shot filters, the canopy layer and ranked cells against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrasift.plans import canopy_jobs as cj
from tests.conftest import data_dir
from tests.frames import assert_matches_sql, duck_views

CASES = [
    (cj.shots_scan, cj.SHOTS_SCAN_SQL, None),
    (cj.shot_filter, cj.SHOT_FILTER_SQL, None),
    (cj.low_canopy_filter, cj.LOW_CANOPY_FILTER_SQL, None),
    (cj.shot_count, cj.SHOT_COUNT_SQL, ["aoi_id"]),
    (cj.grid_define, cj.GRID_DEFINE_SQL, ["aoi_id"]),
    (cj.grid_cells, cj.GRID_CELLS_SQL, ["aoi_id", "r", "c"]),
    (cj.coords_to_cell, cj.COORDS_TO_CELL_SQL, None),
    (cj.canopy_raster, cj.CANOPY_RASTER_SQL, ["aoi_id", "r", "c"]),
    (cj.layer_stats_job, cj.LAYER_STATS_SQL, ["aoi_id"]),
    (cj.zscore_job, cj.ZSCORE_SQL, ["aoi_id", "r", "c"]),
    (cj.cell_to_coords, cj.CELL_TO_COORDS_SQL, ["aoi_id", "r", "c"]),
    (cj.top_n_cells, cj.TOP_N_CELLS_SQL, ["aoi_id", "score_rank"]),
    (cj.sorted_cells, cj.SORTED_CELLS_SQL, ["aoi_id", "score_rank"]),
    (cj.top_fraction_cells, cj.TOP_FRACTION_CELLS_SQL, ["aoi_id", "score_rank"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, key)


def test_top_n_cells_at_larger_scale(spark):
    d = data_dir("sf0.01")
    assert_matches_sql(cj.top_n_cells(spark, d), cj.TOP_N_CELLS_SQL, d, ["aoi_id", "score_rank"])


def test_approx_rh95_quantiles_ranks_within_one_percent(spark):
    d = data_dir("sf0.01")
    got = {r["aoi_id"]: r for r in cj.approx_rh95_quantiles(spark, d).collect()}
    con = duck_views(d)
    rows = con.execute("""
        SELECT s.aoi_id, list(rh95 ORDER BY rh95) FROM shots s JOIN aois a USING (aoi_id)
        WHERE quality_flag >= 1 AND lon_min < lon_max AND lat_min < lat_max
          AND longitude BETWEEN lon_min AND lon_max AND latitude BETWEEN lat_min AND lat_max
          AND rh95 IS NOT NULL AND NOT isnan(rh95)
        GROUP BY s.aoi_id""").fetchall()
    assert set(got) == {r[0] for r in rows}
    import math
    for aoi, values in rows:
        n = len(values)
        assert got[aoi]["n"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "q50"), (0.95, "q95")):
            target = math.ceil(q * n)
            v = got[aoi][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - tol <= target <= hi + tol, (aoi, col, v, lo, hi, target)


def test_approx_flagged_cells_close_to_exact(spark):
    d = data_dir("sf0.01")
    exact = {r["aoi_id"]: r["flagged"] for r in cj.layer_stats_job(spark, d).collect()
             if r["flagged"] > 0}
    got = {r["aoi_id"]: r["cells_approx"] for r in cj.approx_flagged_cells(spark, d).collect()}
    assert set(got) == set(exact)
    for aoi, n in exact.items():
        if n < 1000:
            assert got[aoi] == n
        else:
            assert abs(got[aoi] - n) <= 0.05 * n


def test_shots_scan_writes_quarantine(spark):
    from terrasift.session import output_root
    d = data_dir("odd")
    labelled = cj.shots_scan(spark, d)
    bad = labelled.where(F.col("status") != "ok").count()
    stored = spark.read.parquet(output_root(spark, "shots_scan", d) + "/quarantine").count()
    assert bad == stored > 0
