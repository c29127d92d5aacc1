"""Physical plans: no Python UDFs, no Cartesian or nested-loop joins, filters and
column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from terrasift.plans import canopy_jobs, cluster_jobs, imagery_jobs, lidar_jobs, report_jobs
from tests.conftest import data_dir

JOBS = [canopy_jobs.shot_filter, canopy_jobs.top_n_cells, canopy_jobs.canopy_raster,
        cluster_jobs.project_points, cluster_jobs.eps_neighbors, imagery_jobs.soil_index,
        imagery_jobs.scene_search, imagery_jobs.regrid_nearest, lidar_jobs.granule_search,
        lidar_jobs.beam_flatten, report_jobs.manifest_scan, report_jobs.run_compare]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_cartesian(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{job.__name__}: {bad}"


def test_quality_filter_and_pruning_reach_the_scan(spark):
    text = plan_text(canopy_jobs.low_canopy_filter(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(quality_flag,1)" in text
    band = plan_text(imagery_jobs.alignment_check(spark, data_dir("sf0.001")))
    assert "pixels" not in band.split("ReadSchema")[1].split("\n")[0]
