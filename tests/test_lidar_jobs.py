"""Beam flattening, granule search and shot ingest against reference SQL."""

from __future__ import annotations

import pytest

from terrasift.plans import lidar_jobs as lj
from tests.conftest import data_dir
from tests.frames import assert_matches_sql

CASES = [
    (lj.dataset_resolve, lj.DATASET_RESOLVE_SQL, ["granule_id", "beam"]),
    (lj.beam_filter, lj.BEAM_FILTER_SQL, ["granule_id", "beam"]),
    (lj.beam_flatten, lj.BEAM_FLATTEN_SQL, ["granule_id", "beam", "shot_index"]),
    (lj.rh95_extract, lj.RH95_EXTRACT_SQL, ["granule_id", "beam", "shot_index"]),
    (lj.granule_search, lj.GRANULE_SEARCH_SQL, ["aoi_id", "granule_id"]),
    (lj.shots_union, lj.SHOTS_UNION_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, key)


def test_ingest_shots_stores_once_and_resumes(spark):
    d = data_dir("sf0.01")
    first = lj.ingest_shots(spark, d)
    assert_matches_sql(first, lj.INGEST_SHOTS_SQL, d)
    # A second run finds every AOI stored and changes nothing.
    again = lj.ingest_shots(spark, d)
    assert_matches_sql(again, lj.INGEST_SHOTS_SQL, d)
