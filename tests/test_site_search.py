"""The whole search: repeatable, the same for one AOI alone, and finding a planted patch."""

from __future__ import annotations

import json
from statistics import median

import numpy as np
import pytest

from terrasift.config import TOP_N_CELLS
from terrasift.operators.aoi import aoi_grids
from terrasift.plans.site_search import anomaly_score, find_sites, manifest_json, nn_stats_points, search_sites
from terrasift.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir


def rows_of(sites):
    return {(r.aoi_id, r.site_rank): (r.cluster_size, round(r.centroid_lon, 9), round(r.centroid_lat, 9), r.f1_value,
                                      None if r.f2_value is None else round(r.f2_value, 9)) for r in sites.collect()}


@pytest.fixture(scope="module")
def found(spark):
    return rows_of(find_sites(spark, data_dir("sf0.001")))


def test_one_aoi_alone_under_another_partitioning(spark, found):
    aoi = min(a for a, _ in found)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        alone = rows_of(find_sites(spark, data_dir("sf0.001"), [aoi]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert alone and alone == {k: v for k, v in found.items() if k[0] == aoi}


def test_manifest_holds_the_sites(spark, found):
    for row in manifest_json(spark, data_dir("sf0.001")).collect():
        (details,) = json.loads(row.manifest).values()
        assert [(row.aoi_id, d["rank_in_script"]) for d in details] == sorted(k for k in found if k[0] == row.aoi_id)
        for d in details:
            size, lon, lat, f1, _ = found[row.aoi_id, d["rank_in_script"]]
            x, y = map(float, d["centroid_wkt_epsg4326"].removeprefix("POINT (").removesuffix(")").split())
            assert (d["cluster_size"], d["f1_value"]) == (size, f1) and (x, y) == pytest.approx((lon, lat))


def test_finds_a_planted_patch(spark):
    # A made-up AOI of tall forest with one low patch.
    aois = read_table(spark, data_dir("sf0.001"), "aois").limit(1).collect()[0].asDict()
    aois |= {"aoi_id": 1, "lon_min": -63.0, "lat_min": -8.0, "lon_max": -62.97, "lat_max": -7.97, "metric_epsg": 32720}
    shots = [(1, -7.99 + i * 3e-4, -62.98 + j * 3e-4, 5.0, 1) for i in range(4) for j in range(4)]
    shots += [(1, -7.999 + i * 1e-3, -62.999 + j * 1e-3, 45.0, 1) for i in range(28) for j in range(10)]
    sites, _ = search_sites(spark.createDataFrame(shots, SCHEMAS["shots"]), spark.createDataFrame([aois], SCHEMAS["aois"]),
                            None, top_n=16)
    (site,) = sites.collect()
    assert site.cluster_size == 16
    assert (site.centroid_lon, site.centroid_lat) == pytest.approx((-62.97955, -7.98955), abs=3e-4)


def test_spacing_of_top_cells(spark):
    aoi = {r.aoi_id: r for r in nn_stats_points(spark, data_dir("sf0.001")).collect()}
    cells = anomaly_score(spark, data_dir("sf0.001")).toPandas()
    steps = {g.aoi_id: (g.dy, g.dx) for g in aoi_grids(read_table(spark, data_dir("sf0.001"), "aois")).collect()}
    assert aoi
    for aoi_id, got in aoi.items():
        top = cells[cells.aoi_id == aoi_id].sort_values(["value", "r", "c"], ascending=False)[:TOP_N_CELLS]
        at = top[["r", "c"]].to_numpy() * steps[aoi_id]
        nearest = []
        for i, p in enumerate(at):
            apart = np.hypot(*(at - p).T)
            apart[i] = np.inf
            nearest.append(apart.min())
        assert got.n == len(top)
        assert (got.mean_deg, got.median_deg, got.min_deg, got.max_deg) == pytest.approx(
            (np.mean(nearest), median(nearest), min(nearest), max(nearest)), rel=1e-6)
