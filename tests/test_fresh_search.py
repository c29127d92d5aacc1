"""Reports, repeats and changes of a fresh site search, and the register of saved sites."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrasift.functions.utm import project_point
from terrasift.plans import fresh_search, report_jobs
from terrasift.plans.site_search import find_sites
from terrasift.sources.manifests import manifest_sites
from terrasift.sources.tables import SCHEMAS, Tables, table_path
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def found(spark, folder):
    return {(r.aoi_id, r.site_rank): r for r in find_sites(spark, folder).collect()}


def test_report_gives_the_sites_back(spark, folder, found):
    report = fresh_search.search_report(spark, folder, git_sha="abc123", seed=7).cache()
    rows = {r.aoi_id: r for r in report.collect()}
    assert {a: r.site_count for a, r in rows.items()} == {a: sum(k[0] == a for k in found) for a, _ in found}
    sites = manifest_sites(report.select(F.col("aoi_id").alias("run_id"), F.col("manifest").alias("body"))).collect()
    assert len(sites) == len(found)
    for s in sites:
        site = found[s.run_id, s.rank]
        assert (s.site_order, s.cluster_size, s.cluster_label, s.f1) == (site.site_rank, site.cluster_size, site.cluster_label, site.f1_value)
        assert np.allclose((s.centroid_lon, s.centroid_lat), (site.centroid_lon, site.centroid_lat), rtol=0, atol=1e-9)
        assert s.f2 == (None if site.f2_value is None else float(f"{site.f2_value:.5f}"))
        line = rows[s.run_id].brief.split("\n")[1 + s.rank]
        assert f"POINT ({site.centroid_lon:.6f} {site.centroid_lat:.6f})" in line
    document = json.loads(rows[min(rows)].manifest)
    assert (document["git_sha"], document["seed_used"]) == ("abc123", 7)
    assert document["derived_data_products"]["gpt_site_ranking_output_json"] is None
    for path in (document["derived_data_products"]["anomaly_raster_30m_epsg4326"],
                 document["input_data_sources"]["sentinel2_derived_soil_index_file_original_res"]):
        assert not spark.read.parquet(path).isEmpty()


def test_search_repeats(spark, folder, found):
    rows = fresh_search.search_repeatability(spark, folder).collect()
    assert {r.aoi_id: r.site_count for r in rows} == {a: sum(k[0] == a for k in found) for a, _ in found}
    assert all(r.repeated for r in rows)
    assert all((r.saved_run_id is None) == (r.saved_count is None) == (r.saved_agrees is None) for r in rows)


def test_agreement_of_site_lists(spark):
    zones = spark.createDataFrame([(i, 32720) for i in range(6)], "aoi_id long, epsg int")
    schema = "aoi_id long, site_order int, centroid_lon double, centroid_lat double"
    near, far = 0.0004, 0.0006  # degrees of latitude: about 44 and 66 metres
    a = [(0, 1, -63.0, -8.0), (1, 1, -63.0, -8.0), (2, 1, -63.0, -8.0), (2, 2, -63.0, -8.1), (3, 1, -63.0, -8.0)]
    b = [(0, 1, -63.0, -8.0 + near), (1, 1, -63.0, -8.0 + far), (2, 1, -63.0, -8.0), (3, 1, None, None), (4, 1, -63.0, -8.0)]
    a += [(5, i, -63.0, -8.0) for i in range(1, 7)]
    b += [(5, i, -63.0, -8.0 - (i == 6)) for i in range(1, 7)]
    rows = fresh_search.agreement(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema), zones).collect()
    assert {r.aoi_id: r.agrees for r in rows} == {0: True, 1: False, 2: False, 3: False, 4: False, 5: True}
    drift = {r.aoi_id: r.drift_m and round(r.drift_m) for r in rows}
    assert drift == {0: 44, 1: 66, 2: 0, 3: None, 4: None, 5: 0}


def test_changes_after_new_lidar(spark, folder, tmp_path):
    """Made-up low shots far from the others turn one AOI's empty corner into a site."""
    t = Tables(spark, folder)
    for name in ("aois", "scenes", "band_tiles", "shots"):
        getattr(t, name).write.parquet(table_path(str(tmp_path), name))
    box = t.aois.where("aoi_id = 7").first()
    lon, lat = [box.lon_min + 0.0005 + 0.0003 * (i % 6) for i in range(36)], [box.lat_max - 0.0005 - 0.0003 * (i // 6) for i in range(36)]
    made_up = [("g", "BEAM0000", {"lat_lowestmode": lat, "lon_lowestmode": lon, "elev_lowestmode": lon}, {"quality_flag": [1] * 36},
                [[5.0] * 101] * 36)]
    spark.createDataFrame(made_up, SCHEMAS["beams"]).write.parquet(table_path(str(tmp_path), "beams"))
    granule = ("g", "GEDI02_A", "002", "a/g.h5", box.lon_min, box.lat_min, box.lon_max, box.lat_max, box.requested_at)
    spark.createDataFrame([granule] * 2, SCHEMAS["granules"]).write.parquet(table_path(str(tmp_path), "granules"))
    rows = fresh_search.site_changes(spark, str(tmp_path)).collect()
    assert all(r.change == "kept" and r.distance_m == 0 for r in rows if r.aoi_id != 7) and len({r.aoi_id for r in rows}) > 1
    for r in rows:
        assert r.distance_m is None or (r.distance_m <= 50) == (r.change == "kept")
    assert any(r.aoi_id == 7 and r.cluster_size for r in rows)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_register_chains_sightings(spark, name):
    d = data_dir(name)
    t = Tables(spark, d)
    runs = {r.run_id: r.aoi_id for r in t.runs.collect()}
    boxes = {r.aoi_id: r for r in t.aois.collect() if r.lon_min < r.lon_max and r.lat_min < r.lat_max}
    zone = {a: b.metric_epsg or 32701 + int(((b.lon_min + b.lon_max) / 2 + 180) // 6) for a, b in boxes.items()}
    seen = {}
    for s in report_jobs.manifest_scan(spark, d).collect():
        aoi = runs.get(s.run_id)
        if aoi in boxes and s.centroid_lon is not None:
            seen[s.run_id, s.site_order] = (aoi, np.array(project_point(s.centroid_lon, s.centroid_lat, zone[aoi])), s.rank)
    left, expected = dict(seen), {}
    for lead in sorted(seen):
        if lead in left:
            todo, part = [lead], {lead: left.pop(lead)}
            while todo:
                aoi, at, _ = part[todo.pop()]
                for k in [k for k, (a, p, _) in left.items() if a == aoi and np.hypot(*(p - at)) <= 50]:
                    part[k] = left.pop(k)
                    todo.append(k)
            ranks = [r for _, _, r in part.values() if r is not None]
            expected[lead] = (len(part), len({k[0] for k in part}), min(ranks, default=None), part)
    entries = []
    for e in report_jobs.parse_rankings(spark, d).collect():
        text = (e.centroid_wkt or "").strip()
        if text.startswith("POINT (") and e.aoi_id in boxes:
            entries.append((e.aoi_id, np.array(project_point(*map(float, text[7:-1].split()), zone[e.aoi_id])), e.confidence))
    rows = {(r.lead_run_id, r.lead_order): r for r in report_jobs.site_register(spark, d).collect()}
    assert {k: (r.sightings, r.runs, r.best_rank) for k, r in rows.items()} == {k: v[:3] for k, v in expected.items()}
    for k, (*_, part) in expected.items():
        near = [c for a, at, c in entries if any(a == b and np.hypot(*(p - at)) <= 50 for b, p, _ in part.values())]
        assert rows[k].entries == len(near)
        known = [c for c in near if c is not None]
        assert rows[k].confidence == (pytest.approx(sum(known) / len(known)) if known else None)
