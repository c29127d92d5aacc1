"""Manifest, ranking and run-comparison jobs against reference SQL and hand checks."""

from __future__ import annotations

import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from terrasift.functions.utm import project_point
from terrasift.plans import report_jobs as rj
from tests.conftest import data_dir
from tests.frames import assert_matches_sql, duck_views

CASES = [
    (rj.manifest_scan, rj.MANIFEST_SCAN_SQL, ["run_id", "site_order"]),
    (rj.site_labels, rj.SITE_LABELS_SQL, ["run_id", "site_order"]),
    (rj.pending_aois, rj.PENDING_AOIS_SQL, ["aoi_id"]),
    (rj.bbox_key_job, rj.BBOX_KEY_SQL, ["aoi_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, key)


def _py_sites(folder):
    """Saved manifest sites parsed with the json module, in rank order."""
    out = {}
    for run_id, body in duck_views(data_dir(folder)).execute(
            "SELECT run_id, body FROM saved_manifests").fetchall():
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("identified_anomaly_footprints_details"), list):
            continue
        items = list(enumerate(doc["identified_anomaly_footprints_details"]))
        items.sort(key=lambda p: (p[1].get("rank_in_script") is None, p[1].get("rank_in_script") or 0, p[0]))
        out[run_id] = [s for _, s in items]
    return out


def _point(wkt):
    try:
        a, b = wkt.strip()[len("POINT ("):-1].split()
        return float(a), float(b)
    except Exception:
        return None


def test_wkt_format_rounds_half_up(spark):
    d = data_dir("odd")
    got = {r["aoi_id"]: r["centre_wkt"] for r in rj.wkt_format(spark, d).collect()}
    for aoi, lo0, la0, lo1, la1 in duck_views(d).execute(
            "SELECT aoi_id, lon_min, lat_min, lon_max, lat_max FROM aois "
            "WHERE lon_min < lon_max AND lat_min < lat_max").fetchall():
        q = Decimal("0.000001")
        lon = Decimal(repr((lo0 + lo1) / 2)).quantize(q, rounding=ROUND_HALF_UP)
        lat = Decimal(repr((la0 + la1) / 2)).quantize(q, rounding=ROUND_HALF_UP)
        assert got[aoi] == f"POINT ({lon} {lat})"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_compare_and_determinism(spark, folder):
    d = data_dir(folder)
    con = duck_views(d)
    sites = _py_sites(folder)
    runs = con.execute("SELECT run_id, aoi_id, started_at FROM runs").fetchall()
    zones = {a: (e if e is not None else 32700 + math.floor(((lo0 + lo1) / 2 + 180) / 6) + 1)
             for a, lo0, lo1, e in con.execute("SELECT aoi_id, lon_min, lon_max, metric_epsg FROM aois").fetchall()}
    by_aoi = {}
    for run_id, aoi, started in runs:
        if run_id in sites and aoi in zones:
            by_aoi.setdefault(aoi, []).append((started, run_id))
    want_rows, want_checks = {}, {}
    for aoi, lst in by_aoi.items():
        lst.sort()
        base = lst[0][1]
        for _, run_id in lst[1:]:
            a, b = sites[run_id], sites[base]
            drifts = []
            for i in range(max(len(a), len(b))):
                pa = _point(a[i]["centroid_wkt_epsg4326"]) if i < len(a) else None
                pb = _point(b[i]["centroid_wkt_epsg4326"]) if i < len(b) else None
                if pa and pb:
                    xa, ya = project_point(*pa, zones[aoi])
                    xb, yb = project_point(*pb, zones[aoi])
                    dm = math.hypot(xa - xb, ya - yb)
                else:
                    dm = None
                drifts.append(dm)
                want_rows[(run_id, i + 1)] = dm
            k = min(5, len(a), len(b))
            comp = drifts[:k]
            ok = len(a) >= 1 and len(b) >= 1 and len(a) == len(b) and all(x is not None and x <= 50 for x in comp)
            want_checks[run_id] = (base, len(a), len(b), ok)
    got = {(r["run_id"], r["site_order"]): r["drift_m"] for r in rj.run_compare(spark, d).collect()}
    assert set(got) == set(want_rows)
    for k, v in want_rows.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-6
    checks = {r["run_id"]: r for r in rj.check_determinism(spark, d).collect()}
    assert set(checks) == set(want_checks)
    for run_id, (base, n, bn, ok) in want_checks.items():
        r = checks[run_id]
        assert (r["baseline_run_id"], r["site_count"], r["baseline_site_count"], r["passed"]) == (base, n, bn, ok)


def test_parse_rankings_against_json_module(spark):
    d = data_dir("sf0.01")
    got = {}
    for r in rj.parse_rankings(spark, d).collect():
        got.setdefault(r["reply_id"], []).append(r)
    for reply_id, raw in duck_views(d).execute("SELECT reply_id, raw FROM ranking_replies").fetchall():
        try:
            doc = json.loads(raw.strip())
        except ValueError:
            doc = None
        items = doc if isinstance(doc, list) else (doc.get("results") if isinstance(doc, dict) else None)
        if not isinstance(items, list) or not items or not all(isinstance(i, dict) for i in items):
            assert [(r["pos"], r["raw"]) for r in got[reply_id]] == [(None, raw)]
            continue
        rows = sorted(got[reply_id], key=lambda r: r["pos"])
        assert len(rows) == len(items)
        for r, item in zip(rows, items):
            assert r["rank"] == (item.get("rank") if type(item.get("rank")) is int else None)
            assert r["centroid_wkt"] == (item.get("centroid_wkt") if isinstance(item.get("centroid_wkt"), str) else None)
            assert r["rationale"] == (item.get("rationale") if isinstance(item.get("rationale"), str) else None)
            conf = item.get("confidence")
            assert r["confidence"] == (float(conf) if isinstance(conf, (int, float)) and not isinstance(conf, bool) else None)


def test_sample_and_distance_and_brief(spark):
    d = data_dir("sf0.01")
    f1 = rj.sample_at_points(spark, d)
    assert f1.where(F.col("f1").isNotNull() & ~F.col("f1").isin(0.0, 1.0)).count() == 0
    assert f1.count() == rj.wkt_distance(spark, d).count()
    prov = rj.manifest_provenance(spark, d).collect()
    assert prov and all(r["git_sha"] for r in prov)
    briefs = rj.site_brief(spark, d).collect()
    for b in briefs:
        lines = b["brief"].split("\n")
        assert len(lines) == 2 + b["sites"]
        assert lines[1].startswith("|---")
        assert all(line.startswith("| ") and line.endswith(" |") for line in lines[:1] + lines[2:])
    vs = rj.ranking_vs_sites(spark, d).collect()
    assert vs and all(r["distance_m"] >= 0 for r in vs)
