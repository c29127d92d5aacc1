"""Projection, neighbour joins, DBSCAN and nearest neighbours against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from terrasift.functions.utm import project_point
from terrasift.plans import cluster_jobs as kj
from tests.bruteforce import dbscan_labels, nearest
from tests.conftest import data_dir


def test_projection_check_values(spark):
    rows = [(-63.0, 0.0, 500000.000, 10000000.000), (-63.0, -8.0, 500000.000, 9115702.149),
            (-63.25, -7.75, 472433.596, 9143331.760),
            (-62.93481416955605, -7.687940660772559, 507188.784, 9150199.988),
            (-68.64948491108848, -0.2956396492368558, -129665.895, 9967162.358)]
    df = spark.createDataFrame([(a, b, 32720) for a, b, _, _ in rows], "lon double, lat double, epsg int")
    from terrasift.functions.utm import with_lonlat, with_utm
    out = with_lonlat(with_utm(df, "lon", "lat", "epsg", "x", "y"), "x", "y", "epsg", "lon2", "lat2")
    got = out.collect()
    for r, (lon, lat, x, y) in zip(got, rows):
        assert abs(r["x"] - x) < 0.01 and abs(r["y"] - y) < 0.01
        assert abs(r["lon2"] - lon) < 1e-9 and abs(r["lat2"] - lat) < 1e-9
        px, py = project_point(lon, lat, 32720)
        assert abs(px - r["x"]) < 1e-6 and abs(py - r["y"]) < 1e-6


@pytest.fixture(scope="module")
def points_sf001(spark):
    rows = kj.project_points(spark, data_dir("sf0.01")).collect()
    by_aoi = defaultdict(list)
    for r in rows:
        by_aoi[r["aoi_id"]].append(r)
    return by_aoi


def test_unproject_round_trip_below_a_millimetre(spark):
    worst = kj.unproject_points(spark, data_dir("odd")).agg({"round_trip_m": "max"}).first()[0]
    assert worst < 0.001


def test_eps_neighbors_match_brute_force(spark, points_sf001):
    got = {(r["aoi_id"], r["longitude"], r["latitude"]): r["neighbors"]
           for r in kj.eps_neighbors(spark, data_dir("sf0.01")).collect()}
    for aoi, pts in points_sf001.items():
        xy = np.array([(p["x_proj"], p["y_proj"]) for p in pts])
        d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
        counts = (d <= 100.0).sum(1)
        for p, n in zip(pts, counts):
            assert got[(aoi, p["longitude"], p["latitude"])] == n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dbscan_matches_brute_force(spark, folder):
    pts = kj.project_points(spark, data_dir(folder)).collect()
    got = {(r["aoi_id"], r["longitude"], r["latitude"]): r
           for r in kj.dbscan_job(spark, data_dir(folder)).collect()}
    assert len(got) == len(pts)
    by_aoi = defaultdict(list)
    for p in pts:
        by_aoi[p["aoi_id"]].append(p)
    clusters = 0
    for aoi, group in by_aoi.items():
        xy = np.array([(p["x_proj"], p["y_proj"]) for p in group])
        names = [(p["longitude"], p["latitude"]) for p in group]
        core, labels = dbscan_labels(xy, names, 100.0, 5)
        clusters += len({lab for lab in labels if lab is not None})
        for p, c, lab in zip(group, core, labels):
            g = got[(aoi, p["longitude"], p["latitude"])]
            assert g["is_core"] == bool(c)
            want = (None, None) if lab is None else lab
            assert (g["cluster_lon"], g["cluster_lat"]) == want
    assert clusters > 0


def test_dbscan_small_line_case(spark):
    from terrasift.operators.dbscan import dbscan
    xs = [0, 1, 2, 3, 7, 11, 12, 13, 14, 50]
    df = spark.createDataFrame([(1, float(x), float(x), 0.0) for x in xs],
                               "aoi_id long, k double, x double, y double")
    out = {r["k"]: r["cluster"] for r in dbscan(df, ["k"], ["k"], 4.0, 4).collect()}
    expect = {0: 0, 1: 0, 2: 0, 3: 0, 7: 0, 11: 11, 12: 11, 13: 11, 14: 11, 50: None}
    for x, c in expect.items():
        assert (out[float(x)]["k"] if out[float(x)] is not None else None) == (
            None if c is None else float(c))


def test_cluster_summaries_consistent(spark):
    d = data_dir("sf0.01")
    sizes = {(r["aoi_id"], r["cluster_lon"], r["cluster_lat"]): r["size"]
             for r in kj.cluster_sizes(spark, d).collect()}
    counts = {r["aoi_id"]: (r["clusters"], r["noise"]) for r in kj.cluster_count(spark, d).collect()}
    per_aoi = defaultdict(int)
    for (aoi, _, _), _n in sizes.items():
        per_aoi[aoi] += 1
    for aoi, (c, _) in counts.items():
        assert per_aoi.get(aoi, 0) == c
    top = kj.largest_clusters(spark, d).collect()
    for r in top:
        ordered = sorted(((-n, lon, lat) for (a, lon, lat), n in sizes.items() if a == r["aoi_id"]))
        assert -ordered[r["site_rank"] - 1][0] == r["size"]
    cents = kj.cluster_centroids(spark, d).collect()
    assert len(cents) == len(sizes)
    for r in cents:
        assert abs(r["centroid_lon"] - r["cluster_lon"]) < 0.01


def test_nearest_neighbor_matches_brute_force(spark):
    d = data_dir("sf0.01")
    got = {(r["aoi_id"], r["longitude"], r["latitude"]): r["nn_deg"]
           for r in kj.nearest_neighbor(spark, d).collect()}
    pts = kj.project_points(spark, d).collect()
    by_aoi = defaultdict(list)
    for p in pts:
        by_aoi[p["aoi_id"]].append(p)
    assert len(got) == len(pts)
    for aoi, group in by_aoi.items():
        xy = np.array([(p["longitude"], p["latitude"]) for p in group])
        for p, nn in zip(group, nearest(xy)):
            g = got[(aoi, p["longitude"], p["latitude"])]
            assert (g is None and nn is None) or math.isclose(g, nn, rel_tol=1e-12, abs_tol=1e-15)
    stats = {r["aoi_id"]: r for r in kj.nn_stats(spark, d).collect()}
    for aoi, group in by_aoi.items():
        vals = sorted(v for v in nearest(np.array([(p["longitude"], p["latitude"]) for p in group]))
                      if v is not None)
        if not vals:
            continue
        s = stats[aoi]
        assert s["n"] == len(vals)
        assert math.isclose(s["median_deg"], float(np.median(vals)), rel_tol=1e-12)
        assert math.isclose(s["mean_deg"], float(np.mean(vals)), rel_tol=1e-9)
    hist = kj.nn_histogram(spark, d).collect()
    totals = defaultdict(int)
    for r in hist:
        totals[r["aoi_id"]] += r["count"]
    for aoi, s in stats.items():
        assert totals[aoi] == s["n"]


def test_nearest_neighbor_finds_its_points_once(spark, monkeypatch):
    """What measures the AOIs and what searches them read stored points, not the shots again."""
    plans, diagonals = [], kj.group_diagonals

    def noted(points, *args):
        plans.append(points._jdf.queryExecution().executedPlan().toString())
        return diagonals(points, *args)

    monkeypatch.setattr(kj, "group_diagonals", noted)
    kj.nearest_neighbor(spark, data_dir("sf0.001"))
    assert len(plans) == 1 and "FileScan" not in plans[0] and "Exchange" not in plans[0]


def test_distance_stats_rank_only_values_near_the_middle(spark, monkeypatch):
    rng = np.random.default_rng(8)
    groups = {1: rng.lognormal(-7, 1, 1001), 2: rng.lognormal(-7, 1, 1000), 3: np.repeat(0.25, 6), 4: np.array([0.0]),
              5: np.array([1e-9, 5.0]), 6: np.array([0.0, 0.0, 0.0, 2.0]), 7: np.array([1.0, 3.0, np.nan])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [(1, None), (8, None)]
    ranked, rank = [], kj.rank_within_groups

    def noted(df, *args):
        ranked.append(df.count())
        return rank(df, *args)

    monkeypatch.setattr(kj, "rank_within_groups", noted)
    found = {r.aoi_id: r for r in kj.distance_stats(spark.createDataFrame(rows, "aoi_id long, nn_deg double")).collect()}
    assert {g: r.n for g, r in found.items()} == {g: len(v) for g, v in groups.items()}
    for g, values in groups.items():
        assert math.isclose(found[g].median_deg, np.median(values) if g != 7 else 3.0, rel_tol=1e-12)
    assert ranked[0] < 300


def test_neighbour_counts_send_each_point_about_once(spark, capsys):
    """No join repeats points for each square that they may be close to."""
    kj.eps_neighbors(spark, data_dir("sf0.01")).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("few", [1, 40])
def test_squares_equal_all_pairs_on_uneven_ground(spark, monkeypatch, few):
    from terrasift.operators import squares
    from terrasift.operators.dbscan import dbscan

    # Few pairs at a time force many cuts, as very dense ground does.
    monkeypatch.setattr(squares, "FEW_PAIRS", few)
    rng = np.random.default_rng(few)
    xy = np.vstack((rng.normal(0, 3, (150, 2)), rng.normal((13, 2), 2, (80, 2)), rng.uniform(-40, 40, (120, 2)),
                    np.repeat([[20.0, 20.0]], 30, 0), np.repeat([[25.0, 20.0], [25.0, 25.5]], 6, 0),
                    np.column_stack((np.arange(-300.0, 0, 4), np.full(75, -60.0)))))
    names = list(range(len(xy)))
    points = spark.createDataFrame([(1, i, float(x), float(y)) for i, (x, y) in zip(names, xy)], "aoi_id int, k int, x double, y double")
    near = np.sqrt(((xy[:, None] - xy[None]) ** 2).sum(-1)) <= 5.0
    counts = {r.k: r.neighbors for r in squares.neighbour_counts(points, ["k"], 5.0).collect()}
    assert counts == dict(enumerate(near.sum(1)))
    core, labels = dbscan_labels(xy, names, 5.0, 4)
    found = {r.k: (r.is_core, r.cluster and r.cluster.k) for r in dbscan(points, ["k"], ["k"], 5.0, 4).collect()}
    assert found == {k: (bool(c), n) for k, c, n in zip(names, core, labels)}


def test_dense_ground_compares_few_pairs(spark):
    """Sixteen times the points on one patch give far less than 256 times the work."""
    from terrasift.operators import squares

    def looked_at(n):
        rng = np.random.default_rng(1)
        rows = [(1, float(x), float(y)) for x, y in rng.uniform(0, 150, (n, 2))]
        placed = squares.in_squares(spark.createDataFrame(rows, "aoi_id int, x double, y double"), 100.0, "x", "y", "aoi_id").cache()
        around = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)]
        judged = squares.judged_squares(placed, 0, 100.0, "x", "y", "aoi_id", around)
        pairs, level = 0, 0
        while True:
            open_pairs = judged.where("not inside").checkpoint()
            pairs += open_pairs.where("a_n * b_n <= 64").selectExpr("coalesce(sum(a_n * b_n), 0)").first()[0]
            open_pairs = open_pairs.where("a_n * b_n > 64")
            if open_pairs.isEmpty():
                return pairs
            level += 1
            judged = squares.judged_squares(placed, level, 100.0, "x", "y", "aoi_id", around, open_pairs)

    assert looked_at(8000) < 100 * looked_at(500)


def test_components_across_tiles(spark, monkeypatch):
    from terrasift.operators import components

    monkeypatch.setattr(components, "TILES", (2, 5))
    rng = np.random.default_rng(4)
    cells = [(g, x, y) for g in (1, 2) for x in range(-9, 9) for y in range(-9, 9) if rng.random() < 0.62]
    have = set(cells)
    links = [(g, x, y, x + dx, y + dy) for g, x, y in cells for dx, dy in ((1, 0), (0, 1)) if (g, x + dx, y + dy) in have]
    out = components.connected_squares(spark.createDataFrame(cells, "aoi_id int, x long, y long"),
                                       spark.createDataFrame(links, "aoi_id int, ax long, ay long, bx long, by long"))
    found = defaultdict(set)
    for r in out.collect():
        found[r.aoi_id, r.rx, r.ry].add((r.aoi_id, r.x, r.y))
    expected, left = [], set(have)
    while left:
        part, todo = set(), [left.pop()]
        while todo:
            g, x, y = cell = todo.pop()
            part.add(cell)
            for near in ((g, x + 1, y), (g, x - 1, y), (g, x, y + 1), (g, x, y - 1)):
                if near in left:
                    left.remove(near)
                    todo.append(near)
        expected.append(part)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected))
