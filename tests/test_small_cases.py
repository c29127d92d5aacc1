"""Hand-computed cases for the operators, on small rows built here (all made up)."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from terrasift.functions.grid import cell_lat, cell_lon, with_grid
from terrasift.operators.aoi import good_shots, low_canopy
from terrasift.operators.canopy import zscore
from terrasift.operators.catalog import least_cloudy, overlapping_boxes
from terrasift.operators.histogram import equal_width_histogram
from terrasift.operators.imagery import soil_index_pixels
from terrasift.operators.resample import bilinear
from terrasift.operators.neighbors import group_diagonals, nearest_neighbour
from terrasift.operators.ranking import rank_within_groups, top_n_per_group
from terrasift.sources.lidar import flatten_beams, profile_rh95
from terrasift.sources.raster import cells_to_tiles, read_tiles_back
from terrasift.sources.tables import BEAMS
from tests.bruteforce import nearest


def test_edge_shot_is_kept_but_marks_no_cell(spark):
    aois = spark.createDataFrame([(1, -1.0, -1.0, 1.0, 1.0)], "aoi_id long, lon_min double, lat_min double, lon_max double, lat_max double")
    shots = spark.createDataFrame([(1, 0.0, 1.0, 10.0, 1)], "aoi_id long, latitude double, longitude double, rh95 double, quality_flag int")
    kept = good_shots(shots, aois).collect()
    assert len(kept) == 1
    g = with_grid(aois).first()
    assert math.floor((1.0 - g["x0"]) / g["dx"]) == g["width"]


def test_low_canopy_threshold_is_strict(spark):
    df = spark.createDataFrame([(29.999,), (30.0,), (float("nan"),), (None,), (-0.5,)], "rh95 double")
    assert sorted(r[0] for r in low_canopy(df).collect()) == [-0.5, 29.999]


def test_grid_fits_box_exactly(spark):
    a = spark.createDataFrame([(1, -68.66, -0.30, -68.64, -0.29)], "aoi_id long, lon_min double, lat_min double, lon_max double, lat_max double")
    g = with_grid(a).first()
    assert (g["width"], g["height"]) == (75, 38)
    assert abs(g["dx"] - 0.000266667) < 1e-9 and abs(g["dy"] - 0.000263158) < 1e-9


def test_cell_corner_offset(spark):
    g = spark.createDataFrame([(0.0, 10.0, 1.0, 1.0, 0, 0)], "x0 double, y0 double, dx double, dy double, r int, c int")
    row = g.select(cell_lon(F.col("c"), 1.0).alias("a"), cell_lat(F.col("r"), 1.0).alias("b"),
                   cell_lon(F.col("c"), 0.5).alias("x"), cell_lat(F.col("r"), 0.5).alias("y")).first()
    assert (row["a"], row["b"], row["x"], row["y"]) == (1.0, 9.0, 0.5, 9.5)


@pytest.mark.parametrize("values,expected", [
    ([2, 4, 4, 4, 5, 5, 7, 9], [-1.5, -0.5, -0.5, -0.5, 0, 0, 1, 2]),
    ([3, 3, None], [0, 0, None]),
    ([1, 3, float("nan")], [-1, 1, None]),
])
def test_zscore_cases(spark, values, expected):
    df = spark.createDataFrame([(1, i, None if v is None else float(v)) for i, v in enumerate(values)],
                               "aoi_id long, c int, value double")
    got = {r["c"]: r["value"] for r in zscore(df).collect()}
    for i, e in enumerate(expected):
        assert (got[i] is None and e is None) or abs(got[i] - e) < 1e-12


def test_top_n_ties_prefer_higher_cell(spark):
    df = spark.createDataFrame([(1, 0, 5.0), (1, 1, None), (1, 2, 5.0), (1, 3, 1.0)],
                               "aoi_id long, cell_id long, value double").where(F.col("value").isNotNull())
    order = [F.col("value").desc(), F.col("cell_id").desc()]
    got = [r["cell_id"] for r in top_n_per_group(df, ["aoi_id"], order, 2, salt_col="cell_id")
           .orderBy("score_rank").collect()]
    assert got == [2, 0]


def test_exact_ranks_match_pandas(spark):
    random.seed(5)
    rows = [(random.choice([1, 2, 2, 2, 3]), random.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, v long, id long")
    ranked = rank_within_groups(df, ["g"], [F.col("v").desc(), F.col("id").asc()], partitions=7).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v", "id"]).sort_values(["g", "v", "id"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    m = ranked.merge(pdf, on=["g", "v", "id"], suffixes=("", "_want"))
    assert len(m) == 3000 and (m["rank"] == m["rank_want"]).all()


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(5)] + [(2, 7.0)], "g long, v double")
    got = {(r["g"], r["bin"]): r["count"] for r in equal_width_histogram(df, "g", "v", 2).collect()}
    assert (got[(1, 0)], got[(1, 1)]) == (2, 3)
    assert got[(2, 0)] + got[(2, 1)] == 1


def test_nearest_neighbour_line(spark):
    pts = spark.createDataFrame([(1, float(x), float(x), 0.0) for x in (0, 1, 4, 10)] + [(2, 0.0, 5.0, 5.0)],
                                "aoi_id long, k double, x double, y double")
    nn = {(r["aoi_id"], r["k"]): r["nn"] for r in
          nearest_neighbour(pts, ["k"], "x", "y", group_diagonals(pts, "x", "y")).collect()}
    assert [nn[(1, float(x))] for x in (0, 1, 4, 10)] == [1.0, 1.0, 3.0, 6.0]
    assert nn[(2, 0.0)] is None


@pytest.fixture
def uneven_points(spark):
    """A dense patch, scattered points, a far one, coincident ones, one without coordinates, and a lone one."""
    rng = np.random.default_rng(5)
    xy = np.vstack((rng.normal(0, 0.5, (120, 2)), rng.uniform(-50, 50, (60, 2)), [[900.0, 900.0]], np.repeat([[30.0, -7.0]], 3, 0)))
    rows = [(g, i, float(x), float(y)) for g in (1, 2) for i, (x, y) in enumerate(xy) if g == 1 or i % 3]
    odd = [(1, -1, None, 2.0), (3, 0, 5.0, 5.0)]
    return rows, odd, spark.createDataFrame([*rows, *odd], "aoi_id int, k int, x double, y double")


def test_nearest_neighbour_on_uneven_ground(uneven_points):
    rows, odd, points = uneven_points
    found = nearest_neighbour(points, ["k"], "x", "y", group_diagonals(points, "x", "y")).collect()
    assert len(found) == len(rows) + len(odd)
    got = {(r["aoi_id"], r["k"]): r["nn"] for r in found}
    assert [got.pop(o[:2]) for o in odd] == [None, None]
    for g in (1, 2):
        members = [r for r in rows if r[0] == g]
        assert [got[r[:2]] for r in members] == nearest(np.array([r[2:] for r in members]))


def test_nearest_neighbour_leaves_dealt_points_in_place(spark, uneven_points, monkeypatch):
    """The first search joins and sums up the points without another shuffle."""
    _, _, points = uneven_points
    plans, checkpoint = [], type(points).checkpoint

    def noted(df, *args, **kwargs):
        stored = checkpoint(df, *args, **kwargs)
        plans.append(df._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0])
        return stored

    extent = group_diagonals(points, "x", "y")
    monkeypatch.setattr(type(points), "checkpoint", noted)
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")  # so few points would be broadcast
    try:
        nearest_neighbour(points, ["k"], "x", "y", extent)
    finally:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    search = next(p for p in plans if "SortMergeJoin" in p)
    assert "ENSURE_REQUIREMENTS" not in search


def test_least_cloudy_counts_unknown_as_101(spark):
    df = spark.createDataFrame([(1, "a", None, 1), (1, "b", 100.0, 2), (1, "c", 7.0, 3)],
                               "aoi_id long, scene_id string, cloud_cover double, d int") \
        .withColumn("ts", F.timestamp_seconds(F.col("d")))
    assert least_cloudy(df).first()["scene_id"] == "c"
    df2 = spark.createDataFrame([(1, "a", None, 1), (1, "b", 101.0, 2)],
                                "aoi_id long, scene_id string, cloud_cover double, d int") \
        .withColumn("ts", F.timestamp_seconds(F.col("d")))
    # Equal keys: the later scene wins.
    assert least_cloudy(df2).first()["scene_id"] == "b"


def test_box_overlap_touching_and_multi_cell(spark):
    left = spark.createDataFrame([(1, 0.5, 0.5, 2.5, 2.5)], "aoi_id long, a_lon_min double, a_lat_min double, a_lon_max double, a_lat_max double")
    right = spark.createDataFrame([("t", 2.5, 0.0, 3.0, 1.0), ("big", -1.0, -1.0, 5.0, 5.0), ("far", 3.0, 3.0, 4.0, 4.0)],
                                  "k string, b_lon_min double, b_lat_min double, b_lon_max double, b_lat_max double")
    got = sorted(r["k"] for r in overlapping_boxes(left, right).collect())
    assert got == ["big", "t"]


def test_soil_index_examples(spark):
    tiles = spark.createDataFrame(
        [("s", "red", 0, 0, 1, 3, [300, 3, 0]), ("s", "nir", 0, 0, 1, 3, [2700, 1, 0]),
         ("s", "red", 5, 0, 1, 1, [10]), ("s", "nir", 4, 0, 2, 1, [0, 30])],
        "scene_id string, band string, r0 int, c0 int, h int, w int, pixels array<smallint>")
    got = {(r["r"], r["c"]): r["value"] for r in soil_index_pixels(tiles).collect()}
    assert abs(got[(0, 0)] + 0.8) < 1e-12 and got[(0, 1)] == 0.5 and got[(0, 2)] is None
    assert got[(5, 0)] == (10 - 30) / 40 and len(got) == 4


def test_tiles_round_trip(spark):
    random.seed(2)
    cells = [(1, r, c, None if random.random() < 0.1 else random.random())
             for r in range(70) for c in range(90) if not (r > 66 and c > 80)]
    df = spark.createDataFrame(cells, "aoi_id long, r int, c int, value double")
    back = read_tiles_back(cells_to_tiles(df, ["aoi_id"]), ["aoi_id"])
    got = {(r["r"], r["c"]): r["value"] for r in back.collect()}
    for _, r, c, v in cells:
        assert got[(r, c)] == v
    assert len([k for k, v in got.items() if v is None]) >= len([1 for *_, v in cells if v is None])


def test_bilinear_midpoint_is_average():
    laid = np.array([[0.0, 10.0], [20.0, 30.0]])
    assert np.allclose(bilinear(laid, np.array([1.0]), np.array([1.0]), 1.0, 1.0), 15.0)
    # A pixel without a value doesn't count.
    laid[0, 0] = np.nan
    assert np.allclose(bilinear(laid, np.array([1.0]), np.array([1.0]), 1.0, 1.0), 20.0)
    assert np.isnan(bilinear(laid, np.array([9.0]), np.array([1.0]), 1.0, 1.0)).all()


def test_downsample_tent_weights():
    places = np.full(5, 4.5), np.full(5, 4.5)
    weights = [bilinear(np.eye(9)[[i] * 9], *places, 3.0, 3.0)[0] for i in range(2, 7)]
    assert np.allclose(weights, [1 / 9, 2 / 9, 3 / 9, 2 / 9, 1 / 9])


def test_beam_profiles(spark):
    rows = [("g", "BEAM0001", {"lat_lowestmode": [1.0, 2.0], "lon_lowestmode": [3.0, 4.0]},
             {"quality_flag": [1, 0]}, [[float(v) for v in range(101)], [float(v) for v in range(95)]])]
    beams = spark.createDataFrame(rows, BEAMS)
    flat = {r["shot_index"]: r for r in flatten_beams(beams).collect()}
    assert flat[0]["rh95"] == 95.0 and flat[1]["rh95"] is None and flat[1]["rh_len"] == 95
    assert [r["shot_index"] for r in profile_rh95(beams).collect()] == [0]


def test_check_determinism_tolerance(spark, tmp_path):
    from terrasift.functions.utm import project_point
    from terrasift.plans.report_jobs import check_determinism
    # Made-up runs of one AOI: drifts of 49.9 m and 50.1 m, and one run with fewer sites.
    lon, lat = -63.0, -8.0
    x, y = project_point(lon, lat, 32720)

    def moved(dx):
        # invert numerically along x with the projection itself
        lo, hi = lon, lon + 0.01
        for _ in range(100):
            mid = (lo + hi) / 2
            if project_point(mid, lat, 32720)[0] - x < dx:
                lo = mid
            else:
                hi = mid
        return (lo + hi) / 2

    def doc(points):
        return json.dumps({"identified_anomaly_footprints_details": [
            {"rank_in_script": i + 1, "centroid_wkt_epsg4326": f"POINT ({p} {lat})"} for i, p in enumerate(points)]})

    aois = pd.DataFrame({"aoi_id": [1], "lon_min": [-63.5], "lat_min": [-8.5], "lon_max": [-62.5],
                         "lat_max": [-7.5], "metric_epsg": [32720]})
    runs = pd.DataFrame({"run_id": [1, 2, 3, 4], "aoi_id": [1] * 4, "seed": [42] * 4,
                         "started_at": pd.to_datetime(["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"], utc=True),
                         "shots_path": ["s"] * 4, "index_path": ["i"] * 4, "anomaly_path": ["a"] * 4})
    bodies = [doc([lon, lon]), doc([moved(49.9), lon]), doc([moved(50.1), lon]), doc([lon])]
    manifests = pd.DataFrame({"run_id": [1, 2, 3, 4], "body": bodies,
                              "written_at": pd.to_datetime(["2024-01-05"] * 4, utc=True)})
    from terrasift.sources.tables import SCHEMAS
    for name, pdf in (("aois", aois), ("runs", runs), ("saved_manifests", manifests)):
        raw = spark.createDataFrame(pdf)
        typed = raw.select(*[(F.col(f.name) if f.name in pdf.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in SCHEMAS[name].fields])
        typed.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r["run_id"]: r["passed"] for r in check_determinism(spark, str(tmp_path)).collect()}
    assert got == {2: True, 3: False, 4: False}


def test_layer_sum_counts_missing_as_zero(spark):
    from terrasift.operators.canopy import layer_sum
    schema = "aoi_id long, r int, c int, cell_id long, value double"
    a = spark.createDataFrame([(1, 0, 0, 0, 1.0), (1, 0, 1, 1, 1.0), (1, 0, 2, 2, None)], schema)
    b = spark.createDataFrame([(1, 0, 0, 0, 2.0), (1, 0, 1, 1, float("nan")), (1, 0, 2, 2, None)], schema)
    got = {r["c"]: r["value"] for r in layer_sum([a, b]).collect()}
    assert got == {0: 3.0, 1: 1.0, 2: 0.0}
    with pytest.raises(ValueError):
        layer_sum([])


def test_layer_sum_single_dense_layer_needs_no_grouping(spark):
    from terrasift.operators.canopy import layer_sum
    schema = "aoi_id long, r int, c int, cell_id long, value double"
    a = spark.createDataFrame([(1, 0, 0, 0, 1.5), (1, 0, 1, 1, float("nan")), (1, 0, 2, 2, None)], schema)
    fast = {r["c"]: r["value"] for r in layer_sum([a], one_row_per_cell=True).collect()}
    grouped = {r["c"]: r["value"] for r in layer_sum([a]).collect()}
    assert fast == grouped == {0: 1.5, 1: 0.0, 2: 0.0}
    plan = layer_sum([a], one_row_per_cell=True)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_broadcast_only_within_threshold(spark):
    from terrasift.operators.aoi import broadcast_if_small, broadcast_threshold
    df = spark.createDataFrame([(1, 2, 3)], "aoi_id long, r int, c int")
    limit = broadcast_threshold(spark)
    assert limit > 0
    ids = spark.range(10).withColumnRenamed("id", "aoi_id")
    big = ids.join(broadcast_if_small(df, limit, row_bytes=64), "aoi_id")
    small = ids.join(broadcast_if_small(df, 1, row_bytes=64), "aoi_id")
    assert "broadcast" not in big._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()


@pytest.mark.parametrize("share", [0.0, 0.004, 0.3, 1.0])
def test_cut_keeps_the_first_rows_and_few_others(spark, monkeypatch, share):
    import random

    from terrasift.operators import ranking

    monkeypatch.setattr(ranking, "IDS_PER_BUCKET", 8)
    rng = random.Random(3)
    rows = [(g, i, v) for g, values in enumerate((
        [0.0] * 900 + [2.5] * 40, [rng.gauss(0, 1) for _ in range(500)], [-1.0] * 30, [rng.choice((-2e-9, 5.0, 1e12)) for _ in range(300)]))
        for i, v in enumerate(rng.sample(values, len(values)))]
    frame = spark.createDataFrame(rows, "aoi_id int, cell_id long, value double")
    kept = {(r.aoi_id, r.cell_id, r.value) for r in ranking.above_cut(frame, lambda n: F.floor(n * share)).collect()}
    for g in range(4):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], -r[1]))
        first = ordered[:math.floor(len(ordered) * share)]
        assert set(first) <= kept
        assert len([r for r in kept if r[0] == g]) <= len(first) + 8


def test_boxes_of_all_sizes_meet(spark):
    rng = random.Random(8)

    def boxes(n, sizes):
        for i in range(n):
            size, x, y = rng.choice(sizes), rng.choice([rng.uniform(-20, 20), float(rng.randint(-9, 9))]), rng.uniform(-20, 20)
            yield i, x, y, x + size, y + size * rng.choice([1.0, 0.25])

    names = ("lon_min", "lat_min", "lon_max", "lat_max")
    a, b = list(boxes(150, [0.001, 0.03, 1.0, 4.0, 30.0])), list(boxes(250, [0.0, 0.5, 1.1, 2.0, 8.0]))
    left = spark.createDataFrame(a, "i int, " + ", ".join(f"a_{c} double" for c in names))
    right = spark.createDataFrame(b, "j int, " + ", ".join(f"b_{c} double" for c in names))
    expected = sorted((p[0], q[0]) for p in a for q in b if p[1] <= q[3] and q[1] <= p[3] and p[2] <= q[4] and q[2] <= p[4])
    assert sorted((r.i, r.j) for r in overlapping_boxes(left, right).collect()) == expected
    assert overlapping_boxes(left.limit(0), right).count() == 0
