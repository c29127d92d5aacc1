"""Streaming counts and the scene catalog: results, restarts and batch splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrasift.plans.canopy_jobs import shot_count
from terrasift.streaming import scene_catalog as sc
from terrasift.streaming.shot_counts import SHOT_COUNTS_SQL, shot_counts_stream
from tests.conftest import data_dir
from tests.frames import assert_matches_sql, assert_rows_equal




@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shot_counts_stream_and_restart(spark, folder):
    d = data_dir(folder)
    first = shot_counts_stream(spark, d)
    assert_matches_sql(first, SHOT_COUNTS_SQL, d, ["aoi_id"])
    # Restarting from the checkpoint finds no new files and keeps the same counts.
    assert_matches_sql(shot_counts_stream(spark, d), SHOT_COUNTS_SQL, d, ["aoi_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scene_catalog_stream(spark, folder):
    d = data_dir(folder)
    assert_matches_sql(sc.scene_catalog_stream(spark, d), sc.SCENE_CATALOG_STREAM_SQL, d, ["aoi_id"])
    assert_matches_sql(sc.scene_catalog_stream(spark, d), sc.SCENE_CATALOG_STREAM_SQL, d, ["aoi_id"])


def test_upsert_is_order_and_split_independent(spark, tmp_path):
    from terrasift.sources.tables import read_table
    scenes = read_table(spark, data_dir("odd"), "scenes")
    whole = sc.with_revisions(sc.upsert(spark, str(tmp_path / "a"), scenes)).toPandas()
    parts = scenes.randomSplit([0.3, 0.3, 0.4], seed=7)
    for part in reversed(parts):
        sc.upsert(spark, str(tmp_path / "b"), part)
    sc.upsert(spark, str(tmp_path / "b"), parts[0])  # the same batch again
    split = sc.with_revisions(sc.read_catalog(spark, str(tmp_path / "b"))).toPandas()
    assert_rows_equal(split[whole.columns], whole, ["scene_id"])
    counts = scenes.groupBy("scene_id").agg(F.count_distinct("updated_at").alias("n")).collect()
    rev = dict(zip(whole.scene_id, whole.revisions))
    assert all(rev[r["scene_id"]] == r["n"] for r in counts)


def test_stream_reads_a_folder_of_parts(spark, tmp_path):
    from terrasift.sources.tables import read_table
    source, folder = data_dir("sf0.001"), str(tmp_path)
    read_table(spark, source, "aois").write.parquet(f"{folder}/aois.parquet")
    shots = read_table(spark, source, "shots")
    shots.repartition(3).write.parquet(f"{folder}/shots.parquet")
    shots.limit(50).write.parquet(f"{folder}/shots_old.parquet")
    assert_matches_sql(shot_counts_stream(spark, folder), SHOT_COUNTS_SQL, source, ["aoi_id"])
    before = {r.aoi_id: r.shots for r in shot_counts_stream(spark, folder).collect()}
    shots.coalesce(1).write.mode("append").parquet(f"{folder}/shots.parquet")
    after = {r.aoi_id: r.shots for r in shot_counts_stream(spark, folder).collect()}
    assert after == {aoi: 2 * n for aoi, n in before.items()}


def test_a_version_left_unfinished_loses_nothing(spark, tmp_path):
    from terrasift.sources.tables import read_table
    scenes, root = read_table(spark, data_dir("odd"), "scenes"), str(tmp_path / "catalog")
    whole = sc.upsert(spark, root, scenes).count()
    sc.read_catalog(spark, root).limit(2).write.parquet(f"{root}/version-1")
    (tmp_path / "catalog" / "version-1" / "_SUCCESS").unlink()
    assert sc.read_catalog(spark, root).count() == whole
    assert sc.upsert(spark, root, scenes.limit(1)).count() == whole
