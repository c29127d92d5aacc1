"""Whole-day ranges in any session time zone, and texts that only look like JSON."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrasift.operators.catalog import in_day_range
from terrasift.sources.manifests import SITES_KEY, manifest_sites, valid_runs
from terrasift.sources.rankings import parse_replies


@pytest.mark.parametrize("zone", ["UTC", "America/Manaus", "Asia/Tokyo"])
def test_day_range_is_utc(spark, zone):
    times = ["2023-05-31 23:59:59", "2023-06-01 00:00:00", "2023-06-01 01:00:00", "2023-08-31 23:59:59", "2023-09-01 00:00:00"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t + "+00:00",) for t in times], "t string").select(F.to_timestamp("t").alias("t"))
        assert [r[0] for r in rows.select(in_day_range(F.col("t"))).collect()] == [False, True, True, True, False]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ranking_replies(spark):
    # Made-up replies.
    entry = '{"rank": 1, "centroid_wkt": "POINT (1 2)", "confidence": 0.5, "rationale": "é \\"x\\""}'
    valid = {0: f"[{entry}]", 1: f' {{"results": [{entry}]}}\n', 2: "[]",
             3: '[{"rank": "1", "centroid_wkt": 5, "confidence": "NaN", "rationale": null}]'}
    invalid = [f"[{entry}] as asked", "[{'rank': 1}]", '["{a"]', f"[{entry}", f"```json\n[{entry}]\n```", '{"results": 3}',
               f"[{entry}],[{entry}]", f"[{entry}]]", f'{{"results": [{entry}]}}] trailing', "", "7", '{"other": []}']
    replies = [*valid.values(), *invalid]
    got = {}
    for r in parse_replies(spark.createDataFrame([(i, 1, t) for i, t in enumerate(replies)],
                                                 "reply_id long, aoi_id long, raw string")).collect():
        got.setdefault(r.reply_id, []).append((r.pos, r.rank, r.centroid_wkt, r.confidence, r.rationale, r.raw))
    assert got[0] == got[1] == [(0, 1, "POINT (1 2)", 0.5, 'é "x"', None)]
    assert got[3] == [(0, None, None, None, None, None)]
    for i in (2, *range(4, len(replies))):
        assert got[i] == [(None, None, None, None, None, replies[i])]


def test_manifests(spark):
    # Made-up manifests.
    whole = f'{{"{SITES_KEY}": [{{"rank_in_script": 2}}]}}'
    bodies = [whole, whole + "] x", whole.replace('"', "'"), f"{whole},{whole}", f"[{whole}]", f'{{"{SITES_KEY}": []}}',
              f'{{"{SITES_KEY}": {{}}}}', "{}", whole + " and more"]
    manifests = spark.createDataFrame(list(enumerate(bodies)), "run_id long, body string")
    assert [(r.run_id, r.rank) for r in manifest_sites(manifests).collect()] == [(0, 2)]
    assert sorted(r.run_id for r in valid_runs(manifests).collect()) == [0, 5]
