"""Estimates stay within their promised bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from syncwright.plans import feed_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_ids_within_two_percent(spark, data_dir, folder):
    root = str(data_dir / folder)
    sync = feed_jobs.lenient_sync(spark, root)
    exact_sent = sync.normalized.select("id").dropna().distinct().count()
    exact_acc = sync.staged.select("id").distinct().count()
    est = feed_jobs.approx_distinct_ids(spark, root).first()
    assert abs(est["sent_ids"] - exact_sent) <= 0.02 * exact_sent
    assert abs(est["accepted_ids"] - exact_acc) <= 0.02 * exact_acc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_two_percent(spark, data_dir, folder):
    root = str(data_dir / folder)
    staged = feed_jobs.stage_feed_records(spark, root)
    exact = {}
    for row in staged.groupBy("status").agg(F.sort_array(F.collect_list(
            F.col("value").cast("double"))).alias("v")).collect():
        v = row["v"]
        exact[row["status"]] = [v[max(0, math.ceil(q * len(v)) - 1)] for q in (0.5, 0.95, 0.99)]
    for row in feed_jobs.approx_value_quantiles(spark, root).collect():
        for est, want in zip((row["p50"], row["p95"], row["p99"]), exact[row["status"]]):
            assert abs(est - want) <= 0.02 * abs(want) + 1e-9, (row["status"], est, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_dir, folder):
    root = str(data_dir / folder)
    rows = feed_jobs.normalize_feed(spark, root)
    n = rows.count()
    per_id = rows.dropna(subset=["id"]).groupBy("id").count()
    counts = {r["id"]: r["count"] for r in per_id.collect()}
    got = {r["id"]: r["rows"] for r in feed_jobs.heavy_hitter_ids(spark, root).collect()}
    for i, c in counts.items():
        if c >= 0.01 * n:
            assert i in got and abs(got[i] - c) <= 0.01 * c
        if c < 0.009 * n:
            assert i not in got
