"""The tables that feed jobs leave behind: quarantine, progress marker, change log."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest

from builders import feed, store, write_tables
from syncwright.plans import feed_jobs


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Batches 1 and 2 apply; batch 3 fails, as its time ends in a line feed."""
    old = _dt.datetime(2023, 1, 1)
    rows = feed(spark, [("1", "a", "2", "New", None)], 1) \
        .union(feed(spark, [("1", "b", "3", "New", None), ("2", "c", "4", "New", None)], 2)) \
        .union(feed(spark, [("1", "d", "5", "New", "2024-01-01T00:00:00Z\n")], 3))
    return write_tables(tmp_path_factory.mktemp("tables"), feed_rows=rows, record_store=store(
        spark, [(1, "x", Decimal("1.00"), "Old", old, True), (2, "y", Decimal("1.00"), "Old", old, True)]))


def test_failed_batches_are_quarantined(spark, root, scratch):
    failed = feed_jobs.failed_feed_batches(spark, root, out_dir=f"{scratch}/run")
    assert [r.batch_id for r in failed.collect()] == [3]
    kept = spark.read.parquet(f"{scratch}/run/quarantined").collect()
    assert [(r.batch_id, r.name, r.last_modified) for r in kept] == [(3, "d", "2024-01-01T00:00:00Z\n")]


def test_marker_counts_applied_batches_only(spark, root, scratch):
    after = feed_jobs.resume_sync_feed(spark, root, last=1, out_dir=f"{scratch}/run")
    assert {r.id: r.name for r in after.collect()} == {1: "b", 2: "c"}
    assert spark.read.parquet(f"{scratch}/run/progress").first().highest_batch_id == 2
    feed_jobs.resume_sync_feed(spark, root, last=2, out_dir=f"{scratch}/next")
    assert spark.read.parquet(f"{scratch}/next/progress").first().highest_batch_id == 2


def test_change_log_grows_without_repeats(spark, root, tmp_path):
    path = str(tmp_path / "changes")
    want = {(1, 1, 1, "a"), (1, 2, 2, "b"), (2, 1, 2, "c")}
    for _ in range(2):
        log = feed_jobs.id_update_history(spark, root, path=path).collect()
        assert len(log) == 3 and {(r.id, r.version, r.batch_id, r.name) for r in log} == want
    more = write_tables(tmp_path, feed_rows=feed(spark, [("1", "e", "6", "New", None)], 4),
                        record_store=spark.read.parquet(f"{root}/record_store.parquet"))
    log = feed_jobs.id_update_history(spark, more, path=path).collect()
    assert {(r.id, r.version, r.batch_id, r.name) for r in log} == want | {(1, 3, 4, "e")}
