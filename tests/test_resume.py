"""Resuming a stopped sync: applying batches up to LAST, then resuming from
that store, equals syncing every batch; resuming twice changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import rows_of_spark
from syncwright.plans import feed_jobs
from syncwright.plans.lenient import LenientSync
from syncwright.sources.tables import read_feed, read_store


def test_resume_law(spark, data_dir, tmp_path):
    root = str(data_dir / "odd")
    feed, store = read_feed(spark, root), read_store(spark, root)
    ids = sorted(r["batch_id"] for r in feed.select("batch_id").distinct().collect())
    last = ids[len(ids) // 2]
    now = feed_jobs.resolve_now(spark)
    partial = LenientSync(feed.filter(F.col("batch_id") <= last), store, now)
    part_path = str(tmp_path / "partial_store")
    partial.new_store.write.parquet(part_path)

    resumed = feed_jobs.resume_sync_feed(spark, root, last=last, store_path=part_path)
    full = feed_jobs.synced_record_store(spark, root)
    assert rows_of_spark(resumed) == rows_of_spark(full)

    again_path = str(tmp_path / "again_input")
    resumed.write.parquet(again_path)
    again = feed_jobs.resume_sync_feed(spark, root, last=last, store_path=again_path)
    assert rows_of_spark(again) == rows_of_spark(full)
