"""Streaming jobs equal their table versions, across restarts.

The test splits the landed tables into several files, shuffled and with
redelivered rows, streams some of them, stops, adds the rest and restarts
from the same checkpoint.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from builders import feed, store
from compare import rows_of_spark
from syncwright.plans import store_versions
from syncwright.plans.lenient import LenientSync
from syncwright.sources.ranges import ranges_of, read_ranges
from syncwright.sources.tables import FEED_SCHEMA, STORE_SCHEMA, read_feed, read_store
from syncwright.streaming import feed_stream

NOW = datetime.datetime(2024, 6, 1)


def split_into(df, folder: str, parts: int, start: int = 0) -> None:
    """Write ``df`` as ``parts`` files in random order of rows."""
    shuffled = df.withColumn("__part", (F.rand(7) * parts).cast("int"))
    for i in range(parts):
        shuffled.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(
            f"{folder}/part-{start + i:03d}"
        )


def test_feed_sync_stream_with_restart(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    rows = read_feed(spark, root)
    records = read_store(spark, root)
    src = str(tmp_path / "landing")
    split_into(rows, src, 2)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        source = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(src))
        feed_stream.sync_stream(spark, source, records, NOW, out, ckpt).awaitTermination()

    run()
    split_into(rows.sample(0.2, seed=5), src, 1, start=10)  # redelivered rows
    run()
    published = feed_stream.latest_outputs(spark, out)
    batch = LenientSync(rows, records, NOW)
    got_summary = read_ranges(spark, f"{published}/summary", batch.summary.schema)
    assert rows_of_spark(got_summary) == rows_of_spark(batch.summary)
    got_store = read_ranges(spark, f"{published}/store", STORE_SCHEMA)
    assert rows_of_spark(got_store) == rows_of_spark(batch.new_store)
    got_rejects = read_ranges(spark, f"{published}/rejects", batch.rejects.schema)
    assert rows_of_spark(got_rejects) == rows_of_spark(batch.rejects)


def test_an_epoch_rewrites_only_what_it_touches(spark, tmp_path, monkeypatch):
    """Made-up records, ten to a range; the second epoch brings one batch, the
    third repairs an earlier one so that it fails and its updates are withdrawn."""
    monkeypatch.setattr(store_versions, "RANGE_ROWS", 10)
    monkeypatch.setattr(feed_stream, "BATCH_RANGE", 2)
    at = datetime.datetime(2023, 1, 1)
    records = store(spark, [(i, "old", Decimal(1), "s", at, i % 7 > 0) for i in range(1, 101)])
    landed = {0: feed(spark, [(str(i), "first", "5", "ok", None) for i in range(1, 100)], batch_id=1),
              1: feed(spark, [("33", "second", "6", "ok", None), ("38", "second", "6", "ok", None)], batch_id=4),
              2: spark.createDataFrame([(4, 2, "51", "x", "1e9", "ok", None)], FEED_SCHEMA)}
    src, out, folders = str(tmp_path / "landing"), str(tmp_path / "out"), []
    for epoch, rows in landed.items():
        rows.coalesce(1).write.parquet(f"{src}/part-{epoch}")
        source = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        feed_stream.sync_stream(spark, source, records, NOW, out, str(tmp_path / "ckpt")).awaitTermination()
        published = feed_stream.latest_outputs(spark, out)
        folders.append({name: {r.folder for r in ranges_of(spark, f"{published}/{name}")}
                        for name in ("summary", "store", "staged")})
        so_far = spark.read.schema(FEED_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        for name in ("new_store", "summary"):
            want = getattr(LenientSync(so_far, records, NOW), name)
            got = read_ranges(spark, f"{published}/{name.removeprefix('new_')}", want.schema)
            assert rows_of_spark(got) == rows_of_spark(want)
    first, second, third = folders
    assert len(first["store"]) == 10
    assert len(second["store"] - first["store"]) == len(second["staged"] - first["staged"]) == 1
    assert len(third["store"] - second["store"]) == 2 and len(third["summary"] & second["summary"]) == 1
