"""The lenient sync, run continuously over feed rows as they land.

A feed batch may arrive split over several micro-batches, out of order and
with redelivered rows, and it can only be judged on all its rows. Each
micro-batch therefore re-judges only the batches it touches:

1. its rows are appended to ``{out}/landed``, partitioned by ranges of batch ids
   (a replayed micro-batch appends exact copies, which the sync counts once);
2. the landed rows of the touched batches are read back -- the join on the
   range column lets dynamic partition pruning skip all others -- and validated
   with the lenient sync;
3. the touched batches' rows are replaced in the summary and reject tables, which
   are kept in ranges of batch ids, and in the staged table, kept in ranges of
   record ids; the ranges of the store that hold their records are rebuilt from
   the staged rows (the highest batch wins per record, whatever the arrival order);
4. the new version is written to a fresh folder and takes every range that it did
   not touch over from the version before; then a row naming it is
   appended to ``{out}/versions_log``; the latest version is the logged one
   with the highest epoch, so readers never see half an epoch, a crash never
   loses the previous version, and a replayed epoch simply publishes again.

What a micro-batch reads and writes follows the batches and records it touches,
not everything landed so far; only the first one copies the whole store. Progress (files read, epochs committed) lives in
the checkpoint, so a restart neither loses nor repeats an update, and the last
version equals the table job over the same rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncwright.operators import lenient as L
from syncwright.operators.update import apply_updates, winners
from syncwright.plans.lenient import LenientSync
from syncwright.plans.store_versions import first_version, is_version, range_width, starts_of
from syncwright.sources.ranges import range_start, read_ranges, write_ranges
from syncwright.sources.sinks import write_table
from syncwright.sources.tables import FEED_SCHEMA, STORE_SCHEMA, is_folder
from syncwright.streaming.payload_stream import stream_table

# Batch ids in one range of the landed rows, summaries and rejects.
BATCH_RANGE = 256
LANDED_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("batch_range", T.LongType())])
SUMMARY_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("batch_id", "fetched", "updated", "skipped", "rejected")]
    + [T.StructField("failed", T.BooleanType())]
)


def _base(spark: SparkSession, store: DataFrame, out_dir: str) -> str:
    """The store before any update, in ranges that all versions refer to."""
    path = f"{out_dir}/base"
    if not is_version(spark, path):
        # An attempt that was cut short leaves a folder without a manifest.
        attempt = first_version(store, f"{path}-{uuid.uuid4().hex}")
        spark.read.parquet(f"{attempt}/manifest").coalesce(1).write.parquet(f"{path}/manifest")
    return path


def sync_stream(spark: SparkSession, source: DataFrame, store: DataFrame, now: _dt.datetime,
                out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start the continuous sync; returns the streaming query.

    ``trigger`` holds the arguments of ``DataStreamWriter.trigger``; by default the
    stream ends once it has caught up.
    """

    def apply_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch_range = range_start("batch_id", BATCH_RANGE).alias("batch_range")
        batch.select("*", batch_range).write.mode("append").partitionBy("batch_range").parquet(f"{out_dir}/landed")
        touched = spark.read.parquet(write_table(
            batch.select("batch_id", batch_range).distinct(),
            f"{out_dir}/touched/epoch={epoch_id}-{uuid.uuid4().hex}"))
        rows = spark.read.schema(LANDED_SCHEMA).parquet(f"{out_dir}/landed") \
            .join(touched, ["batch_range", "batch_id"], "left_semi").select(*FEED_SCHEMA.fieldNames())
        version = f"{out_dir}/versions/epoch={epoch_id}/{uuid.uuid4().hex}"
        fresh = LenientSync(rows, store, now).materialized(
            spark, f"{version}/work", columns=[*L.UPDATE_COLUMNS, "id_text"])
        base = _base(spark, store, out_dir)
        width = range_width(spark, base)
        previous = latest_outputs(spark, out_dir) if is_folder(spark, f"{out_dir}/versions_log") else None

        def replace(name: str, df: DataFrame, key: str, width: int, starts: list[int]) -> DataFrame:
            """The touched batches' rows in those ranges of a table; returns the ranges."""
            before = previous and f"{previous}/{name}"
            if before:
                others = read_ranges(spark, before, df.schema, starts).join(touched, "batch_id", "left_anti")
                df = others.select(*df.columns).unionByName(df)
            write_ranges(df, key, width, f"{version}/{name}", previous=before, replaced=starts)
            return read_ranges(spark, f"{version}/{name}", df.schema, starts)

        batches = starts_of(touched, "batch_id", BATCH_RANGE)
        replace("summary", fresh.summary, "batch_id", BATCH_RANGE, batches)
        replace("rejects", fresh.rejects, "batch_id", BATCH_RANGE, batches)
        # All records that the touched batches name, also where an update was withdrawn.
        records = starts_of(fresh.classified, "id", width)
        staged = replace("staged", fresh.resolved, "id", width, records)
        renewed = apply_updates(read_ranges(spark, base, STORE_SCHEMA, records),
                                winners(staged.filter(F.col("target") == "open"), ["batch_id"]))
        write_ranges(renewed, "id", width, f"{version}/store", previous=f"{previous}/store" if previous else base,
                     replaced=records, count=F.col("is_open"))
        _mark_latest(spark, out_dir, epoch_id, version)

    return (
        source.writeStream.foreachBatch(apply_epoch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _mark_latest(spark: SparkSession, out_dir: str, epoch_id: int, published: str) -> None:
    spark.createDataFrame(
        [(epoch_id, published)], "epoch bigint, path string"
    ).withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(
        f"{out_dir}/versions_log"
    )


def latest_outputs(spark: SparkSession, out_dir: str) -> str:
    """Folder of the last published version, whose ``summary``, ``rejects``, ``staged``
    and ``store`` are read with :func:`syncwright.sources.ranges.read_ranges`."""
    log = spark.read.schema("epoch bigint, path string, logged_at timestamp").parquet(
        f"{out_dir}/versions_log"
    )
    return log.agg(F.max_by("path", F.struct("epoch", "logged_at")).alias("p")).first()["p"]


def run_sync_stream(spark: SparkSession, folder: str, store: DataFrame, now: _dt.datetime,
                    out_dir: str, checkpoint: str, table: str | None = "feed_rows",
                    files_per_trigger=None) -> str:
    """Process every feed file available now; returns the last published folder."""
    source = stream_table(spark, folder, table, FEED_SCHEMA, files_per_trigger)
    sync_stream(spark, source, store, now, out_dir, checkpoint).awaitTermination()
    return latest_outputs(spark, out_dir)
