"""Repairs of a synced feed: retry batches that failed, undo one that was wrong, bring
back fields that defaults replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.operators import lenient as L
from syncwright.operators.update import FIELDS, apply_updates
from syncwright.plans.feed_jobs import lenient_sync
from syncwright.plans.lenient import LenientSync
from syncwright.session import job, run_dir
from syncwright.sources.sinks import read_back, write_snapshot, write_table
from syncwright.sources.tables import table_path


@job
def retry_failed_batches(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Sync failed batches without the records that broke them.

    From each failed batch, field-valid rows that break a staging rule are
    quarantined and the rest is judged anew, together with all other batches,
    so a retried batch never overwrites a later one. Per failed batch: rows
    fetched, dropped, rejected, updated and skipped. Writes the new store.
    """
    out = run_dir(spark, "retry_failed_batches")
    # Only the failed batches are read from the first verdict, so it isn't written.
    first = lenient_sync(spark, root, now).materialized(
        spark, f"{out}/first", validated=False, columns=[*L.UPDATE_COLUMNS, "id_text", "value"])
    failed = first.failures.select("batch_id")
    failed = read_back(spark, write_table(failed, f"{out}/failed"), failed)
    rule = L.staging_rule(F.col("long_status"), F.col("value_cents"), F.col("time_ok"))
    breaks = F.col("field_ok") & rule.isNotNull()
    dropped = first.normalized.filter(breaks).join(failed, "batch_id", "left_semi")
    dropped = read_back(spark, write_table(dropped, f"{out}/quarantined"), dropped)
    failed = failed.select(F.col("batch_id").alias("failed_batch"))
    rest = first.normalized.join(failed, (F.col("batch_id") == F.col("failed_batch")) & breaks, "left_anti")

    retried = LenientSync(first.feed, first.store, first.now,
                          normalized_table=rest.drop("value"), normalized_written=True)
    paths = retried.run(spark, f"{out}/retried", store_path=table_path(root, "record_store"))
    summary = read_back(spark, paths["summary"], retried.summary)
    counts = dropped.groupBy("batch_id").agg(F.count(F.lit(1)).alias("dropped"))
    fetched = F.coalesce("fetched", F.lit(0)) + F.col("dropped")
    updated = F.coalesce("updated", F.lit(0))
    return counts.join(summary, "batch_id", "left").select(
        "batch_id",
        fetched.alias("fetched"),
        "dropped",
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        updated.cast("long").alias("updated"),
        (fetched - updated).alias("skipped"),
    )


@job
def revert_feed_batch(spark: SparkSession, root: str, now=None, bad: int | None = None) -> DataFrame:
    """Undo batch ``bad`` (by default the highest one that doesn't fail).

    Returns the open records that this batch still determines, with the values
    they would have without it and the batch those come from (null: the values
    from before the sync). Writes the store with these values.
    """
    sync = lenient_sync(spark, root, now).materialized(
        spark, run_dir(spark, "revert_feed_batch"), columns=L.UPDATE_COLUMNS)
    if bad is None:
        bad = sync.classified.join(sync.failures, "batch_id", "left_anti").agg(F.max("batch_id")).first()[0]
    earlier = F.when(F.col("batch_id") < F.lit(bad), F.struct("batch_id", *FIELDS))
    undone = (
        sync.resolved.filter(F.col("target") == "open")
        .groupBy("id")
        .agg(F.max("batch_id").alias("last"), F.max(earlier).alias("before"))
        .filter(F.col("last") == F.lit(bad))
    )
    restored = sync.store.join(undone, "id").select(
        "id",
        F.col("before.batch_id").alias("restored_from"),
        *[F.when(F.col("before").isNull(), F.col(c)).otherwise(F.col(f"before.{c}")).alias(c)
          for c in FIELDS],
    )
    out = run_dir(spark, "revert_feed_batch")
    restored = read_back(spark, write_table(restored, f"{out}/restored"), restored)
    write_snapshot(apply_updates(sync.new_store, restored), f"{out}/store",
                   inputs=(table_path(root, "record_store"),))
    return restored


@job
def restore_defaulted_fields(spark: SparkSession, root: str, now=None, out_dir: str | None = None) -> DataFrame:
    """Bring back values and statuses that the sync replaced by 0 and ``Unknown``.

    The sync stores these defaults when a record has no readable value or status,
    although an earlier one had. Per open record whose last update did so: that
    update's batch, and the value and status that were last really sent, each with
    the batch it came in (null: none since the sync began, so the stored one stays).
    Writes the repaired store to ``{out_dir}/store``.
    """
    sync, out = lenient_sync(spark, root, now), out_dir or run_dir(spark, "restore_defaulted_fields")
    rows = L.field_rule_flags(L.normalize(sync.feed, sync.now, defaulted=True))
    sync = LenientSync(sync.feed, sync.store, sync.now, normalized_table=rows).materialized(spark, out)

    def sent(field: str) -> Column:
        return F.max(F.when(~F.col(f"{field}_defaulted"), F.struct("batch_id", field))).alias(f"sent_{field}")

    def restored(field: str) -> Column:
        last = F.col(f"sent_{field}")
        return F.when(last.isNull(), F.col(field)).otherwise(last[field]).alias(field)

    taken = F.max(F.struct("batch_id", "name", "updated_at", "value_defaulted", "status_defaulted")).alias("taken")
    updates = sync.resolved.filter(F.col("target") == "open").groupBy("id").agg(taken, sent("value"), sent("status"))
    repaired = sync.store.drop("name", "updated_at").join(updates, "id").select(
        "id", "taken.*", restored("value"), F.col("sent_value.batch_id").alias("value_from"),
        restored("status"), F.col("sent_status.batch_id").alias("status_from"))
    repaired = read_back(spark, write_table(repaired, f"{out}/repaired"), repaired)
    write_snapshot(apply_updates(sync.store, repaired), f"{out}/store", inputs=(table_path(root, "record_store"),))
    return repaired.filter("value_defaulted or status_defaulted").select(
        "id", "batch_id", "value", "value_from", "status", "status_from")
