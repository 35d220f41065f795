"""Jobs of the strict update path over ``feed_rows`` and ``record_store``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.operators import strict as S
from syncwright.operators.update import apply_updates, resolve_targets, winners
from syncwright.plans.lenient import LenientSync
from syncwright.session import job, resolve_now, run_dir
from syncwright.sources.sinks import read_back, write_snapshot, write_table
from syncwright.sources.tables import read_feed, read_store, table_path

COERCED_COLUMNS = ["batch_id", "pos", "id", "name", "value", "status", "updated_at"]


class StrictUpdate:
    """Strict update of a feed into a store, batch by batch (lazy frames).

    With ``work_dir`` the coerced and checked rows are written there once and
    every output reads that table, instead of re-reading and de-duplicating
    the raw feed per output.
    """

    def __init__(self, feed: DataFrame, store: DataFrame, now, work_dir: str | None = None):
        self.store = store
        self.checked = S.row_error(S.coerce(feed, now))
        if work_dir is not None:
            path = write_table(self.checked, f"{work_dir}/checked")
            self.checked = read_back(feed.sparkSession, path, self.checked)
        self.outcomes = S.batch_outcomes(self.checked)
        self.staged = S.staged_rows(self.checked, self.outcomes)
        self.resolved = resolve_targets(self.staged, store)
        self.new_store = apply_updates(
            store, winners(self.resolved.filter(F.col("target") == "open"), ["batch_id"])
        )

    @property
    def summary(self) -> DataFrame:
        updated = (
            self.resolved.filter(F.col("target") == "open")
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("updated"))
        )
        joined = self.outcomes.join(updated, "batch_id", "left")
        upd = F.coalesce(F.col("updated"), F.lit(0)).cast("long")
        return joined.select(
            "batch_id",
            "failed",
            "strict_error",
            F.when(~F.col("failed"), upd).alias("updated"),
            F.when(~F.col("failed"), F.col("rows") - upd).alias("skipped"),
        )


@job
def _strict(spark: SparkSession, root: str, now, work_dir: str | None = None) -> StrictUpdate:
    return StrictUpdate(read_feed(spark, root), read_store(spark, root), resolve_now(spark, now),
                        work_dir)


@job
def coerce_feed(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Every distinct feed row as the strict update coerces it."""
    return _strict(spark, root, now).checked.select(*COERCED_COLUMNS)


@job
def strict_update_feed(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Strict update of each batch; writes the new store and returns per-batch
    outcomes (failed batches write nothing and have null counts)."""
    out = run_dir(spark, "strict_update_feed")
    run = _strict(spark, root, now, out)
    summary_path = write_table(run.summary, f"{out}/summary")
    write_snapshot(run.new_store, f"{out}/store", inputs=(table_path(root, "record_store"),))
    return read_back(spark, summary_path, run.summary)


@job
def strict_updated_store(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The store after strict updates of all batches, written as a snapshot."""
    out = run_dir(spark, "strict_updated_store")
    run = _strict(spark, root, now, out)
    path = write_snapshot(
        run.new_store,
        f"{out}/store",
        inputs=(table_path(root, "record_store"),),
    )
    return read_back(spark, path, run.new_store)


@job
def sync_path_comparison(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Per feed batch, the strict and the lenient outcome side by side: whether
    each path applies the batch, how many rows each updates, and the strict
    error. Shows which batches only the lenient path can apply."""
    now = resolve_now(spark, now)
    out = run_dir(spark, "sync_path_comparison")
    strict = StrictUpdate(read_feed(spark, root), read_store(spark, root), now, out).summary
    lenient = LenientSync(read_feed(spark, root), read_store(spark, root), now).materialized(
        spark, out
    ).summary
    return strict.alias("s").join(lenient.alias("l"), "batch_id", "full").select(
        "batch_id",
        (~F.col("s.failed")).alias("strict_applies"),
        (~F.col("l.failed")).alias("lenient_applies"),
        F.col("s.updated").alias("strict_updated"),
        F.col("l.updated").alias("lenient_updated"),
        F.col("l.rejected").alias("lenient_rejected"),
        "strict_error",
    )


@job
def strict_rejects(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Every row the strict update would refuse, with its first failing rule's
    message and the numbered form the service reports -- not only the first
    bad row of each batch -- so a failed batch can be repaired in one pass."""
    run = _strict(spark, root, now)
    return run.checked.filter(F.col("error").isNotNull()).select(
        "batch_id",
        "pos",
        F.col("raw_id").alias("id"),
        "error",
        F.concat(
            F.lit(S.STRICT_PREFIX), (F.col("pos") + F.lit(1)).cast("string"), F.lit(": "),
            F.col("error"),
        ).alias("message"),
    )
