"""The lenient sync as one composed job.

``LenientSync`` wires the operators together lazily; each property is a
DataFrame over the same validated frame. ``run`` materialises that frame once
into the run folder (cutting lineage, so a lost executor recomputes from a
written table rather than from the raw feed) and writes the three published
outputs: the new store snapshot, the reject table and the per-batch summary.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.operators import lenient as L
from syncwright.operators.skew import hot_keys
from syncwright.operators.update import apply_updates, resolve_targets, winners
from syncwright.sources.sinks import read_back, write_snapshot, write_table


@dataclass
class LenientSync:
    """Lenient sync of a flattened feed into a store.

    ``feed`` has the feed schema (all record fields as text); ``store`` the
    store schema. ``now`` replaces missing update times.
    """

    feed: DataFrame
    store: DataFrame
    now: _dt.datetime
    # Frames already computed and written (see ``materialized``); when unset
    # they are derived from the feed.
    normalized_table: DataFrame | None = None
    classified_table: DataFrame | None = None
    # Whether ``normalized_table`` only filters a written table, which is then
    # read as it is instead of being written again.
    normalized_written: bool = False
    # Where the validated frame was written, once it has been.
    validated_path: str | None = None

    @cached_property
    def normalized(self) -> DataFrame:
        if self.normalized_table is not None:
            return self.normalized_table
        return L.field_rule_flags(L.normalize(self.feed, self.now))

    @cached_property
    def classified(self) -> DataFrame:
        if self.classified_table is not None:
            return self.classified_table
        return L.classify(self.normalized)

    @classmethod
    def from_validated(cls, feed: DataFrame, store: DataFrame, now: _dt.datetime, path: str) -> "LenientSync":
        """The sync of a feed whose validated frame an earlier one wrote to ``path``
        (see :meth:`run`); nothing is validated or written again."""
        # A partition column is read as text.
        table = feed.sparkSession.read.parquet(path).withColumn("accepted", F.col("accepted").cast("boolean"))
        return cls(feed, store, now, normalized_table=table, classified_table=table, validated_path=path)

    def materialized(self, spark: SparkSession, out_dir: str, validated: bool = True,
                     columns: list[str] | None = None) -> "LenientSync":
        """The same sync with its validated frame written once to
        ``{out_dir}/validated`` and read back: every output then scans that
        table instead of re-running de-duplication and validation, and a lost
        executor recomputes from the table, not from the raw feed.

        With ``validated`` false only the normalised rows are written; that
        suits a job that reads the validated frame once. ``columns`` limits what
        is written to the normalised columns that a job needs.
        """
        if self.validated_path:
            return self
        # The normalised rows feed three branches of the classification
        # (first positions, their ranks, the join back); writing them once
        # means the raw feed is read and de-duplicated once.
        rows = self.normalized.select(*columns) if columns else self.normalized
        normalized = rows if self.normalized_written else \
            read_back(spark, write_table(rows, f"{out_dir}/normalized"), rows)
        hot = hot_keys(normalized, L.record_key(F.col("batch_id"), F.col("id")))
        classified = L.classify(normalized, hot)
        if not validated:
            return LenientSync(self.feed, self.store, self.now, normalized_table=normalized,
                               classified_table=classified)
        # Partitioned by acceptance: rejects read only rejected rows and
        # staging only accepted ones.
        path = write_table(classified, f"{out_dir}/validated", partition_by=("accepted",))
        table = read_back(spark, path, classified).select(*classified.columns)
        return LenientSync(self.feed, self.store, self.now, normalized_table=normalized,
                           classified_table=table, validated_path=path)

    @cached_property
    def failures(self) -> DataFrame:
        return L.batch_failures(self.classified)

    @cached_property
    def rejects(self) -> DataFrame:
        return L.rejects(self.classified)

    @cached_property
    def staged(self) -> DataFrame:
        """Accepted rows of batches that pass staging."""
        return L.applicable(self.classified, self.failures)

    @cached_property
    def resolved(self) -> DataFrame:
        """Staged rows with the state of their store row."""
        # Looking for hot ids takes a pass over the ids, so only over a written table.
        hot = hot_keys(self.classified.filter("accepted"), F.col("id")) if self.validated_path else None
        return resolve_targets(self.staged, self.store, hot)

    @cached_property
    def latest(self) -> DataFrame:
        """Per open id, the staged row of the highest batch."""
        return winners(self.resolved.filter(F.col("target") == "open"), ["batch_id"])

    @cached_property
    def new_store(self) -> DataFrame:
        return apply_updates(self.store, self.latest)

    @cached_property
    def summary(self) -> DataFrame:
        """One row per batch: fetched, updated, skipped, rejected, failed."""
        per_batch = self.classified.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("fetched"),
            F.count_if(F.col("accepted")).alias("accepted"),
        )
        updated = (
            self.resolved.filter(F.col("target") == "open")
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("updated"))
        )
        failed = self.failures.select("batch_id", F.lit(True).alias("failed"))
        joined = per_batch.join(updated, "batch_id", "left").join(failed, "batch_id", "left")
        is_failed = F.coalesce(F.col("failed"), F.lit(False))
        upd = F.coalesce(F.col("updated"), F.lit(0)).cast("long")

        def unless_failed(c):
            return F.when(~is_failed, c).cast("long")

        return joined.select(
            "batch_id",
            unless_failed(F.col("fetched")).alias("fetched"),
            unless_failed(upd).alias("updated"),
            unless_failed(F.col("fetched") - upd).alias("skipped"),
            unless_failed(F.col("fetched") - F.col("accepted")).alias("rejected"),
            is_failed.alias("failed"),
        )

    def run(self, spark: SparkSession, out_dir: str, store_path: str | None = None) -> dict:
        """Materialise the validated frame and publish store, rejects and summary
        under ``out_dir``. Returns the written paths."""
        written = self.materialized(spark, out_dir)
        paths = {"validated": written.validated_path}
        paths["rejects"] = write_table(written.rejects, f"{out_dir}/rejects")
        paths["summary"] = write_table(written.summary, f"{out_dir}/summary")
        paths["failures"] = write_table(written.failures, f"{out_dir}/failed_batches")
        paths["store"] = write_snapshot(
            written.new_store,
            f"{out_dir}/store",
            inputs=(store_path,) if store_path else (),
        )
        return paths
