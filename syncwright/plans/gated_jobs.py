"""Syncs that audit every batch's target database before touching its records.

A batch whose database fails the contract audit is blocked: none of its rows is
read further, it changes no store row, and it reports the audit's issues. The
verdicts are written first, so decoding and validation start from the batches
that passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.operators import catalog as C
from syncwright.operators import lenient as L
from syncwright.operators.update import FIELDS
from syncwright.plans.lenient import LenientSync
from syncwright.plans.payload_jobs import PayloadSync
from syncwright.session import job, resolve_now, run_dir
from syncwright.sources.sinks import read_back, write_table
from syncwright.sources.tables import (
    Catalog,
    read_feed,
    read_payloads,
    read_store,
    read_targets,
    table_path,
)

COUNTS = ("fetched", "updated", "skipped")


def audited_batches(batches: DataFrame, targets: DataFrame, audit: DataFrame,
                    contract: C.Contract = C.RECORD_CONTRACT) -> DataFrame:
    """``batch_id, db, issues`` for every batch id of ``batches``.

    A batch without a database, or with one that no catalog snapshot knows,
    has neither the record type nor the procedure.
    """
    absent = F.array(F.lit(contract.no_type), F.lit(contract.no_procedure))
    return (
        batches.select("batch_id").distinct()
        .join(targets, "batch_id", "left")
        .join(audit.select("db", "issues"), "db", "left")
        .select("batch_id", "db", F.coalesce("issues", absent).alias("issues"))
    )


def _gate(spark: SparkSession, root: str, batches: DataFrame, targets: str,
          contract: C.Contract, out: str) -> tuple[DataFrame, DataFrame]:
    """The written audit of each batch, and the rows of batches that passed."""
    audit = C.audit_record_contract(Catalog(spark, root), contract)
    gate = audited_batches(batches, read_targets(spark, root, targets), audit, contract)
    gate = read_back(spark, write_table(gate, f"{out}/audit"), gate)
    passed = gate.filter(F.size("issues") == 0).select("batch_id")
    return gate, batches.join(passed, "batch_id", "left_semi")


@job
def gated_feed_sync(spark: SparkSession, root: str, now=None,
                    contract: C.Contract = C.RECORD_CONTRACT) -> DataFrame:
    """Lenient sync of the feed batches whose target database passes the audit.

    Per batch: its database, whether it was blocked, the counts of the sync (0
    when blocked, null when the batch failed) and its errors: the audit's
    issues or the reject messages. Writes rejects and the new store.
    """
    out = run_dir(spark, "gated_feed_sync")
    gate, feed = _gate(spark, root, read_feed(spark, root), "feed_targets", contract, out)
    sync = LenientSync(feed, read_store(spark, root), resolve_now(spark, now))
    paths = sync.run(spark, out, store_path=table_path(root, "record_store"))
    summary = read_back(spark, paths["summary"], sync.summary).drop("rejected")
    messages = L.message_lists(read_back(spark, paths["rejects"], sync.rejects))
    blocked = F.size("issues") > 0
    failed = F.coalesce("failed", F.lit(False))
    return gate.join(summary, "batch_id", "left").join(messages, "batch_id", "left").select(
        "batch_id",
        "db",
        blocked.alias("blocked"),
        *[F.when(blocked, F.lit(0)).otherwise(F.col(c)).cast("long").alias(c) for c in COUNTS],
        failed.alias("failed"),
        F.when(blocked, F.col("issues"))
        .when(~failed, F.coalesce("messages", F.array().cast("array<string>"))).alias("errors"),
    )


@job
def compact_database_updates(spark: SparkSession, root: str, now=None,
                             contract: C.Contract = C.RECORD_CONTRACT, out_dir: str | None = None) -> DataFrame:
    """One set of updates per target database in place of one per feed batch.

    Batches are judged on their own first: those of unfit databases and those that
    fail at staging bring nothing. Of what is left, each database gets the record
    that its latest batch holds for an id, so applying the set once leaves the open
    records as applying the batches in turn does. Written to ``{out_dir}/updates`` in
    a folder per database, to be read and sent alone.
    """
    out = out_dir or run_dir(spark, "compact_database_updates")
    gate, feed = _gate(spark, root, read_feed(spark, root), "feed_targets", contract, out)
    sync = LenientSync(feed, read_store(spark, root), resolve_now(spark, now)).materialized(spark, out)
    latest = F.max(F.struct("batch_id", *FIELDS)).alias("latest")
    updates = sync.staged.join(gate.select("batch_id", "db"), "batch_id").groupBy("db", "id").agg(latest) \
        .select("db", F.col("id").cast("int").alias("id"), "latest.*")
    path = write_table(updates.hint("rebalance", "db"), f"{out}/updates", partition_by=("db",))
    return read_back(spark, path, updates).select(*updates.columns)


@job
def gated_payload_sync(spark: SparkSession, root: str, now=None,
                       contract: C.Contract = C.RECORD_CONTRACT) -> DataFrame:
    """The whole run for every landed response: audit its target database,
    classify the fetch, validate its records and update the open ones.

    Per fetch: its database and the audit's issues, the failure status, and the
    counts (0 with issues, null after a failure). Bodies of blocked fetches are
    never decoded. Writes rejects and the new store.
    """
    out = run_dir(spark, "gated_payload_sync")
    gate, payloads = _gate(spark, root, read_payloads(spark, root), "payload_targets", contract, out)
    sync = PayloadSync(payloads, read_store(spark, root), resolve_now(spark, now), out)
    summary = sync.run(spark, out, table_path(root, "record_store"))
    blocked = F.size("issues") > 0
    return gate.join(summary.select("batch_id", "failure_status", *COUNTS), "batch_id", "left").select(
        "batch_id",
        "db",
        "issues",
        "failure_status",
        *[F.when(blocked, F.lit(0)).otherwise(F.col(c)).cast("long").alias(c) for c in COUNTS],
    )
