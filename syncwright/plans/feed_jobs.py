"""Jobs over the flattened feed (``feed_rows``) and the store (``record_store``).

Each public function takes a Spark session and the folder holding the tables
and returns a DataFrame; jobs that publish data (store snapshots, reject
tables, change logs) write to a fresh run folder under the shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.functions import trim_ws, utf16_longer_than
from syncwright.operators import lenient as L
from syncwright.operators.ranking import ID_LEVELS, bucketed_rank, first_k
from syncwright.plans import store_versions as V
from syncwright.plans.lenient import LenientSync
from syncwright.session import job, resolve_now, run_dir
from syncwright.sources.sinks import append_table, read_back, write_snapshot, write_table
from syncwright.sources.tables import (
    STORE_SCHEMA,
    is_folder,
    read_feed,
    read_store,
    read_table,
    table_path,
)

ERROR_SAMPLE_SIZE = 10
HOT_ID_COUNT = 20
# Sketch settings of the estimates: relative standard deviation of the
# distinct count, and the quantile summary's accuracy (rank error 1/accuracy).
DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 100_000


@job
def lenient_sync(spark: SparkSession, root: str, now=None) -> LenientSync:
    """The lenient sync of ``root``'s feed into its store (lazy)."""
    return LenientSync(read_feed(spark, root), read_store(spark, root), resolve_now(spark, now))


def validated_sync(spark: SparkSession, root: str, job_name: str, now=None, *, validated: str | None = None,
                   several: bool = True, fields: list[str] | None = None) -> LenientSync:
    """The lenient sync for a report.

    ``validated`` names the validated table of an earlier sync of the same feed
    (``{out_dir}/validated`` of :meth:`LenientSync.run`), which is then read as it
    is. Otherwise the columns that decide about rows and batches are written once,
    with the ``fields`` that the report shows besides; the validated frame too
    where the report reads it ``several`` times.
    """
    sync = lenient_sync(spark, root, now)
    if validated is not None:
        return LenientSync.from_validated(sync.feed, sync.store, sync.now, validated)
    columns = [*L.VERDICT_COLUMNS, *L.STAGING_COLUMNS, *(fields or [])]
    return sync.materialized(spark, run_dir(spark, job_name), validated=several, columns=columns)


# -- record pipeline ---------------------------------------------------------


@job
def normalize_feed(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Every distinct feed row as the lenient sync normalises it."""
    return lenient_sync(spark, root, now).normalized.select(*L.NORMALIZED_COLUMNS)


@job
def feed_field_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct feed row, its field-rule failures in rule order."""
    rows = lenient_sync(spark, root).normalized
    return rows.select(
        "batch_id",
        "pos",
        L.field_errors_array(F.col("bad_id"), F.col("no_name"), F.col("long_name")).alias(
            "field_errors"
        ),
    )


@job
def first_valid_per_id(spark: SparkSession, root: str) -> DataFrame:
    """Per (batch, id), the first field-valid row and its rank among accepted rows."""
    keys = L.survivors(lenient_sync(spark, root).normalized)
    return keys.select("batch_id", F.col("first_pos").alias("pos"), "id", "seq")


@job
def duplicate_index(spark: SparkSession, root: str, validated: str | None = None) -> DataFrame:
    """Rows repeating an accepted id of their batch, with the reported index."""
    sync = validated_sync(spark, root, "duplicate_index", validated=validated, several=False)
    rows = sync.classified.filter("duplicate")
    return rows.select(
        "batch_id",
        "pos",
        "id",
        F.col("first_pos").alias("survivor_pos"),
        F.col("seq").alias("k"),
    )


@job
def feed_rejects(spark: SparkSession, root: str, validated: str | None = None) -> DataFrame:
    """Every rejected feed row with the service's numbered message."""
    return validated_sync(spark, root, "feed_rejects", validated=validated, several=False, fields=["id_text"]).rejects


def _batches(sync: LenientSync) -> DataFrame:
    return sync.classified.select("batch_id").distinct()


@job
def batch_error_list(spark: SparkSession, root: str, validated: str | None = None) -> DataFrame:
    """Per batch, all reject messages ordered by position.

    The full list of one batch necessarily lives in one row; the reject table
    (``feed_rejects``) is the scalable form of the same data.
    """
    sync = validated_sync(spark, root, "batch_error_list", validated=validated, fields=["id_text"])
    lists = L.message_lists(sync.rejects)
    errors = F.coalesce("messages", F.array().cast("array<string>"))
    return (
        _batches(sync)
        .join(lists, "batch_id", "left")
        .select("batch_id", errors.alias("errors"))
        .withColumn("error_count", F.size("errors").cast("long"))
    )


@job
def capped_error_samples(spark: SparkSession, root: str, validated: str | None = None) -> DataFrame:
    """Per batch with rejects, its first ten messages and the reject count."""
    rej = validated_sync(spark, root, "capped_error_samples", validated=validated, fields=["id_text"]).rejects
    counts = rej.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rejected"))
    sample = (
        first_k(rej, ["batch_id"], "pos", ERROR_SAMPLE_SIZE)
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "message"))).alias("l"))
        .select("batch_id", F.transform("l", lambda x: x["message"]).alias("sample"))
    )
    return sample.join(counts, "batch_id").select("batch_id", "sample", "rejected")


@job
def stage_feed_records(spark: SparkSession, root: str, now=None, validated: str | None = None) -> DataFrame:
    """Accepted rows of passing batches, cast to the five storage types."""
    staged = validated_sync(spark, root, "stage_feed_records", now, validated=validated, fields=L.RECORD_FIELDS).staged
    return staged.select(
        "batch_id",
        "pos",
        F.col("id").cast("int").alias("id"),
        "name",
        "value",
        "status",
        "updated_at",
    )


@job
def failed_feed_batches(spark: SparkSession, root: str, now=None,
                        out_dir: str | None = None) -> DataFrame:
    """Batches failing staging, with the first offending accepted row and rule.

    Their feed rows are quarantined in ``{out_dir}/quarantined`` as they landed, to
    be mended and sent again; the list itself is in ``{out_dir}/failed_batches``.
    """
    out = out_dir or run_dir(spark, "failed_feed_batches")
    sync = lenient_sync(spark, root, now).materialized(spark, out)
    failures = read_back(spark, write_table(sync.failures, f"{out}/failed_batches"), sync.failures)
    write_table(sync.feed.join(failures.select("batch_id"), "batch_id", "left_semi"), f"{out}/quarantined")
    return failures


@job
def skipped_records(spark: SparkSession, root: str, now=None, validated: str | None = None) -> DataFrame:
    """Accepted rows of passing batches whose store row is closed or missing."""
    resolved = validated_sync(spark, root, "skipped_records", now, validated=validated).resolved
    return resolved.filter(F.col("target") != "open").select(
        "batch_id", "pos", "id", F.col("target").alias("reason")
    )


@job
def sync_feed_batches(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Run the lenient sync, publishing store, rejects and summary; returns the
    per-batch summary as written."""
    sync = lenient_sync(spark, root, now)
    out = run_dir(spark, "sync_feed_batches")
    paths = sync.run(spark, out, store_path=table_path(root, "record_store"))
    return read_back(spark, paths["summary"], sync.summary)


@job
def synced_record_store(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The store after the lenient sync of every batch, written as a snapshot."""
    sync = lenient_sync(spark, root, now)
    out = run_dir(spark, "synced_record_store")
    paths = sync.run(spark, out, store_path=table_path(root, "record_store"))
    return read_back(spark, paths["store"], sync.new_store)


@job
def resume_sync_feed(spark: SparkSession, root: str, now=None, last: int | None = None,
                     store_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Apply only batches above ``last`` to the store at ``store_path`` (default:
    the folder's store), writing the new snapshot to ``{out_dir}/store``.

    ``{out_dir}/progress`` holds the highest batch id applied, from which the next
    run resumes; failed batches don't count. It is written before the snapshot, so
    every finished snapshot has its marker. With ``last`` None every batch is
    applied. Batches at or below ``last`` are never read (the filter reaches the
    Parquet scan). Where ``store_path`` is a version in ranges of ids (see
    :mod:`syncwright.plans.store_versions`), the snapshot is its next version and
    writes only the ranges that the batches update.
    """
    now = resolve_now(spark, now)
    feed = read_feed(spark, root)
    if last is not None:
        feed = feed.filter(F.col("batch_id") > F.lit(last))
    store_path = store_path or table_path(root, "record_store")
    out = out_dir or run_dir(spark, "resume_sync_feed")
    versioned = V.is_version(spark, store_path)
    store = V.read_version(spark, store_path) if versioned else read_table(spark, store_path, STORE_SCHEMA)
    sync = LenientSync(feed, store, now).materialized(spark, out)
    applied = sync.classified.select("batch_id").join(sync.failures, "batch_id", "left_anti").agg(
        F.coalesce(F.max("batch_id"), F.lit(last).cast("long")).alias("highest_batch_id")
    )
    write_table(applied, f"{out}/progress")
    if versioned:
        return V.read_version(spark, V.next_version(spark, store_path, sync.latest, f"{out}/store"))
    path = write_snapshot(sync.new_store, f"{out}/store", inputs=(store_path,))
    return read_back(spark, path, sync.new_store)


# -- whole-feed reports -------------------------------------------------------


@job
def sync_totals(spark: SparkSession, root: str, now=None, validated: str | None = None) -> DataFrame:
    """Whole-feed totals; accepted..skipped sum over batches that do not fail."""
    sync = validated_sync(spark, root, "sync_totals", now, validated=validated)
    per_batch = sync.classified.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("fetched"), F.count_if("accepted").alias("accepted")
    )
    s = sync.summary.select("batch_id", "updated", "failed")
    joined = per_batch.join(s, "batch_id")
    ok = ~F.col("failed")
    return joined.agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("failed")).alias("failed_batches"),
        F.coalesce(F.sum("fetched"), F.lit(0)).cast("long").alias("fetched"),
        F.coalesce(F.sum(F.when(ok, F.col("accepted"))), F.lit(0)).cast("long").alias("accepted"),
        F.coalesce(F.sum(F.when(ok, F.col("fetched") - F.col("accepted"))), F.lit(0))
        .cast("long").alias("rejected"),
        F.coalesce(F.sum(F.when(ok, F.col("updated"))), F.lit(0)).cast("long").alias("updated"),
        F.coalesce(F.sum(F.when(ok, F.col("fetched") - F.col("updated"))), F.lit(0))
        .cast("long").alias("skipped"),
    )


RULE_LABELS = [
    ("bad_id", L.MSG_BAD_ID),
    ("no_name", L.MSG_NO_NAME),
    ("long_name", L.MSG_LONG_NAME),
    ("duplicate", "Duplicate ID"),
]


@job
def reject_rule_counts(spark: SparkSession, root: str, validated: str | None = None) -> DataFrame:
    """Per batch and rule, the rejected rows whose message includes the rule."""
    sync = validated_sync(spark, root, "reject_rule_counts", validated=validated, several=False)
    rej = sync.classified.filter(~F.col("accepted"))
    rules = F.array_compact(
        F.array(*[F.when(F.col(flag), F.lit(label)) for flag, label in RULE_LABELS])
    )
    return (
        rej.select("batch_id", F.explode(rules).alias("rule"))
        .groupBy("batch_id", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _valid_id_counts(sync: LenientSync) -> tuple[DataFrame, DataFrame]:
    """Rows per valid id, and the number of all rows; both come from one count per
    id, null ids included, so the feed is aggregated once."""
    counts = sync.normalized.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n"))
    return counts.filter(F.col("id").isNotNull()), total


@job
def hot_ids(spark: SparkSession, root: str) -> DataFrame:
    """The twenty ids sent most often, with their share of all distinct rows."""
    counts, total = _valid_id_counts(lenient_sync(spark, root))
    top = counts.orderBy(F.col("rows").desc(), F.col("id")).limit(HOT_ID_COUNT)
    # The window runs over the twenty rows the top-k kept.
    order = Window.orderBy(F.col("rows").desc(), F.col("id"))
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.crossJoin(F.broadcast(total)).select(
        "rank", "id", "rows", (F.col("rows") / F.col("n")).alias("share")
    )


@job
def ghost_ids(spark: SparkSession, root: str, now=None, validated: str | None = None) -> DataFrame:
    """Accepted ids of passing batches that the store does not hold."""
    resolved = validated_sync(spark, root, "ghost_ids", now, validated=validated).resolved
    resolved = resolved.filter(F.col("target") == "missing")
    return resolved.groupBy("id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )


@job
def closed_record_attempts(spark: SparkSession, root: str, now=None, validated: str | None = None) -> DataFrame:
    """Closed store records that still receive accepted updates."""
    resolved = validated_sync(spark, root, "closed_record_attempts", now, validated=validated).resolved
    resolved = resolved.filter(F.col("target") == "closed")
    return resolved.groupBy("id").agg(
        F.first("store_is_open").alias("is_open"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("batch_id").alias("last_batch_id"),
    ).select("id", "is_open", "attempts", "last_batch_id")


@job
def contested_ids(spark: SparkSession, root: str, now=None, validated: str | None = None) -> DataFrame:
    """Open records updated by several passing batches, and the winning batch."""
    resolved = validated_sync(spark, root, "contested_ids", now, validated=validated).resolved
    resolved = resolved.filter(F.col("target") == "open")
    agg = resolved.groupBy("id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.max(F.struct("batch_id", "pos")).alias("w"),
    )
    return agg.filter(F.col("batches") >= 2).select(
        "id",
        "batches",
        "first_batch_id",
        F.col("w.batch_id").alias("winning_batch_id"),
        F.col("w.pos").alias("winning_pos"),
    )


@job
def stale_updates(spark: SparkSession, root: str, now=None, validated: str | None = None) -> DataFrame:
    """Accepted updates that set an open record's time earlier than stored."""
    resolved = validated_sync(spark, root, "stale_updates", now, validated=validated, fields=["updated_at"]).resolved
    return resolved.filter(
        (F.col("target") == "open") & (F.col("updated_at") < F.col("stored_updated_at"))
    ).select(
        "batch_id",
        "pos",
        "id",
        F.col("updated_at").alias("new_updated_at"),
        "stored_updated_at",
    )


@job
def id_update_history(spark: SparkSession, root: str, now=None,
                      path: str | None = None) -> DataFrame:
    """Change log of open records: each applied update in batch order.

    Appends to the table at ``path`` (default: a new one in the run folder) and
    returns the whole table. Updates it already holds, by id and batch, are not
    added again, so a rerun changes nothing, and versions go on from the last one
    of each id. Versions rank an id's updates by batch. A hot id is updated by
    nearly every batch, so the rank is the bucketed one (batch ids are unique per
    id), not a window over all of that id's updates.
    """
    out = run_dir(spark, "id_update_history")
    path = path or f"{out}/changes"
    resolved = lenient_sync(spark, root, now).materialized(spark, out, columns=L.UPDATE_COLUMNS).resolved
    updates = resolved.filter(F.col("target") == "open")
    known, logged = F.lit(0), None
    if is_folder(spark, path):
        logged = spark.read.parquet(path)
        versions = logged.groupBy("id").agg(F.max("version").alias("known"))
        updates = updates.join(logged.select("id", "batch_id"), ["id", "batch_id"], "left_anti") \
            .join(versions, "id", "left")
        known = F.coalesce("known", F.lit(0))
    log = bucketed_rank(updates, ["id"], "batch_id", "rank", levels=ID_LEVELS).select(
        "id",
        (known + F.col("rank") + F.lit(1)).alias("version"),
        "batch_id",
        "pos",
        "name",
        "value",
        "status",
        "updated_at",
    )
    if logged is not None:  # a table can't be appended to while it is being read
        log = read_back(spark, write_table(log, f"{out}/new_changes"), log)
    return read_back(spark, append_table(log, path), log)


@job
def month_end_positions(spark: SparkSession, root: str, now=None, first: str = "2024-01", last: str = "2024-12",
                        validated: str | None = None) -> DataFrame:
    """Open records and their total value by status at the end of each month.

    A record stands as its latest version by the sources' own change times, so a
    batch that arrives late with older data changes nothing after that time. Its
    versions are its row in the store and every update applied to it; for equal
    times the highest batch counts. Each id keeps one version per month before
    they are ordered, however often it was updated.
    """
    sync = validated_sync(spark, root, "month_end_positions", now, validated=validated, fields=["status", "updated_at"])
    stored = sync.store.filter("is_open").select(
        "id", "updated_at", F.lit(None).cast("long").alias("batch_id"), "status", "value")
    updates = sync.resolved.filter(F.col("target") == "open").select(*stored.columns)
    start, end = F.to_date(F.lit(f"{first}-01")), F.to_date(F.lit(f"{last}-01"))
    month = F.greatest(F.trunc("updated_at", "month"), start)
    versions = stored.union(updates).withColumn("month", month).filter(F.col("month") <= end)
    latest = versions.groupBy("id", "month").agg(
        F.max(F.struct("updated_at", "batch_id", "status", "value")).alias("v"))
    following = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), end)
    standing = latest.withColumn("until", until).select(
        F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("month"), "v.status", "v.value")
    return standing.groupBy("month", "status").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce("value", F.lit(0))).cast("decimal(20,2)").alias("total_value"),
    )


@job
def store_changes(spark: SparkSession, root: str, now=None, validated: str | None = None) -> DataFrame:
    """Before and after values of every record the sync changed."""
    sync = validated_sync(spark, root, "store_changes", now, validated=validated, fields=L.RECORD_FIELDS)
    old = sync.store.select("id", *[F.col(c).alias(f"old_{c}") for c in
                                    ("name", "value", "status", "updated_at")])
    new = sync.new_store.select("id", *[F.col(c).alias(f"new_{c}") for c in
                                        ("name", "value", "status", "updated_at")])
    changed = None
    for c in ("name", "value", "status", "updated_at"):
        diff = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        changed = diff if changed is None else (changed | diff)
    return old.join(new, "id").filter(changed).select(
        "id",
        "old_name", "new_name",
        "old_value", "new_value",
        "old_status", "new_status",
        "old_updated_at", "new_updated_at",
    )


def batch_integrity(feed: DataFrame) -> DataFrame:
    """Shape of each landed batch: rows, distinct positions, redelivered copies,
    positions with conflicting contents, and whether positions are dense.

    Pre-aggregates per (batch, pos, content) so redelivered copies collapse
    map-side, then per (batch, pos), then per batch.
    """
    content = F.struct("id", "name", "value", "status", "last_modified")
    per_content = feed.groupBy("batch_id", "pos", content.alias("c")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_pos = per_content.groupBy("batch_id", "pos").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    per_batch = per_pos.groupBy("batch_id").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("variants") >= 2).alias("conflicting"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
    )
    dense = (F.col("min_pos") == 0) & (F.col("max_pos") == F.col("positions") - 1)
    return per_batch.select(
        "batch_id",
        "rows",
        "positions",
        (F.col("rows") - F.col("positions")).alias("redelivered"),
        "conflicting",
        F.coalesce(dense, F.lit(False)).alias("dense"),
    )


def quarantine(feed: DataFrame, integrity: DataFrame, path: str) -> str:
    """Write the rows of batches with conflicting copies or position gaps, as they
    landed; all other batches stay where they are."""
    bad = integrity.filter((F.col("conflicting") > 0) | ~F.col("dense")).select("batch_id")
    return write_table(feed.join(bad, "batch_id", "left_semi"), path)


@job
def feed_batch_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Check each landed batch's shape, write the integrity table, and
    quarantine batches with conflicting copies or gaps; returns the table."""
    feed = read_feed(spark, root)
    out = run_dir(spark, "feed_batch_integrity")
    integrity = batch_integrity(feed)
    path = write_table(integrity, f"{out}/integrity")
    written = read_back(spark, path, integrity)
    quarantine(feed, written, f"{out}/quarantined")
    return written


@job
def store_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the store before a sync."""
    store = read_store(spark, root)
    name = F.col("name")
    return store.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_open")).alias("open_rows"),
        F.count_if(F.col("is_open").isNull()).alias("null_is_open"),
        F.count_if(name.isNull()).alias("null_name"),
        F.count_if(name.isNotNull() & (trim_ws(name) == "")).alias("blank_name"),
        F.count_if(name.isNotNull() & (trim_ws(name) != name)).alias("untrimmed_name"),
        F.count_if(utf16_longer_than(name, L.NAME_MAX_UNITS)).alias("long_name"),
        F.count_if(F.col("value").isNull()).alias("null_value"),
        F.count_if(F.col("status").isNull()).alias("null_status"),
        F.count_if(utf16_longer_than(F.col("status"), L.STATUS_MAX_UNITS)).alias("long_status"),
    )


# -- estimates -------------------------------------------------------------------


@job
def approx_distinct_ids(spark: SparkSession, root: str, now=None, validated: str | None = None) -> DataFrame:
    """HyperLogLog++ estimates of distinct valid ids sent and ids accepted.

    A 0.5% relative standard deviation puts the promised 2% bound at four
    standard deviations; the sketch is 64 K registers, merged map-side.
    """
    sync = validated_sync(spark, root, "approx_distinct_ids", now, validated=validated)
    rsd = DISTINCT_RSD
    sent = sync.normalized.agg(F.approx_count_distinct("id", rsd).alias("sent_ids"))
    accepted = sync.staged.agg(F.approx_count_distinct("id", rsd).alias("accepted_ids"))
    return sent.crossJoin(accepted).select(
        F.col("sent_ids").cast("double"), F.col("accepted_ids").cast("double")
    )


@job
def approx_value_quantiles(spark: SparkSession, root: str, now=None, validated: str | None = None) -> DataFrame:
    """Per staged status, approximate 50th, 95th and 99th percentiles of values."""
    staged = validated_sync(spark, root, "approx_value_quantiles", now, validated=validated, fields=["status"]).staged
    q = F.percentile_approx(
        F.col("value").cast("double"), [0.5, 0.95, 0.99], QUANTILE_ACCURACY
    )
    return staged.groupBy("status").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "status",
        "rows",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


@job
def heavy_hitter_ids(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Ids carrying at least ``threshold`` of all distinct feed rows.

    Counts are exact: the per-id count is a partial aggregation, so it needs
    no sketch to stay cheap, and the result is trivially within the bound.
    """
    counts, total = _valid_id_counts(lenient_sync(spark, root))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("rows") >= F.lit(threshold) * F.col("n"))
        .select("id", F.col("rows").cast("double").alias("rows"),
                (F.col("rows") / F.col("n")).alias("share"))
    )
