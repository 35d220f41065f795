"""Audit-gated syncs and repairs of a synced feed, on small tables made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import builders as B
from compare import rows_of_spark
from syncwright.operators.catalog import Contract
from syncwright.operators.update import apply_updates
from syncwright.plans import feed_jobs, gated_jobs, repair_jobs
from syncwright.plans.lenient import LenientSync
from syncwright.sources.tables import CATALOG_SCHEMAS, TARGET_SCHEMA

NO_TYPE = 'User-defined table type "RecordDataType" does not exist'
NO_PROCEDURE = 'Stored procedure "sp_UpdateOpenRecords" does not exist'


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Database ``good`` holds the record contract and ``bare`` does not."""
    catalog = {
        "sys_schemas": [("good", 1, "dbo"), ("bare", 1, "dbo")],
        "sys_types": [("good", 300, "RecordDataType", 1, 243, True, True, -1)],
        "sys_table_types": [("good", "RecordDataType", 1, 300, 900, True)],
        "sys_procedures": [("good", 50, "sp_UpdateOpenRecords", 1, None)],
        "sys_parameters": [("good", 50, 1, "@RecordData", 300, -1, True)],
        "sys_columns": [],
    }
    frames = {name: spark.createDataFrame(rows, CATALOG_SCHEMAS[name]) for name, rows in catalog.items()}
    batches = {
        1: [("1", "a", "1", "New", None), ("2", "b", "2", "New", None), ("x", "c", "3", "New", None)],
        2: [("1", "blocked", "1", "New", None)],
        3: [("1", "kept", "1", "New", None), ("2", "broken", "1e9", "New", None),
            ("2", "later", "5", "New", None), ("9", "absent", "5", "New", None)],
        4: [("1", "no target", "1", "New", None)],
    }
    feed = None
    for batch_id, rows in batches.items():
        part = B.feed(spark, rows, batch_id)
        feed = part if feed is None else feed.union(part)
    store = B.store(spark, [(1, "one", None, "Old", None, True), (2, "two", None, "Old", None, True),
                            (3, "three", None, "Old", None, True)])
    targets = [(1, "good"), (1, "good"), (2, "bare"), (3, "good"), (4, "unknown")]
    payloads = B.payloads(spark, [
        (1, '[{"id": 1e0, "name": "a", "value": 1, "status": "New", "lastModified": 1700000000000.5}]',
         None, 200, "OK"),
        (2, "not decoded", None, 200, "OK"),
        (3, None, "ECONNABORTED", None, None),
        (5, '[{"id": 1, "name": "a", "lastModified": 1e300}]', None, 200, "OK"),
    ])
    return B.write_tables(
        tmp_path_factory.mktemp("gated"), feed_rows=feed, record_store=store, api_payloads=payloads,
        feed_targets=spark.createDataFrame(targets, TARGET_SCHEMA),
        payload_targets=spark.createDataFrame([*targets, (5, "good")], TARGET_SCHEMA), **frames)


def test_feed_sync_blocks_batches_of_unfit_databases(spark, root):
    found = {r.batch_id: tuple(r)[1:] for r in gated_jobs.gated_feed_sync(spark, root).collect()}
    assert found == {
        1: ("good", False, 3, 2, 1, False, ["Record 3 (ID: x): Invalid or missing ID"]),
        2: ("bare", True, 0, 0, 0, False, [NO_TYPE, NO_PROCEDURE]),
        3: ("good", False, None, None, None, True, None),
        4: ("unknown", True, 0, 0, 0, False, [NO_TYPE, NO_PROCEDURE]),
    }


def test_contract_names_are_parameters(spark, root):
    other = Contract(record_type="OtherType")
    issues = {r.batch_id: r.errors for r in gated_jobs.gated_feed_sync(spark, root, contract=other).collect()}
    assert issues[1] == ['User-defined table type "OtherType" does not exist',
                         "@RecordData parameter type is RecordDataType, expected OtherType"]


def test_payload_sync_reports_issues_failures_and_counts(spark, root):
    found = {r.batch_id: tuple(r)[1:] for r in gated_jobs.gated_payload_sync(spark, root).collect()}
    assert found == {
        1: ("good", [], None, 1, 1, 0),
        2: ("bare", [NO_TYPE, NO_PROCEDURE], None, 0, 0, 0),
        3: ("good", [], 408, None, None, None),
        5: ("good", [], 500, None, None, None),
    }


def test_retry_drops_only_the_records_that_broke_a_batch(spark, root):
    assert [tuple(r) for r in repair_jobs.retry_failed_batches(spark, root).collect()] == [(3, 4, 1, 0, 2, 2)]


def test_revert_restores_earlier_values(spark, root):
    last = {r.id: (r.restored_from, r.name) for r in repair_jobs.revert_feed_batch(spark, root).collect()}
    assert last == {1: (2, "blocked")}
    first = {r.id: (r.restored_from, r.name) for r in repair_jobs.revert_feed_batch(spark, root, bad=1).collect()}
    assert first == {2: (None, "two")}
    assert repair_jobs.revert_feed_batch(spark, root, bad=3).count() == 0


def test_revert_equals_a_sync_without_the_batch(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    sync = feed_jobs.lenient_sync(spark, folder)
    restored = repair_jobs.revert_feed_batch(spark, folder)
    bad = sync.summary.where("not failed").agg(F.max("batch_id")).first()[0]
    without = LenientSync(sync.feed.where(F.col("batch_id") != bad), sync.store, sync.now).new_store
    changed = restored.drop("restored_from")
    assert changed.count() > 0
    assert rows_of_spark(without.join(changed, "id", "left_semi").select(changed.columns)) == rows_of_spark(changed)


def test_compacted_updates_equal_batch_by_batch(spark, root, tmp_path):
    """Two databases take turns; a blocked and a failed batch come last."""
    rows = {1: [("1", "a", "1", "New", None), ("2", "b", "2", None, None)], 2: [("1", "other", "9", "New", None)],
            3: [("1", "c", "3", "New", None), ("9", "absent", "5", "New", None), ("9", "twice", "5", "New", None)],
            4: [("1", "blocked", "1", "New", None)], 5: [("2", "failed", "1e9", "New", None)]}
    feed = spark.createDataFrame([], B.FEED_SCHEMA)
    for batch_id, records in rows.items():
        feed = feed.union(B.feed(spark, records, batch_id))
    catalog = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in CATALOG_SCHEMAS}
    also = {name: df.union(df.filter("db = 'good'").withColumn("db", F.lit("Good"))) for name, df in catalog.items()}
    targets = spark.createDataFrame([(1, "good"), (2, "Good"), (3, "good"), (4, "nowhere"), (5, "good")], TARGET_SCHEMA)
    store = spark.read.parquet(f"{root}/record_store.parquet")
    tables = B.write_tables(tmp_path, feed_rows=feed, feed_targets=targets, record_store=store, **also)
    found = gated_jobs.compact_database_updates(spark, tables, now=B.NOW, out_dir=str(tmp_path / "run"))
    assert sorted((r.db, r.id, r.batch_id, r.name, float(r.value), r.status) for r in found.collect()) == [
        ("Good", 1, 2, "other", 9.0, "New"), ("good", 1, 3, "c", 3.0, "New"), ("good", 2, 1, "b", 2.0, "Unknown"),
        ("good", 9, 3, "absent", 5.0, "New")]
    once = apply_updates(store, found.filter("db = 'good'"))
    assert rows_of_spark(once) == rows_of_spark(LenientSync(feed.filter("batch_id in (1, 3)"), store, B.NOW).new_store)
    assert spark.read.parquet(str(tmp_path / "run" / "updates" / "db=Good")).count() == 1
