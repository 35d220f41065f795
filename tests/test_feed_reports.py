"""Reports over the feed on four made-up batches, with results worked out by hand."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest

from builders import feed, store, write_tables
from compare import rows_of_spark
from syncwright.plans import feed_jobs, strict_jobs
from syncwright.sources.tables import FEED_SCHEMA

NOW = _dt.datetime(2024, 6, 1)
STORED = _dt.datetime(2024, 1, 10)
EARLIER = _dt.datetime(2024, 1, 5)
STRICT = "Failed to update records: Invalid data in record "
STORE = [(1, "one", Decimal(1), "A", STORED, True), (2, None, None, "A", STORED, False),
         (3, " three ", Decimal(3), "A", STORED, True), (4, " ", Decimal(4), "A", STORED, None)]
BATCHES = {
    1: [("1", "a", "5", "New", "2024-01-05T00:00:00Z"), ("1", "b", "6", "New", None), ("9", "c", "1", "x", None),
        (None, " ", "1", "x", None), ("2", "d", "1", "x", None)],
    2: [("1", "e", "7", None, None), ("9", "f", "1", "x", None), ("4", "g", "1", "x", None)],
    3: [("1", "h", "1e9", "x", None), ("x", "h", "1", "x", None)],  # too large to stage
}
#: Redelivered once, and without a row at position 1.
GAP = [(4, 0, "3", "i", "2", "s", None), (4, 0, "3", "i", "2", "s", None), (4, 2, "3", "j", "3", "s", None)]
ERRORS = {
    1: ["Record 2 (ID: 1): Duplicate ID found at index 0", "Record 4 (ID: null): Invalid or missing ID, Name is required"],
    3: ["Record 2 (ID: x): Invalid or missing ID"],
    4: ["Record 3 (ID: 3): Duplicate ID found at index 0"],
}
EXPECTED = {
    "batch_error_list": [(b, ERRORS.get(b, []), len(ERRORS.get(b, []))) for b in (1, 2, 3, 4)],
    "capped_error_samples": [(b, e, len(e)) for b, e in ERRORS.items()],
    "reject_rule_counts": [(1, "Duplicate ID", 1), (1, "Invalid or missing ID", 1), (1, "Name is required", 1),
                           (3, "Invalid or missing ID", 1), (4, "Duplicate ID", 1)],
    "duplicate_index": [(1, 1, 1, 0, 0), (4, 2, 3, 0, 0)],
    "sync_totals": [(4, 1, 12, 7, 3, 3, 7)],
    "hot_ids": [(1, 1, 4, 4 / 12), (2, 3, 2, 2 / 12), (3, 9, 2, 2 / 12), (4, 2, 1, 1 / 12), (5, 4, 1, 1 / 12)],
    "ghost_ids": [(9, 2, 1, 2)],
    "closed_record_attempts": [(2, False, 1, 1), (4, None, 1, 2)],
    "skipped_records": [(1, 2, 9, "missing"), (1, 4, 2, "closed"), (2, 1, 9, "missing"), (2, 2, 4, "closed")],
    "contested_ids": [(1, 2, 1, 2, 0)],
    "stale_updates": [(1, 0, 1, EARLIER, STORED)],
    "store_changes": [(1, "one", "e", Decimal(1), Decimal(7), "A", "Unknown", STORED, NOW),
                      (3, " three ", "i", Decimal(3), Decimal(2), "A", "s", STORED, NOW)],
    "feed_batch_integrity": [(1, 5, 5, 0, 0, True), (2, 3, 3, 0, 0, True), (3, 2, 2, 0, 0, True), (4, 3, 2, 1, 0, False)],
    "store_quality_report": [(4, 2, 1, 1, 1, 2, 0, 1, 0, 0)],
    "strict_rejects": [(1, 3, None, "Invalid ID: null", f"{STRICT}4: Invalid ID: null"),
                       (2, 0, "1", "Empty status for record ID: 1", f"{STRICT}1: Empty status for record ID: 1"),
                       (3, 1, "x", "Invalid ID: x", f"{STRICT}2: Invalid ID: x")],
    "sync_path_comparison": [(1, False, True, None, 1, 2, f"{STRICT}4: Invalid ID: null"),
                             (2, False, True, None, 1, 0, f"{STRICT}1: Empty status for record ID: 1"),
                             (3, False, False, None, None, None, f"{STRICT}2: Invalid ID: x"),
                             (4, True, True, 1, 1, 1, None)],
}
#: Reports that can take the validated table of an earlier sync.
REUSING = ["duplicate_index", "feed_rejects", "batch_error_list", "capped_error_samples", "stage_feed_records",
           "skipped_records", "sync_totals", "reject_rule_counts", "ghost_ids", "closed_record_attempts",
           "contested_ids", "stale_updates", "store_changes", "approx_distinct_ids", "approx_value_quantiles"]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rows = spark.createDataFrame(GAP, FEED_SCHEMA)
    for batch_id, records in BATCHES.items():
        rows = rows.union(feed(spark, records, batch_id))
    return write_tables(tmp_path_factory.mktemp("tables"), feed_rows=rows, record_store=store(spark, STORE))


@pytest.fixture(scope="module")
def validated(spark, root, tmp_path_factory):
    sync = feed_jobs.lenient_sync(spark, root, NOW)
    return sync.run(spark, str(tmp_path_factory.mktemp("sync") / "run"))["validated"]


@pytest.mark.parametrize("name", EXPECTED)
def test_report_equals_hand_worked_rows(spark, root, name):
    job = getattr(feed_jobs, name, None) or getattr(strict_jobs, name)
    got = [tuple(r) for r in job(spark, root).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED[name], key=str)


@pytest.mark.parametrize("name", REUSING)
def test_report_from_an_earlier_sync(spark, root, validated, name):
    job = getattr(feed_jobs, name)
    assert rows_of_spark(job(spark, root, validated=validated)) == rows_of_spark(job(spark, root))


def test_records_stand_as_their_latest_version_by_time(spark, root):
    """Id 1 is stored on 10 January; its update of 5 January is older, that of June
    counts from June on. Id 3 changes in June as well."""
    got = {(str(r.month)[:7], r.status): (r.records, r.total_value) for r in feed_jobs.month_end_positions(
        spark, root, now=NOW, first="2023-12", last="2024-07").collect()}
    before = {(f"2024-0{m}", "A"): (2, Decimal(4)) for m in range(1, 6)}
    after = {(f"2024-0{m}", s): (1, v) for m in (6, 7) for s, v in (("Unknown", Decimal(7)), ("s", Decimal(2)))}
    assert got == before | after
    early = feed_jobs.month_end_positions(spark, root, now=NOW, first="2024-08", last="2024-08").collect()
    assert sorted(r.status for r in early) == ["Unknown", "s"]


def test_only_faulty_batches_are_quarantined(spark, root, tmp_path):
    conflict = spark.createDataFrame([(5, 0, "1", "a", "1", "s", None), (5, 0, "1", "A", "1", "s", None)], FEED_SCHEMA)
    rows = spark.read.parquet(f"{root}/feed_rows.parquet").union(conflict)
    integrity = feed_jobs.batch_integrity(rows)
    assert integrity.filter("batch_id = 5").first()[1:] == (2, 1, 1, 1, True)
    kept = spark.read.parquet(feed_jobs.quarantine(rows, integrity, str(tmp_path / "bad")))
    assert sorted(r.batch_id for r in kept.collect()) == [4, 4, 4, 5, 5]
