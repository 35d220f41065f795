"""The lenient sync on a hand-built batch whose results were derived by hand
from the service's rules. All rows are made up for the test."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest

from builders import NOW, feed, store
from syncwright.plans.lenient import LenientSync

STORE_ROWS = [
    (1, "old1", Decimal("1.00"), "s", _dt.datetime(2023, 1, 1), True),
    (2, "old2", Decimal("2.00"), "s", _dt.datetime(2023, 1, 1), True),
    (3, "old3", Decimal("3.00"), "s", _dt.datetime(2023, 1, 1), False),
    (4, "old4", Decimal("4.00"), "s", _dt.datetime(2023, 1, 1), True),
    (5, "old5", Decimal("5.00"), "s", _dt.datetime(2023, 1, 1), None),
]

FEED_ROWS = [
    ("1", " Alpha ", "10.5", " active ", "2024-01-01T10:00:00+02:00"),
    ("2", " ", "20", "active", None),
    ("2", "Beta", "abc", None, None),
    ("2", "Beta again", "30", "active", None),
    ("1", "", "1", "active", None),
    ("0", "Zero", "1", "active", None),
    (None, "x" * 256, "1", "active", None),
    ("3", "Gamma", "1", "active", None),
    ("99", "Ghost", "1", "active", None),
]


@pytest.fixture(scope="module")
def sync(spark):
    return LenientSync(feed(spark, FEED_ROWS), store(spark, STORE_ROWS), NOW)


def test_reject_messages(sync):
    got = {r["pos"]: r["message"] for r in sync.rejects.collect()}
    assert got == {
        1: "Record 2 (ID: 2): Name is required",
        3: "Record 4 (ID: 2): Duplicate ID found at index 1",
        4: "Record 5 (ID: 1): Name is required, Duplicate ID found at index 0",
        5: "Record 6 (ID: 0): Invalid or missing ID",
        6: "Record 7 (ID: null): Invalid or missing ID, "
           "Name exceeds maximum length (255 characters)",
    }


def test_summary(sync):
    (row,) = sync.summary.collect()
    assert row.asDict() == {
        "batch_id": 1, "fetched": 9, "updated": 2, "skipped": 7, "rejected": 5, "failed": False,
    }


def test_new_store(sync):
    got = {r["id"]: tuple(r)[1:] for r in sync.new_store.collect()}
    assert got[1] == ("Alpha", Decimal("10.50"), "active", _dt.datetime(2024, 1, 1, 8, 0), True)
    assert got[2] == ("Beta", Decimal("0.00"), "Unknown", NOW, True)
    # closed, null-flag and untouched rows keep their values
    assert got[3] == ("old3", Decimal("3.00"), "s", _dt.datetime(2023, 1, 1), False)
    assert got[4][0] == "old4"
    assert got[5] == ("old5", Decimal("5.00"), "s", _dt.datetime(2023, 1, 1), None)
    assert sorted(got) == [1, 2, 3, 4, 5]


def test_skipped_reasons(sync):
    got = {r["id"]: r["target"] for r in sync.resolved.collect() if r["target"] != "open"}
    assert got == {3: "closed", 99: "missing"}


def test_redelivered_rows_count_once(spark):
    rows = FEED_ROWS + [FEED_ROWS[0], FEED_ROWS[3]]
    df = feed(spark, rows)
    # make the extra rows copies of positions 0 and 3
    copies = df.filter("pos >= 9").withColumn("pos", (df["pos"] - 9) * 3)
    again = df.filter("pos < 9").unionByName(copies)
    s = LenientSync(again, store(spark, STORE_ROWS), NOW)
    assert s.summary.first()["fetched"] == 9
    assert s.rejects.count() == 5


def test_earlier_invalid_row_does_not_claim_id(spark):
    rows = [("7", "", "1", "a", None), ("7", "ok", "1", "a", None), ("7", "", "1", "a", None)]
    s = LenientSync(feed(spark, rows), store(spark, STORE_ROWS), NOW)
    got = {r["pos"]: r["message"] for r in s.rejects.collect()}
    assert got == {
        0: "Record 1 (ID: 7): Name is required",
        2: "Record 3 (ID: 7): Name is required, Duplicate ID found at index 0",
    }


def test_staging_failure_fails_whole_batch(spark):
    rows = [("1", "a", "1", "ok", None), ("2", "b", "1", "s" * 51, None)]
    s = LenientSync(feed(spark, rows), store(spark, STORE_ROWS), NOW)
    (fail,) = s.failures.collect()
    assert (fail["pos"], fail["rule"]) == (1, "status_too_long")
    (row,) = s.summary.collect()
    assert row["failed"] and row["fetched"] is None and row["updated"] is None
    assert {r["id"]: r["name"] for r in s.new_store.collect()}[1] == "old1"


@pytest.mark.parametrize(
    "value, time, rule",
    [("1e8", None, "value_out_of_range"), ("99999999.995", None, "value_out_of_range"),
     ("1", "soon", "bad_timestamp"), ("1", "2024-02-30T00:00:00Z", "bad_timestamp")],
)
def test_staging_rules(spark, value, time, rule):
    s = LenientSync(feed(spark, [("1", "a", value, "ok", time)]), store(spark, STORE_ROWS), NOW)
    assert [r["rule"] for r in s.failures.collect()] == [rule]


def test_later_batch_wins(spark):
    first = feed(spark, [("1", "first", "1", "a", None)], batch_id=10)
    second = feed(spark, [("1", "second", "2", "b", None)], batch_id=20)
    for order in ((first, second), (second, first)):
        s = LenientSync(order[0].unionByName(order[1]), store(spark, STORE_ROWS), NOW)
        assert {r["id"]: r["name"] for r in s.new_store.collect()}[1] == "second"
