"""The strict update on one-record batches derived by hand. Made-up rows."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import NOW, feed, store
from syncwright.plans.strict_jobs import StrictUpdate

PREFIX = "Failed to update records: Invalid data in record 1: "
BASE = ("5", "a", "1", "ok", None)
STORE_ROWS = [
    (5, "old", Decimal("9.00"), "s", _dt.datetime(2023, 1, 1), True),
    (12, "old", Decimal("9.00"), "s", _dt.datetime(2023, 1, 1), True),
]


def run(spark, **change):
    row = dict(zip(["id", "name", "value", "status", "last_modified"], BASE))
    row.update(change)
    return StrictUpdate(feed(spark, [tuple(row.values())]), store(spark, STORE_ROWS), NOW)


@pytest.mark.parametrize(
    "change, error",
    [
        ({"id": "0.5"}, "Invalid ID: 0.5"),
        ({"id": None}, "Invalid ID: null"),
        ({"name": " ", "status": ""}, "Empty name for record ID: 5"),
        ({"value": "abc"}, "Invalid value for record ID: 5"),
        ({"status": ""}, "Empty status for record ID: 5"),
        ({"id": " \t"}, "Invalid ID:  \t"),
        ({"id": ""}, "Invalid ID: "),
        ({"value": "\u00a0 "}, "Invalid value for record ID: 5"),
    ],
)
def test_first_error_of_first_bad_row(spark, change, error):
    (row,) = run(spark, **change).summary.collect()
    assert row["failed"] and row["strict_error"] == PREFIX + error
    assert row["updated"] is None and row["skipped"] is None


def test_leading_numbers_are_staged(spark):
    job = run(spark, id="12abc", value="3.5kg")
    (staged,) = job.staged.collect()
    assert (staged["id"], staged["value"]) == (12, Decimal("3.50"))
    new = {r["id"]: r for r in job.new_store.collect()}
    assert new[12]["value"] == Decimal("3.50") and new[12]["updated_at"] == NOW


def test_white_space_alone_is_no_number(spark):
    rows = [(text, "a", text, "ok", None) for text in (None, "", " ", "\u3000\n", " 7 ")]
    checked = StrictUpdate(feed(spark, rows), store(spark, STORE_ROWS), NOW).checked.orderBy("pos")
    assert [(r["id"], r["value"]) for r in checked.collect()] == [(0, 0), (0, 0), (None, None), (None, None), (7, 7)]


def test_null_value_is_zero(spark):
    (staged,) = run(spark, value=None).staged.collect()
    assert staged["value"] == Decimal("0.00")


@pytest.mark.parametrize("change", [{"status": "s" * 51}, {"value": "1e8"}])
def test_oversize_fails_without_message(spark, change):
    (row,) = run(spark, **change).summary.collect()
    assert row["failed"] and row["strict_error"] is None


def test_duplicates_least_position_wins(spark):
    rows = [("5", "first", "1", "ok", None), ("5", "second", "2", "ok", None)]
    job = StrictUpdate(feed(spark, rows), store(spark, STORE_ROWS), NOW)
    (row,) = job.summary.collect()
    assert (row["updated"], row["skipped"]) == (1, 1)
    assert job.new_store.filter(F.col("id") == 5).first()["name"] == "first"
