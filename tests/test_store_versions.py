"""Store versions on made-up records: what an update writes, and pages of it."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from builders import NOW, feed, store
from compare import rows_of_spark
from syncwright.plans import feed_jobs, store_versions as V
from syncwright.plans.lenient import LenientSync
from syncwright.sources.ranges import ranges_of


@pytest.fixture
def records(spark, monkeypatch):
    monkeypatch.setattr(V, "RANGE_ROWS", 10)
    at = _dt.datetime(2024, 1, 1)
    return store(spark, [(3 * i, f"n{i}", Decimal(i), "s", at, None if i % 9 == 0 else i % 4 > 0) for i in range(1, 1001)])


def test_an_update_writes_the_ranges_it_touches(spark, records, tmp_path):
    first = V.first_version(records, str(tmp_path / "first"))
    assert rows_of_spark(V.read_version(spark, first)) == rows_of_spark(records)
    rows = feed(spark, [(str(i), "new", "7", "ok", None) for i in (3, 15, 1503, 4, 99_999)], batch_id=8)
    rows.write.parquet(str(tmp_path / "feed_rows.parquet"))
    after = feed_jobs.resume_sync_feed(spark, str(tmp_path), now=NOW, last=7, store_path=first, out_dir=str(tmp_path / "run"))
    assert rows_of_spark(after) == rows_of_spark(LenientSync(rows, records, NOW).new_store)
    assert rows_of_spark(V.read_version(spark, first)) == rows_of_spark(records)  # still as it was
    ranges = ranges_of(spark, str(tmp_path / "run" / "store"))
    written = [r for r in ranges if "/run/" in r.folder]
    assert (len(ranges), len(written)) == (97, 2)

    def size(folder):
        return sum(f.stat().st_size for f in Path(folder).rglob("range=*/*.parquet"))

    assert size(tmp_path / "run" / "store") < 0.03 * size(first)


def test_pages_open_only_their_ranges(spark, records, tmp_path):
    version = V.first_version(records, str(tmp_path / "v"))
    ids = [r.id for r in records.filter("is_open").select("id").orderBy("id").collect()]
    for number in (1, 2, 40, len(ids) // 15 + 1, len(ids) // 15 + 2):
        page = V.page_of_version(spark, version, number, 15)
        rows = page.collect()
        assert [r.id for r in rows] == ids[15 * (number - 1):15 * number]
        assert all(r.total == len(ids) for r in rows)
        assert page.select(F.input_file_name()).distinct().count() <= 4
    with pytest.raises(ValueError):
        V.page_of_version(spark, version, 0, 15)


def test_versions_of_an_empty_store(spark, records, tmp_path):
    version = V.first_version(records.limit(0), str(tmp_path / "none"))
    assert V.read_version(spark, version).count() == V.page_of_version(spark, version, 1, 5).count() == 0
