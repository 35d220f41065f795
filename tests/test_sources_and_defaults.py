"""Outages and overwrites of source hosts against plain loops, and restored fields
on rows made up here."""

from __future__ import annotations

import datetime as _dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import NOW, feed, store, write_tables
from syncwright.operators.ranking import latest_before
from syncwright.plans import repair_jobs
from syncwright.session import run_dir

START = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)


def outages_by_loop(fetches):
    """``fetches``: (host, fetched_at, batch_id, failure_status)."""
    found, current = [], {}
    for host, at, batch_id, status in sorted(fetches, key=lambda f: f[:3]):
        if status is None:
            if host in current:
                current.pop(host)[3] = at
        else:
            if host not in current:
                current[host] = [host, batch_id, at, None, 0, 0, 0, 0]
                found.append(current[host])
            run = current[host]
            run[4] += 1
            run[5 + (408, 502, 500).index(status)] += 1
    return sorted(map(tuple, found), key=lambda r: r[1])


def overwrites_by_loop(updates):
    last, found, ids = {}, defaultdict(Counter), defaultdict(set)
    for u in sorted(updates, key=lambda u: u.batch_id):
        before = last.get(u.id)
        last[u.id] = u
        if before is None or before.host == u.host:
            continue
        changed = [f for f in ("name", "value", "status") if getattr(u, f) != getattr(before, f)]
        if changed:
            found[u.host, before.host].update(["overwrites", *changed])
            ids[u.host, before.host].add(u.id)
    return sorted((*pair, n["overwrites"], len(ids[pair]), n["name"], n["value"], n["status"])
                  for pair, n in found.items())


def test_latest_row_before_in_small_buckets(spark):
    rows = spark.range(200).selectExpr("id % 3 as g", "id as at", "if(id % 7 = 0, id, null) as v")
    got = latest_before(rows, ["g"], ["at"], F.floor(F.col("at") / 4), F.col("v"), "before", levels=1).collect()
    assert len(got) == 200
    for r in got:
        assert r.before == max((x for x in range(0, r["at"], 7) if x % 3 == r.g), default=None)


def test_defaults_give_way_to_what_was_last_sent(spark, tmp_path):
    """Ids 1 and 2 end in defaults, 3 was really sent them, 4 is closed; batch 4 fails."""
    batches = {
        1: [("1", "a", "5", "New", None), ("2", "b", "n/a", None, None), ("3", "c", "7", "New", None)],
        2: [("1", "a2", "0x10", " ", None), ("3", "c", "0", "Unknown", None), ("4", "d", "", "", None)],
        3: [("1", "a3", "", "\t", None), ("1", "late", "9", "Late", None), ("5", "e", "3", None, None)],
        4: [("1", "a4", "8", "Failed", None), ("2", "b", "1e9", "Failed", None)],
    }
    rows = feed(spark, [], 0)
    for batch_id, records in batches.items():
        rows = rows.union(feed(spark, records, batch_id))
    stored = store(spark, [(i, "old", None if i == 2 else Decimal(100 + i), f"Old {i}", NOW, i != 4) for i in range(1, 7)])
    root = write_tables(tmp_path, feed_rows=rows, record_store=stored)
    out = str(tmp_path / "run")
    got = sorted(map(tuple, repair_jobs.restore_defaulted_fields(spark, root, now=NOW, out_dir=out).collect()))
    assert got == [(1, 3, Decimal(16), 2, "New", 1), (2, 1, None, None, "Old 2", None), (5, 3, Decimal(3), 3, "Old 5", None)]
    repaired = {r.id: (r.name, r.value, r.status) for r in spark.read.parquet(f"{out}/store").collect()}
    assert repaired == {1: ("a3", 16, "New"), 2: ("b", None, "Old 2"), 3: ("c", 0, "Unknown"), 4: ("old", 104, "Old 4"),
                        5: ("e", 3, "Old 5"), 6: ("old", 106, "Old 6")}
