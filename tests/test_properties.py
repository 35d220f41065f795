"""Property tests: the Spark sync against a row-by-row model of the service,
and invariants of the update. Inputs are generated, including odd ones."""

from __future__ import annotations

import datetime as _dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import NOW, store
from syncwright.functions.text import JS_WHITESPACE
from syncwright.operators import paging as P
from syncwright.plans.lenient import LenientSync
from syncwright.sources.tables import FEED_SCHEMA

IDS = st.one_of(
    st.none(),
    st.sampled_from(["1", "2", "3", " 2", "+3", "003", "0", "-1", "1.5", "abc", "", "99",
                     "2147483648", "\t1\n"]),
)
NAMES = st.one_of(
    st.none(),
    st.sampled_from(["a", " b ", "", " ", "　", "x" * 255, "x" * 256, "\U0001F600" * 128,
                     "\U0001F600" * 127 + "x"]),
)
VALUES = st.one_of(st.none(), st.sampled_from(["1", "2.5", "0x10", "abc", "", "1e3", "12kg"]))
STATUSES = st.one_of(st.none(), st.sampled_from(["ok", " ok ", "", "\t"]))
ROW = st.tuples(IDS, NAMES, VALUES, STATUSES)
BATCHES = st.lists(st.lists(ROW, min_size=0, max_size=12), min_size=1, max_size=6)

STORE_ROWS = [
    (i, f"old{i}", Decimal("1.00"), "s", _dt.datetime(2023, 1, 1), open_)
    for i, open_ in [(1, True), (2, False), (3, None), (99, True)]
]


def model(rows):
    """Sequential model of one batch: reject messages by position and the
    accepted (position, id) pairs, following the service loop."""
    def trim(s):
        return s.strip(JS_WHITESPACE) if s is not None else None

    accepted, messages = [], {}
    for pos, (rid, name, _value, _status) in enumerate(rows):
        t = trim(rid)
        pid = int(t) if t is not None and re.fullmatch(r"\+?[0-9]+", t) else None
        if pid is not None and not 1 <= pid <= 2147483647:
            pid = None
        nm = trim(name) or ""
        errs = []
        if pid is None:
            errs.append("Invalid or missing ID")
        if nm == "":
            errs.append("Name is required")
        if len(nm.encode("utf-16-le")) // 2 > 255:
            errs.append("Name exceeds maximum length (255 characters)")
        k = next((i for i, (_, a) in enumerate(accepted) if pid is not None and a == pid), -1)
        if k != -1:
            errs.append(f"Duplicate ID found at index {k}")
        if errs:
            shown = "null" if rid is None else rid
            messages[pos] = f"Record {pos + 1} (ID: {shown}): {', '.join(errs)}"
        else:
            accepted.append((pos, pid))
    return messages, accepted


def frame(spark, batches):
    data = [(b, pos, rid, name, value, status, None)
            for b, rows in enumerate(batches)
            for pos, (rid, name, value, status) in enumerate(rows)]
    return spark.createDataFrame(data, FEED_SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(BATCHES)
def test_lenient_sync_matches_sequential_model(spark, batches):
    sync = LenientSync(frame(spark, batches), store(spark, STORE_ROWS), NOW)
    got = {(r["batch_id"], r["pos"]): r["message"] for r in sync.rejects.collect()}
    want = {}
    for b, rows in enumerate(batches):
        messages, _ = model(rows)
        want.update({(b, p): m for p, m in messages.items()})
    assert got == want
    summary = {r["batch_id"]: r for r in sync.summary.collect()}
    for b, rows in enumerate(batches):
        if not rows:
            continue
        s = summary[b]
        assert s["fetched"] == len(rows)
        assert s["updated"] + s["skipped"] == s["fetched"]
        _, accepted = model(rows)
        assert s["rejected"] == len(rows) - len(accepted)
        assert s["updated"] == sum(1 for _, i in accepted if i in (1, 99))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(BATCHES)
def test_update_invariants_and_idempotence(spark, batches):
    feed = frame(spark, batches)
    before = {r["id"]: tuple(r) for r in store(spark, STORE_ROWS).collect()}
    once = LenientSync(feed, store(spark, STORE_ROWS), NOW).new_store
    after = {r["id"]: tuple(r) for r in once.collect()}
    assert after.keys() == before.keys()
    for i, row in before.items():
        assert after[i][5] == row[5]  # is_open never changes
        if row[5] is not True:
            assert after[i] == row  # closed rows never change
    twice = LenientSync(feed, once, NOW).new_store
    assert {r["id"]: tuple(r) for r in twice.collect()} == after
    shuffled = LenientSync(feed.repartition(7), store(spark, STORE_ROWS), NOW).new_store
    assert {r["id"]: tuple(r) for r in shuffled.collect()} == after


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 10_000), st.sampled_from([True, False, None])),
                unique_by=lambda t: t[0], max_size=40),
       st.integers(1, 7))
def test_pages_cover_open_rows_once(spark, rows, size):
    stamp = _dt.datetime(2024, 1, 1)
    df = store(spark, [(i, "n", Decimal("1.00"), "s", stamp, o) for i, o in rows])
    open_ids = sorted(i for i, o in rows if o is True)
    seen = []
    page = 1
    while True:
        got = [r["id"] for r in P.page(df, page, size).orderBy("id").collect()]
        if not got:
            break
        seen += got
        page += 1
    assert seen == open_ids
    exported = {r["id"]: r["page"] for r in P.paged(df, size).collect()}
    assert exported == {i: n // size + 1 for n, i in enumerate(open_ids)}


S_IDS = st.one_of(st.none(), st.sampled_from(
    ["5", " 7 ", "12abc", "0.5", "-3", "0", "", " ", "abc", "99", "+4", "2147483648", "1.9"]))
S_NAMES = st.one_of(st.none(), st.sampled_from(["a", " b ", "", " ", "x" * 256]))
S_VALUES = st.one_of(st.none(), st.sampled_from(["1", "3.5kg", "abc", "", "1e8", "-2", "0x10"]))
S_STATUSES = st.one_of(st.none(), st.sampled_from(["ok", "", " ", "s" * 51]))
S_BATCHES = st.lists(
    st.lists(st.tuples(S_IDS, S_NAMES, S_VALUES, S_STATUSES), min_size=1, max_size=8),
    min_size=1, max_size=5,
)


def strict_model(rows):
    """(failed, strict_error, updated) of one batch, row by row."""
    def trim(s):
        return s.strip(JS_WHITESPACE) if s is not None else None

    def lead(pattern, t):
        if t is None or t == "":
            return 0.0
        m = re.match(pattern, t)
        return float(m.group(0)) if m else None

    error, oversize, ids = None, False, []
    for pos, (rid, name, value, status) in enumerate(rows):
        pid = lead(r"[+-]?[0-9]+", trim(rid))
        nm, st_ = trim(name) or "", trim(status) or ""
        val = lead(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trim(value))
        shown = str(int(pid)) if pid is not None else None
        msg = None
        if pid is None or pid <= 0:
            msg = f"Invalid ID: {'null' if rid is None else rid}"
        elif nm == "":
            msg = f"Empty name for record ID: {shown}"
        elif val is None:
            msg = f"Invalid value for record ID: {shown}"
        elif st_ == "":
            msg = f"Empty status for record ID: {shown}"
        if msg and error is None:
            error = f"Failed to update records: Invalid data in record {pos + 1}: {msg}"
        if (pid is not None and pid > 2147483647) or len(nm) > 255 or len(st_) > 50 \
                or (val is not None and abs(Decimal(repr(val)).quantize(Decimal("0.01"),
                                                                      "ROUND_HALF_UP")) >= 10**8):
            oversize = True
        if pid is not None:
            ids.append(int(pid))
    failed = error is not None or oversize
    updated = None if failed else len({i for i in ids if i in (1, 99)})
    return failed, error, updated


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(S_BATCHES)
def test_strict_update_matches_sequential_model(spark, batches):
    from syncwright.plans.strict_jobs import StrictUpdate

    job = StrictUpdate(frame(spark, batches), store(spark, STORE_ROWS), NOW)
    got = {r["batch_id"]: (r["failed"], r["strict_error"], r["updated"])
           for r in job.summary.collect()}
    assert got == {b: strict_model(rows) for b, rows in enumerate(batches)}
