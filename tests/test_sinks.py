"""Sink safety: snapshots are never written over their input or an existing
snapshot, and invalid page requests are errors."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest

from builders import store
from syncwright.operators import paging as P
from syncwright.sources.sinks import write_snapshot


def test_snapshot_never_overwrites(spark, tmp_path):
    df = store(spark, [(1, "a", Decimal("1.00"), "s", _dt.datetime(2024, 1, 1), True)])
    target = str(tmp_path / "store")
    with pytest.raises(ValueError):
        write_snapshot(df, target, inputs=(target + "/",))
    write_snapshot(df, target)
    with pytest.raises(Exception):
        write_snapshot(df, target)  # an existing snapshot is never replaced
    assert spark.read.parquet(target).count() == 1


@pytest.mark.parametrize("page, size", [(0, 10), (1, 0), (-1, 5)])
def test_invalid_page_is_an_error(spark, page, size):
    df = store(spark, [])
    with pytest.raises(ValueError):
        P.page(df, page, size)
