"""Every job with reference SQL equals it, as a multiset of rows, on the
small scale factor and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from syncwright.plans import catalog_jobs, feed_jobs, paging_jobs, strict_jobs
from syncwright.plans.reference_sql import reference_sql

SQL = reference_sql()
MODULES = [feed_jobs, strict_jobs, paging_jobs, catalog_jobs]
# Streaming runs of these are compared in test_streaming.
SKIP = {"stream_sync_feed"}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(set(SQL) - SKIP))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    got = rows_of_spark(job(name)(spark, root))
    want = rows_of_duck(duck(root), SQL[name])
    assert got == want, diff(got, want)
