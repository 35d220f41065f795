"""Pages, ranks and late arrivals over dense and very sparse ids."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from builders import payloads
from syncwright.operators import paging as P
from syncwright.operators.ranking import DEFAULT_BUCKET_WIDTH, ID_LEVELS

SCHEMA = "id bigint, name string, value decimal(10,2), status string, updated_at timestamp, is_open boolean"


@pytest.mark.parametrize("gap", [1, 1_000_003, 3_000_000_000_000])
def test_pages_and_export_agree_on_any_ids(spark, gap):
    df = spark.range(1200).select(
        (F.col("id") * gap).alias("id"), F.lit("n").alias("name"), F.lit(1).cast("decimal(10,2)").alias("value"),
        F.lit("s").alias("status"), F.lit(_dt.datetime(2024, 1, 1)).alias("updated_at"),
        (F.col("id") % 4 != 0).alias("is_open"))
    ids = [i * gap for i in range(1200) if i % 4]
    for number in (1, 2, 18, 19):
        page = P.page(df, number, 50).collect()
        assert [r.id for r in page] == ids[(number - 1) * 50:number * 50]
        assert all(r.total == 900 for r in page)
    assert {r.id: r.page for r in P.paged(df, 50).collect()} == {i: n // 50 + 1 for n, i in enumerate(ids)}


def test_no_window_spans_many_buckets():
    """The top level of any 64-bit id has at most as many buckets as one bucket has ids."""
    assert 2**64 // DEFAULT_BUCKET_WIDTH ** (ID_LEVELS + 1) <= DEFAULT_BUCKET_WIDTH
