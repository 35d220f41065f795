"""Joins with a hot key: the same rows, evenly spread. Made-up rows."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql import functions as F

from builders import NOW
from compare import rows_of_spark
from syncwright.operators import lenient as L
from syncwright.operators.skew import hot_keys, spread_join
from syncwright.operators.update import resolve_targets

SETTINGS = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def shuffled(spark):
    """Shuffled joins over a fixed number of partitions."""
    before = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def rows_per_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_a_third_of_all_rows_in_one_id(spark, shuffled):
    staged = spark.range(60_000).select(
        F.col("id").alias("batch_id"), F.lit(0).alias("pos"),
        F.when(F.col("id") % 3 == 0, 1000).otherwise(F.col("id")).alias("id"))
    store = spark.range(0, 60_000, 2).select("id", F.lit(True).alias("is_open"), F.lit(NOW).alias("updated_at"))
    hot = hot_keys(staged, F.col("id"))
    assert [r.hot_key for r in hot.collect()] == [1000]
    plain, spread = resolve_targets(staged, store), resolve_targets(staged, store, hot)
    assert plain.exceptAll(spread).count() == 0 and spread.count() == 60_000
    before, after = rows_per_task(plain), rows_per_task(spread)
    assert max(before) > 5 * median(before)
    assert max(after) < 2 * median(after)


def test_one_id_fills_a_batch(spark, shuffled):
    feed = spark.range(30_000).select(
        F.lit(1).cast("long").alias("batch_id"), F.col("id").alias("pos"),
        F.when(F.col("id") % 3 == 0, "1000").when(F.col("id") % 3 == 1, "junk").otherwise(F.col("id").cast("string")).alias("id"),
        F.lit("n").alias("name"), F.lit("1").alias("value"), F.lit("ok").alias("status"),
        F.lit(None).cast("string").alias("last_modified"))
    flagged = L.field_rule_flags(L.normalize(feed, NOW))
    hot = hot_keys(flagged, L.record_key(F.col("batch_id"), F.col("id")))
    assert hot.count() == 1
    plain, spread = L.classify(flagged), L.classify(flagged, hot)
    assert plain.exceptAll(spread).count() == 0 and spread.count() == 30_000
    after = rows_per_task(spread)
    assert max(after) < 2 * median(after)


def test_joins_without_hot_keys_are_plain(spark):
    rows = spark.range(1000).select((F.col("id") % 500).alias("k"), "id")
    other = spark.range(400).select(F.col("id").alias("other"))
    assert hot_keys(rows, F.col("k")) is None
    assert hot_keys(rows.limit(0), F.col("k")) is None
    on = F.col("k") == F.col("other")
    hot = spark.createDataFrame([(3, 5), (450, 2)], "hot_key bigint, parts int")
    for how in ("left", "inner"):
        spread = spread_join(rows, other, on, hot=hot, large_key=F.col("k"), small_key=F.col("other"), spread_by=F.col("id"), how=how)
        assert rows_of_spark(spread) == rows_of_spark(rows.join(other, on, how))
