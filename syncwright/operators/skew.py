"""Joins in which a few keys hold a large share of the rows.

Adaptive execution splits a skewed partition of a shuffled join only once it is
very large, and only between the files of the map side. Here a frequency sketch
finds the keys that would fill a partition on their own. Their rows are dealt
over several salts, as many as their share calls for, and the other side repeats
its rows of those keys once per salt. Keys without excess are left alone, and
so is a join without any such key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys that a sketch follows; a key with more than this fraction of all rows is
# never missed.
TRACKED_KEYS = 10_000
# Parts of a hot key for each partition's worth of rows it has, so that parts
# which meet in one partition don't weigh much.
PARTS_PER_PARTITION = 8


def hot_keys(rows: DataFrame, key: Column) -> DataFrame | None:
    """``hot_key, parts`` of each key with at least as many rows as an average
    shuffle partition, or ``None`` without such a key. There are at most as many
    as partitions. Null keys don't count."""
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    top = F.call_function("approx_top_k", key, F.lit(min(partitions, TRACKED_KEYS)), F.lit(TRACKED_KEYS))
    total, found = rows.agg(F.count("*"), top).first()
    hot = [(r["item"], math.ceil(PARTS_PER_PARTITION * partitions * r["count"] / total))
           for r in found if r["item"] is not None and r["count"] * partitions >= total]
    return spark.createDataFrame(hot, "hot_key bigint, parts int") if hot else None


def spread_join(large: DataFrame, small: DataFrame, on: Column, *, hot: DataFrame | None, large_key: Column,
                small_key: Column, spread_by: Column, how: str = "left") -> DataFrame:
    """``large`` joined with ``small`` on ``on``, with the rows of ``hot`` keys spread.

    ``on`` must imply that ``large_key`` equals ``small_key``; ``spread_by`` tells
    rows of one key apart. ``how`` is ``left`` or ``inner``.
    """
    if hot is None:
        return large.join(small, on, how)
    hot = F.broadcast(hot)  # at most one row per shuffle partition
    parts = F.coalesce(F.col("parts"), F.lit(1))
    large = large.join(hot, large_key == F.col("hot_key"), "left") \
        .withColumn("__part", F.pmod(F.xxhash64(spread_by), parts).cast("int")).drop("hot_key", "parts")
    small = small.join(hot, small_key == F.col("hot_key"), "left") \
        .withColumn("__copy", F.explode(F.sequence(F.lit(0), parts - 1))).drop("hot_key", "parts")
    return large.join(small, on & (F.col("__part") == F.col("__copy")), how).drop("__part", "__copy")
