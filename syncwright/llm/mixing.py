"""Mixing sources to target weights by systematic sampling.

All documents of a source are expected equally often in the mix: its target
over its size. Along the source's documents these expected copies are summed
up, one random offset is added, and a document is emitted once for every whole
number that its stretch of the sum crosses. So each gets the expected copies
rounded down or up, and because documents of similar size lie side by side,
the words of a source differ from its target by little more than its largest
document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwright.session import run_dir

#: Columns that :func:`mix_sources` adds.
ADDED = ("source_size", "target", "copies")


def positions(rows: DataFrame, group: str, order: Sequence[str | Column]) -> DataFrame:
    """Add ``position``: the place (from 0) of each row in its group by ``order``.

    The rows are cut into ranges of the order, whose sizes are summed up, so a
    group of any size spreads over many tasks. ``group`` must not be null.
    """
    spark = rows.sparkSession
    path = f"{run_dir(spark, 'positions')}/ranges"
    rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(group, "range").agg(F.count("*").alias("n")) \
        .select(group, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order))
    return ranged.withColumn("inside", inside).join(before, [group, "range"]) \
        .withColumn("position", F.col("before") + F.col("inside") - 1).drop("before", "inside", "range")


def with_targets(sources: DataFrame, share: float = 1.0, most: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sources(source_size, weight)``.

    The targets share ``share`` of all sizes by weight. None goes beyond ``most``
    times its source's size; what others can't take is shared again by weight.
    Sources without a positive weight get 0.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = F.when(weight > 0, F.col("source_size") * F.lit(float(most))).otherwise(0.0)
    full, n_full, level = weight <= 0, -1, 0.0
    while True:  # each turn fills at least one source, and seldom more than a few turns are needed
        total, taken, open_weight, n = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, weight)),
            F.count_if(full)).first()
        if n == n_full or not open_weight:
            break
        n_full, level = n, (share * (total or 0) - (taken or 0.0)) / open_weight
        full = (weight <= 0) | (limit <= weight * F.lit(level))
    return sources.withColumn("target", F.when(full, limit).otherwise(weight * F.lit(level)))


def mix_sources(docs: DataFrame, weights: DataFrame, *, share: float = 1.0, most: float = 3.0, seed: int = 0,
                id_column: str = "doc_id", source_column: str = "source", size_column: str = "size") -> DataFrame:
    """How often each document comes in a mix of sources with given weights.

    ``weights(source, weight)`` has a row per source; null is a source of its own.
    Targets are set by :func:`with_targets`. Returns the columns of ``docs`` with
    ``source_size``, ``target`` (its source's) and ``copies``, which replace
    columns of those names. A null size counts as 0. Runs with one ``seed`` agree;
    rows that repeat an id are documents of their own. ``docs`` is read more than
    once, so sizes that are costly to compute should be stored first.
    """
    spark = docs.sparkSession
    source = F.col(source_column).cast("string")
    # A key that is never null, so that joins and windows treat null as a source.
    named = F.coalesce(F.concat(F.lit("="), source), F.lit(""))
    kept = [c for c in docs.columns if c.lower() not in ADDED]
    rows = docs.select(
        named.alias("key"), F.coalesce(F.col(size_column), F.lit(0)).cast("bigint").alias("amount"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("shuffled"), F.struct(*kept).alias("row"))

    path = f"{run_dir(spark, 'mix')}/sources"
    weights = weights.select(F.coalesce(F.concat(F.lit("="), weights["source"]), F.lit("")).alias("key"), "weight")
    rows.groupBy("key").agg(F.sum("amount").alias("source_size")).join(weights, "key", "left").write.parquet(path)
    offset = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1024)) / 1024
    sources = with_targets(spark.read.parquet(path), share, most).select(
        "key", "source_size", "target", offset.alias("offset"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected"))

    def whole(documents: Column) -> Column:
        return F.floor(documents * F.col("expected") + F.col("offset"))

    copies = whole(F.col("position") + 1) - whole(F.col("position"))
    return positions(rows, "key", ["amount", "shuffled"]).join(sources, "key") \
        .select("row.*", "source_size", "target", copies.alias("copies"))


def emitted(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of :func:`mix_sources` as often as its copies."""
    return mixed.where("copies > 0").withColumn("copies", F.explode(F.expr("sequence(1L, copies)"))).drop(*ADDED)
