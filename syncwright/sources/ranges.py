"""Tables in ranges of a key, whose versions share the ranges that did not change.

A version is a folder with the ranges it wrote, one subfolder each, and a
manifest: for every range of the table its keys, its folder, its rows and the
rows that a condition counts. A new version writes the ranges it replaces and
takes the other rows of the manifest over, so its cost follows the change, and
older versions stay readable as long as the folders they name are kept. The
manifest is written last; without one a version doesn't exist.

The manifest also tells which ranges hold a given position or key, so readers
open only those. It has a row per range, small enough for the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

MANIFEST = "first bigint, last bigint, folder string, rows bigint, counted bigint"


def range_start(key: str | Column, width: int) -> Column:
    """The least key of the range of ``width`` keys that holds ``key``."""
    key = F.col(key) if isinstance(key, str) else key
    return (key - F.pmod(key, F.lit(width))).cast("bigint")


def write_ranges(df: DataFrame, key: str, width: int, path: str, *, previous: str | None = None,
                 replaced: list[int] | None = None, count: Column | None = None) -> str:
    """Write ``df`` as a new version at ``path``, cut into ranges of ``width`` keys.

    With ``previous``, that version's ranges are taken over, except those whose
    starts are in ``replaced``; ``df`` must hold rows of replaced ranges only. A
    replaced range without rows is gone. Keys must not be null.
    """
    spark, files = df.sparkSession, f"{path}/ranges"
    # Adaptive execution splits large ranges over tasks and joins small ones.
    df.withColumn("range", range_start(key, width)).hint("rebalance", "range") \
        .write.mode("errorifexists").partitionBy("range").parquet(files)
    written = spark.read.schema(StructType([*df.schema.fields, StructField("range", LongType())])).parquet(files)
    counted = F.count_if(count) if count is not None else F.lit(0)
    manifest = written.groupBy(F.col("range").alias("first")).agg(
        F.count("*").alias("rows"), counted.cast("bigint").alias("counted")
    ).select("first", (F.col("first") + width - 1).alias("last"),
             F.concat(F.lit(f"{files}/range="), F.col("first").cast("string")).alias("folder"), "rows", "counted")
    if previous is not None:
        kept = spark.read.schema(MANIFEST).parquet(f"{previous}/manifest")
        manifest = manifest.union(kept.filter(~F.col("first").isin(replaced or [])))
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{path}/manifest")
    return path


def ranges_of(spark: SparkSession, path: str) -> list[Row]:
    """The manifest of a version, by key."""
    return sorted(spark.read.schema(MANIFEST).parquet(f"{path}/manifest").collect())


def read_ranges(spark: SparkSession, path: str, schema: StructType, starts: list[int] | None = None) -> DataFrame:
    """A version's rows, or those of the ranges that begin at ``starts``."""
    wanted = None if starts is None else set(starts)
    folders = [r.folder for r in ranges_of(spark, path) if wanted is None or r.first in wanted]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
