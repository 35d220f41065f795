"""Writers: store snapshots, reject tables, summaries and change logs.

A store is never updated in place. Each run writes a new snapshot folder and
the caller switches readers to it, so a failed run leaves the previous
snapshot intact and a reader never sees half a run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _same_path(a: str, b: str) -> bool:
    return os.path.normpath(a.rstrip("/")) == os.path.normpath(b.rstrip("/"))


def write_snapshot(df: DataFrame, path: str, *, inputs: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new Parquet folder; refuse to write over any input.

    ``errorifexists`` makes a second writer to the same folder fail instead of
    replacing a published snapshot.
    """
    for source in inputs:
        if _same_path(source, path):
            raise ValueError(f"refusing to write a snapshot over its input {source}")
    df.write.mode("errorifexists").parquet(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write a derived table (rejects, summaries) as a new Parquet folder,
    optionally partitioned so later filters prune whole folders."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str) -> str:
    """Append rows to an append-only table (a change log)."""
    df.write.mode("append").parquet(path)
    return path


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a folder written by this module with the schema it was written with."""
    return spark.read.schema(like.schema).parquet(path)
