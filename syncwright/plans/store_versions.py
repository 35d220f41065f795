"""Versions of the record store that share the ranges of ids no update touched.

A sync of a few batches changes a small part of a large store. Kept in ranges
(see :mod:`syncwright.sources.ranges`), the new version writes the ranges whose
records are updated and refers to the others where they lie. Every version can
be read, paged through and updated again. The manifest counts the open records
of each range, so a page opens only the ranges that it overlaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.operators import paging as P
from syncwright.operators.update import apply_updates
from syncwright.sources.ranges import range_start, ranges_of, read_ranges, write_ranges
from syncwright.sources.tables import STORE_SCHEMA, is_folder

# Records in one range, on average.
RANGE_ROWS = 1_000_000


def is_version(spark: SparkSession, path: str) -> bool:
    return is_folder(spark, f"{path}/manifest")


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """All records of a version."""
    return read_ranges(spark, path, STORE_SCHEMA)


def range_width(spark: SparkSession, path: str) -> int:
    """The number of ids in each range of a version."""
    ranges = ranges_of(spark, path)
    return ranges[0].last - ranges[0].first + 1 if ranges else RANGE_ROWS


def first_version(store: DataFrame, path: str) -> str:
    """Write a whole store as a version that others can build on."""
    rows, highest = store.agg(F.count("*"), F.max("id")).first()
    width = max(1, (highest or 0) * RANGE_ROWS // max(rows, 1) + 1)
    return write_ranges(store, "id", width, path, count=F.col("is_open"))


def starts_of(df: DataFrame, key: str, width: int) -> list[int]:
    """The ranges that hold the non-null keys of ``df``, one number for each."""
    start = range_start(key, width).alias("start")
    return [r.start for r in df.filter(F.col(key).isNotNull()).select(start).distinct().collect()]


def next_version(spark: SparkSession, version: str, latest: DataFrame, path: str) -> str:
    """Update the open records of a version with ``latest``, at most one row per
    id, and write the ranges that hold its ids as a new version."""
    width = range_width(spark, version)
    touched = starts_of(latest, "id", width)
    renewed = apply_updates(read_ranges(spark, version, STORE_SCHEMA, touched), latest)
    return write_ranges(renewed, "id", width, path, previous=version, replaced=touched, count=F.col("is_open"))


def page_of_version(spark: SparkSession, version: str, page: int, page_size: int) -> DataFrame:
    """One page of a version's open records by id, from the ranges that hold it."""
    ranges = [(r.first, r.last, r.counted) for r in ranges_of(spark, version)]
    span = P.spanned(ranges, (page - 1) * page_size, page * page_size)
    starts = [low for low, _, _ in ranges if span and span.low <= low <= span.high]
    return P.page(read_ranges(spark, version, STORE_SCHEMA, starts), page, page_size,
                  before=span.before if span else 0, total=sum(n for _, _, n in ranges))
