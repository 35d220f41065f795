"""Ordinal ranks within very large groups, with bounded tasks.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sorts a whole group in
one task; when one feed batch (or the whole store) holds a large share of all
rows, that task becomes the job. These helpers cut each group into buckets of
``order_col div width`` and rank in two levels:

1. count rows per (group, bucket) -- a small table, pre-aggregated map-side;
2. prefix-sum those counts per group (one row per bucket, so even a huge group
   has a short window) to get each bucket's starting offset;
3. rank inside each (group, bucket) and add the offset.

The order column must be a non-null integer that is unique within its group
(a position in a batch, a record id), so a bucket holds at most ``width`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16
#: Levels of buckets over the first that any 64-bit id needs.
ID_LEVELS = 2


def _added(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def carried(
    buckets: DataFrame,
    group_cols: Sequence[str],
    value: str,
    out_col: str,
    *,
    combine=F.sum,
    merge=_added,
    descending: bool = False,
    width: int = DEFAULT_BUCKET_WIDTH,
    levels: int = 0,
) -> DataFrame:
    """Add ``out_col``: ``combine`` of ``value`` over the buckets of the same group
    before each one (after it when ``descending``).

    ``buckets`` has one row per group and ``bucket``. With ``levels`` 0 one window
    goes over a group's buckets, which suits dense numbers. Sparse numbers give
    as many buckets as rows; each further level gathers ``width`` buckets into one,
    so that no window holds more than ``width`` rows. ``merge`` joins the results of
    two levels.
    """
    group = list(group_cols)
    order = F.col("bucket").desc() if descending else F.col("bucket")

    def before(*keys: str) -> Column:
        return combine(value).over(
            Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        )

    if levels == 0:
        return buckets.withColumn(out_col, merge(before(*group), F.lit(None)))
    higher = f"__carried_{levels}"
    placed = buckets.withColumn("__above", F.floor(F.col("bucket") / F.lit(width)))
    above = placed.groupBy(*group, F.col("__above").alias("bucket")).agg(combine(value).alias(value))
    above = carried(above, group, value, higher, combine=combine, merge=merge,
                    descending=descending, width=width, levels=levels - 1)
    above = above.select(*group, F.col("bucket").alias("__above"), higher)
    return (
        placed.join(above, [*group, "__above"])
        .withColumn(out_col, merge(before(*group, "__above"), F.col(higher)))
        .drop("__above", higher)
    )


def latest_before(rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], bucket: Column,
                  value: Column, out_col: str, *, levels: int = ID_LEVELS) -> DataFrame:
    """Add ``out_col``: the greatest ``value`` among the rows of the same group that
    come before each one by ``order_cols``; null where there is none.

    A ``value`` that begins with the order columns gives the latest row before,
    and one that is null for some rows passes over them. ``bucket`` is a whole
    number that never falls in that order; no task holds more than one bucket of a
    group. Group columns must not be null.
    """
    group = list(group_cols)
    placed = rows.withColumn("bucket", bucket).withColumn("__value", value)
    earlier = carried(
        placed.groupBy(*group, "bucket").agg(F.max("__value").alias("__value")),
        group, "__value", "__earlier", combine=F.max, merge=F.greatest, levels=levels,
    ).drop("__value")
    inside = Window.partitionBy(*group, "bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.join(earlier, [*group, "bucket"])
        .withColumn(out_col, F.greatest(F.max("__value").over(inside), F.col("__earlier")))
        .drop("bucket", "__value", "__earlier")
    )


def bucket_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    width: int = DEFAULT_BUCKET_WIDTH,
    levels: int = 0,
) -> DataFrame:
    """Per group and ``bucket`` of ``order_col``: its ``rows`` and the rows before it."""
    bucket = F.floor(F.col(order_col) / F.lit(width)).alias("bucket")
    counts = df.groupBy(*group_cols, bucket).agg(F.count(F.lit(1)).alias("rows"))
    return carried(counts, group_cols, "rows", "offset", width=width, levels=levels)


def bucketed_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    out_col: str,
    width: int = DEFAULT_BUCKET_WIDTH,
    levels: int = 0,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: the 0-based rank of each row by ``order_col`` within
    ``group_cols`` (an empty sequence ranks the whole frame).

    ``levels`` is explained at :func:`carried`. ``offsets`` may pass some rows of
    :func:`bucket_offsets`; only the rows in those buckets are ranked and returned.
    """
    group = list(group_cols)
    if offsets is None:
        offsets = bucket_offsets(df, group, order_col, width, levels)
    offsets = offsets.select(*group, F.col("bucket").alias("__bucket"), F.col("offset").alias("__offset"))
    inner = Window.partitionBy(*group, "__bucket").orderBy(order_col)
    return (
        df.withColumn("__bucket", F.floor(F.col(order_col) / F.lit(width)))
        .join(offsets, [*group, "__bucket"])
        .withColumn(out_col, F.col("__offset") + F.row_number().over(inner) - F.lit(1))
        .drop("__bucket", "__offset")
    )


def first_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    k: int,
    out_col: str = "__rank",
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Rows with the ``k`` least ``order_col`` values per group, with their
    0-based rank in ``out_col``. Each bucket keeps at most ``k`` candidates
    before the group-level rank, so no task holds a whole group."""
    group = list(group_cols)
    bucket = "__k_bucket"
    inner = Window.partitionBy(*group, bucket).orderBy(order_col)
    candidates = (
        df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(width)))
        .withColumn("__local", F.row_number().over(inner))
        .filter(F.col("__local") <= k)
        .drop("__local", bucket)
    )
    outer = Window.partitionBy(*group).orderBy(order_col) if group else Window.orderBy(order_col)
    return candidates.withColumn(out_col, F.row_number().over(outer) - F.lit(1)).filter(
        F.col(out_col) < k
    )


def null_safe_key(key: Column, tiebreak: Column) -> Column:
    """A join key that spreads null keys instead of sending them to one task.

    Rows whose key is null can never match, so they get a distinct negative
    stand-in derived from ``tiebreak`` (which must be non-negative); genuine
    keys must be positive.
    """
    return F.coalesce(key, -(tiebreak + F.lit(1)))
