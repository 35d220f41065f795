"""Conditional update of the record store: only rows that exist and are open
take new values; nothing is inserted or deleted.

Across batches the highest ``batch_id`` wins for each id, as if the batches had
been applied one call at a time in id order. The per-id winner is a group-by
with map-side partial aggregation (a hot id collapses to one row per task
before the shuffle); the store join then meets at most one update per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwright.operators.skew import spread_join

FIELDS = ["name", "value", "status", "updated_at"]


def resolve_targets(staged: DataFrame, store: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Attach the store state of each staged row's id; ids in ``hot``, which many
    batches update, are spread over several tasks.

    Adds ``target`` ('open', 'closed' or 'missing'), ``store_is_open`` and
    ``stored_updated_at``. A null ``is_open`` counts as closed.
    """
    state = store.select(
        F.col("id").alias("__sid"),
        F.col("is_open").alias("store_is_open"),
        F.col("updated_at").alias("stored_updated_at"),
    )
    joined = spread_join(staged, state, F.col("id") == F.col("__sid"), hot=hot, large_key=F.col("id"),
                         small_key=F.col("__sid"), spread_by=F.col("batch_id"))
    target = (
        F.when(F.col("__sid").isNull(), F.lit("missing"))
        .when(F.col("store_is_open"), F.lit("open"))
        .otherwise(F.lit("closed"))
    )
    return joined.withColumn("target", target).drop("__sid")


def winners(staged: DataFrame, order: list[str]) -> DataFrame:
    """Per id, the staged row that is greatest by ``order`` (e.g. batch_id,
    then a tiebreak), with its fields."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in FIELDS])).alias("w")
    return staged.groupBy("id").agg(best).select(
        "id", *[F.col(f"w.{c}").alias(c) for c in order + FIELDS]
    )


def apply_updates(store: DataFrame, latest: DataFrame) -> DataFrame:
    """The new store: open rows take ``latest``'s fields for their id.

    ``latest`` must hold at most one row per id. Keys, ``is_open`` and closed
    rows never change.
    """
    new = latest.select(
        F.col("id").alias("__uid"), *[F.col(c).alias(f"__new_{c}") for c in FIELDS]
    )
    joined = store.join(new, F.col("id") == F.col("__uid"), "left")
    take = F.col("is_open") & F.col("__uid").isNotNull()
    return joined.select(
        "id",
        *[
            F.when(take, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
            for c in FIELDS
        ],
        "is_open",
    )
