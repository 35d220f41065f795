"""Connected components of a link table, by alternating star contractions.

Each round hangs every node's larger neighbours, then its smaller ones, under
the smallest of them. Rounds are few: the longest path shrinks by a constant
factor each time. Only minima are aggregated, so a node with very many links
is no burden, and each round is written down, which also cuts the lineage.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwright.session import run_dir


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids in the links ``a - b``, each with the smallest id it reaches."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(ids))
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return ids, ids[label]


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``links(a, b)`` that is linked with
    a smaller one; ``component`` is the smallest id reachable. Links may come
    in either direction and repeatedly; those with a null end are ignored."""
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).distinct()
    before, step = None, 0
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges
        before, step = now, step + 1
        edges = _under_smallest(_under_smallest(edges, larger=True), larger=False)


def _under_smallest(edges: DataFrame, *, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node
    among the node and its neighbours."""
    if larger:
        pairs = edges.select("id", "component").union(edges.select("component", "id")) \
            .toDF("node", "other")
    else:
        pairs = edges.toDF("node", "other")
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least")) \
        .select("node", F.least("node", "least").alias("least"))
    moved = pairs.join(smallest, "node")
    if larger:
        moved = moved.where("other > node").select("other", "least")
    else:
        moved = moved.select("other", "least").union(smallest)
    return moved.toDF("id", "component").where("id <> component").distinct()
