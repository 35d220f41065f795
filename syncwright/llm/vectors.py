"""Links between near-equal embeddings: an exact range join in angle.

Angles obey the triangle inequality, so vectors are dealt into cells around
pivots and each cell is joined on its own. A vector's links are counted in the
cell of its nearest pivot; every vector that may lie within the range of
another cell's members is copied there, which is the case when its angle to
that cell's pivot exceeds the angle to its own by at most twice the range.

A cell's own members are split into slices of bounded bytes, and the vectors that
may reach the cell stream past each slice in parts of a bounded number, so neither a
cell nor a group of near copies has to fit into a task. Equal vectors are compared once.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from syncwright.llm.components import connected_components, smallest_reachable
from syncwright.session import run_dir

#: Bytes of a cell's members that one task holds, in double precision, and how many
#: vectors pass by them for each one held.
SLICE, PASSING = 16 << 20, 4
#: Pairs compared at a time.
PAIRS = 1 << 22
#: Vectors for which a pivot is added, and most pivots.
CELL, MOST_PIVOTS = 20_000, 2_048
#: Single precision settles a cosine this far from the limit.
MARGIN = 1e-4


def _units(vectors: list[bytes], dtype: str) -> np.ndarray:
    """Rows of unit length in double precision."""
    rows = np.frombuffer(b"".join(vectors), dtype).reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square leaves the range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _linked(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs with at least this cosine."""
    rough = left.astype(np.float32) @ right.astype(np.float32).T
    i, j = np.nonzero(rough >= cosine - MARGIN)
    close = np.flatnonzero(rough[i, j] < cosine + MARGIN)
    keep = np.ones(len(i), bool)
    for at in range(0, len(close), 50_000):
        part = close[at:at + 50_000]
        keep[part] = np.einsum("ij,ij->i", left[i[part]], right[j[part]]) >= cosine
    return i[keep], j[keep]


def _copied(first: np.ndarray, step: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """``first, first + step, ...``, as many as ``copies`` says, for each row."""
    return np.repeat(first, copies) + np.repeat(step, copies) * (
        np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies))


def near_vectors(table: DataFrame, *, cosine: float = 0.9, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine``.

    Returns ``vec_id, n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (whether it is that id), a row for each row. Vectors that are
    null, empty, zero or hold null or non-finite components link with nothing,
    rows without an id too; vectors of different lengths don't link. Ids should be unique.
    """
    spark = table.sparkSession
    folder = run_dir(spark, "near_vectors")
    single = table.schema[vector_column].dataType == ArrayType(FloatType(), True)
    dtype, numbers = ("<f4", pa.float32()) if single else ("<f8", pa.float64())

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def usable(batches):
        for batch in batches:
            vectors, digests = [], []
            for value in batch.column(1):
                row = None if value.values is None else value.values.cast(numbers)
                row = None if row is None or row.null_count or not len(row) else \
                    row.to_numpy().astype(dtype) + 0.0  # no negative zero
                good = row is not None and np.isfinite(row).all() and row.any()
                vectors.append(row.tobytes() if good else None)
                digests.append(hashlib.blake2b(row.tobytes(), digest_size=16).digest() if good else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(vectors, pa.binary()), pa.array(digests, pa.binary())],
                names=["id", "vector", "same"])

    rows = stored(table.select(table[id_column].cast("bigint"), vector_column)
                  .mapInArrow(usable, "id bigint, vector binary, same binary")
                  .withColumn("same", F.expr("if(id is null, null, same)")), "vectors")
    classes = stored(rows.where("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "classes")

    found = []
    for (length,) in classes.select(F.length("vector")).distinct().collect():
        found.append(_compared(classes.where(F.length("vector") == length), cosine, dtype))
    if found:
        links = found[0]
        for more in found[1:]:
            links = links.union(more)
    else:
        links = spark.createDataFrame([], "id bigint, other bigint, n bigint")
    links = stored(links, "links")
    groups = connected_components(
        links.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = links.where("other is null").groupBy("id").agg(F.sum("n").alias("n"))
    judged = classes.join(counts, "id", "left").join(groups, "id", "left").select(
        "same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    return rows.join(judged, "same", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce("component", "id").eqNullSafe(F.col("id")).alias("kept"))


def _compared(classes: DataFrame, cosine: float, dtype: str) -> DataFrame:
    """``(id, null, n)``: vectors linked with id in other classes; and
    ``(id, other, null)``: links that connect all that is linked."""
    n_pivots = min(MOST_PIVOTS, 1 + classes.count() // CELL)
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(n_pivots).select("vector").collect()
    pivots = _units([bytes(r[0]) for r in sample], dtype)
    reach = 2 * math.acos(cosine) + 1e-6

    def angles(units):
        return np.arccos(np.clip(units @ pivots.T, -1, 1))

    def home(batches):
        for batch in batches:
            angle = angles(_units(batch.column(0).to_pylist(), dtype))
            yield pa.RecordBatch.from_pydict({
                "cell": np.arange(len(pivots)), "own": np.bincount(angle.argmin(axis=1), minlength=len(pivots)),
                "near": (angle - angle.min(axis=1, keepdims=True) <= reach).sum(axis=0)})

    sizes = classes.select("vector").mapInArrow(home, "cell bigint, own bigint, near bigint") \
        .groupBy("cell").agg(F.sum("own"), F.sum("near")).orderBy("cell").collect()  # a row per pivot
    _, own, near = np.array(sizes).T
    held = max(1, SLICE // (8 * pivots.shape[1]))
    slices, parts = -(-own // held), -(-near // (PASSING * held))
    first_task = np.concatenate([[0], np.cumsum(slices * parts)])

    def deal(batches):
        """Each vector to all parts of its own slice (member), and to one part of all
        slices of the cells it may reach."""
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at:at + 500]
                mixed = part.column(0).to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                high, low = (mixed >> np.uint64(40)).astype(np.int64), (mixed >> np.uint64(16)).astype(np.int64) & 0xFFFFFF
                angle = angles(_units(part.column(2).to_pylist(), dtype))
                own = angle.argmin(axis=1)
                row, cell = np.nonzero(angle - angle.min(axis=1, keepdims=True) <= reach)
                member = _copied(first_task[own] + high % slices[own] * parts[own], np.ones_like(own), parts[own])
                task = _copied(first_task[cell] + low[row] % parts[cell], parts[cell], slices[cell])
                row = np.concatenate([np.repeat(np.arange(len(part)), parts[own]), np.repeat(row, slices[cell])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([member, task])), pa.array(np.arange(len(row)) >= len(member)),
                     *(c.take(pa.array(row)) for c in part.columns)],
                    names=["task", "passing", "id", "copies", "vector"])

    def compare(batches):
        task, members, ids, units, totals = None, [], None, None, None

        def counted():
            return pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.array(totals)], names=["id", "other", "n"])

        for batch in batches:
            keys, passing = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            edges = np.flatnonzero((keys[1:] != keys[:-1]) | (passing[1:] != passing[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, len(batch)]):
                part = batch[int(start):int(end)]
                if keys[start] != task:
                    if units is not None:
                        yield counted()
                    task, members, units = keys[start], [], None
                if not passing[start]:
                    members.append(part)
                    continue
                if not members:
                    continue  # a slice that no member fell into
                if units is None:
                    own = pa.concat_batches(members)
                    ids, units = own.column(2).to_numpy(), _units(own.column(4).to_pylist(), dtype)
                    totals = np.zeros(len(ids), np.int64)
                others, copies = part.column(2).to_numpy(), part.column(3).to_numpy()
                block = max(1, PAIRS // len(units))
                for at in range(0, len(part), block):
                    i, j = _linked(_units(part.column(4)[at:at + block].to_pylist(), dtype), units, cosine)
                    i += at
                    different = others[i] != ids[j]
                    i, j = i[different], j[different]
                    totals += np.bincount(j, copies[i], len(ids)).astype(np.int64)
                    a, b = smallest_reachable(others[i], ids[j])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], names=["id", "other", "n"])
        if units is not None:
            yield counted()

    return (classes.select("id", "copies", "vector")
            .mapInArrow(deal, "task bigint, passing boolean, id bigint, copies bigint, vector binary")
            .repartition(int(first_task[-1]), "task").sortWithinPartitions("task", "passing")
            .mapInArrow(compare, "id bigint, other bigint, n bigint"))
