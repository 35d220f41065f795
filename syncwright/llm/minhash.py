"""Near-duplicate documents by min-max hashing of word shingles.

Each hash function gives two signature values, the smallest and the largest
hash of a document's shingles, so a signature costs half the hash evaluations
of plain MinHash. Documents that agree in a band of six values become
candidates, and candidates are confirmed on their full shingle sets.

Groups of copies are never expanded into pairs. Documents with equal sets are
one class. Classes of a bucket are first compared with its smallest member, its
center. Links missed by that have an end that isn't linked with the center; such
outsiders are compared with all that met the same center, inside the tasks, in
slices of a bounded size. Only links that connect new groups leave a task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwright.llm.components import connected_components, smallest_reachable
from syncwright.session import run_dir

BANDS, ROWS = 40, 6  # misses a link at 0.8 once in 190,000 times
_RANDOM = np.random.default_rng(20240601)
FACTORS = _RANDOM.integers(0, 2**63, BANDS * ROWS // 2, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _RANDOM.integers(0, 2**63, BANDS * ROWS // 2, np.uint64)
#: Outsiders of a center that one task compares with all that met it.
OUTSIDERS = 1024
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and their bounds.

    A text of fewer than ``width`` words is one shingle; one without words has none.
    """
    texts = pc.ascii_lower(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.not_equal(pc.binary_length(words), 0)
    owner = pc.list_parent_indices(lists).filter(filled).to_numpy(zero_copy_only=False)
    words = words.filter(filled).dictionary_encode()
    codes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    hashes = codes[words.indices.to_numpy(zero_copy_only=False)]
    sizes = np.bincount(owner, minlength=len(texts))
    # The shingle at a word spans up to width words of the same text.
    rolled, n = hashes.copy(), len(hashes)
    last = np.repeat(np.cumsum(sizes), sizes)
    at = np.arange(n)
    for step in range(1, width):
        inside = at + step < last
        nexts = hashes[np.minimum(at + step, n - 1)]
        rolled = np.where(inside, _mixed(rolled) + nexts, rolled)
    whole = (at + width <= last) | ((at == last - np.repeat(sizes, sizes)) & (np.repeat(sizes, sizes) < width))
    frame = np.rec.fromarrays([owner[whole], _mixed(rolled[whole])], names="owner,hash")
    order = np.lexsort((frame.hash, frame.owner))
    owner, hashes = frame.owner[order], frame.hash[order]
    if len(hashes):
        new = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))
        owner, hashes = owner[new], hashes[new]
    return hashes, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int64)


def band_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per band for every non-empty set, from minima and maxima."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    values = np.empty((2 * len(FACTORS), len(starts)), np.uint64)
    if len(starts):
        for i, (factor, shift) in enumerate(zip(FACTORS, SHIFTS)):
            permuted = hashes * factor + shift
            values[2 * i] = np.minimum.reduceat(permuted, starts)
            values[2 * i + 1] = np.maximum.reduceat(permuted, starts)
    bands = np.zeros((BANDS, len(starts)), np.uint64)
    for row in range(ROWS):
        bands = _mixed(bands) + values[row * BANDS:(row + 1) * BANDS]
    return _mixed(bands + np.arange(BANDS, dtype=np.uint64)[:, None])


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """``id, n_shingles, same`` (digest of the set) and ``bands`` of each document."""

    def sign(batches):
        for batch in batches:
            hashes, bounds = shingle_sets(batch.column(1), width)
            sizes = np.diff(bounds)
            bands = band_hashes(hashes, bounds).T.astype(np.int64, order="C")
            offsets = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
            same = [hashlib.blake2b(hashes[a:b], digest_size=16).digest() if b > a else None
                    for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.reshape(-1)))],
                names=["id", "n_shingles", "same", "bands"])

    return docs.mapInArrow(sign, "id bigint, n_shingles bigint, same binary, bands array<bigint>")


def _compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` and whether their full shingle sets overlap enough."""

    def compare(batches):
        for batch in batches:
            a, b, left, right = batch.columns
            (x, xb), (y, yb) = shingle_sets(left, width), shingle_sets(right, width)
            linked = []
            for i in range(len(batch)):
                s, t = x[xb[i]:xb[i + 1]], y[yb[i]:yb[i + 1]]
                both = len(np.intersect1d(s, t, assume_unique=True))
                linked.append(100 * both >= percent * (len(s) + len(t) - both))
            yield pa.RecordBatch.from_arrays([a, b, pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a bigint, b bigint, linked boolean"))


def _overlaps(home: tuple, passing: tuple) -> np.ndarray:
    """Sizes of the intersections of two lists of sets, as a matrix."""
    (hashes, bounds), (others, edges) = home, passing
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    first, last = (np.searchsorted(hashes, others, side) for side in ("left", "right"))
    shared = last - first
    found = np.repeat(first - np.cumsum(shared) + shared, shared) + np.arange(shared.sum())
    other = np.repeat(np.repeat(np.arange(len(edges) - 1), np.diff(edges)), shared)
    n = len(bounds) - 1
    return np.bincount(other * n + owner[found], minlength=(len(edges) - 1) * n).reshape(-1, n)


def _outsider_links(compared: DataFrame, groups: DataFrame, texts: DataFrame, width: int,
                    percent: int) -> DataFrame:
    """Links ``(a, b)`` of documents that aren't connected with a center they
    met, to others that met it."""
    placed = compared.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left") \
        .select(F.col("b").alias("center"), F.col("a").alias("id"),
                (F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).alias("outside"))
    cells = placed.groupBy("center").agg(F.count("*").alias("met"), F.count_if("outside").alias("outsiders")) \
        .where("met > 1 and outsiders > 0") \
        .select("center", F.ceil(F.col("outsiders") / OUTSIDERS).alias("slices"))
    placed = placed.join(cells, "center")
    rows = placed.where("outside").select(
        "center", "id", F.expr("pmod(xxhash64(id), slices)").alias("slice"), F.lit(False).alias("passing")).union(
        placed.select("center", "id", F.explode(F.expr("sequence(0L, slices - 1)")), F.lit(True)))

    def meet(batches):
        cell, members, ids, home = None, [], None, None
        for batch in batches:
            center, part, passing = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            edges = np.flatnonzero((center[1:] != center[:-1]) | (part[1:] != part[:-1])
                                   | (passing[1:] != passing[:-1])) + 1
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
                if (center[start], part[start]) != cell:
                    cell, members, home = (center[start], part[start]), [], None
                if not passing[start]:
                    members.append(batch[start:end])
                    continue
                if not members:
                    continue  # a slice that no outsider fell into
                if home is None:
                    own = pa.concat_batches(members)
                    ids, home = own.column(3).to_numpy(), shingle_sets(own.column(4), width)
                sizes = np.diff(home[1])
                for at in range(start, end, 50):
                    others = batch[at:min(at + 50, end)]
                    sets = shingle_sets(others.column(4), width)
                    both = _overlaps(home, sets)
                    either = np.diff(sets[1])[:, None] + sizes - both
                    i, j = np.nonzero(100 * both >= percent * either)
                    a, b = smallest_reachable(others.column(3).to_numpy()[i], ids[j])
                    new = a != b
                    yield pa.RecordBatch.from_arrays([pa.array(a[new]), pa.array(b[new])], names=["a", "b"])

    return rows.join(texts, "id").select("center", "slice", "passing", "id", "text") \
        .repartition("center", "slice").sortWithinPartitions("center", "slice", "passing") \
        .mapInArrow(meet, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles overlap by at
    least ``percent`` of their union, directly or through others.

    A-Z are lower-cased, words are split at ASCII white space, and a text of
    fewer words is one shingle. Returns ``doc_id, n_shingles, component_id``
    (smallest id of the group) and ``kept`` (whether it is that id), a row for
    each row. Texts without words, null ones too, belong to no group but their
    own. Ids should be unique: rows that repeat one share its group.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(docs[id_column].cast("bigint").alias("id"),
                        docs[text_column].cast("string").alias("text"))
    signed = stored(_signatures(texts, width), "signatures")
    classes = signed.where("same is not null and id is not null") \
        .groupBy("same").agg(F.min("id").alias("first"))
    copies = signed.join(classes, "same").select(F.col("id").alias("a"), F.col("first").alias("b"))

    firsts = signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    members = firsts.select("id", F.explode("bands").alias("bucket")).distinct()
    buckets = members.groupBy("bucket").agg(F.min("id").alias("center"), F.count("*").alias("size")) \
        .where("size > 1")
    members = stored(members.join(buckets, "bucket"), "members")
    needed = members.select("id").distinct()
    texts = stored(texts.join(needed, "id", "left_semi").dropDuplicates(["id"]), "texts")

    stars = members.where("id <> center").select(F.col("id").alias("a"), F.col("center").alias("b")).distinct()
    compared = stored(_compared(stars, texts, width, percent), "compared")
    links = compared.where("linked").select("a", "b")
    more = stored(_outsider_links(compared, connected_components(links), texts, width, percent), "more_links")

    groups = connected_components(links.union(more).union(copies))
    return signed.join(groups, "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"))
