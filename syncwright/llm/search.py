"""Ranked lexical search over a length-stratified index.

A term's share in a score depends on a document only through its frequency
there and the document's length normaliser. The index is made of blocks of
documents. In each, documents with equal normalisers form a stratum, and a
term's postings are sorted by stratum and frequency, so that a share is worked
out once for all postings with the same frequency. The highest frequencies
bound what a stratum can score for a query: strata are visited from the
highest bound on, until no other can enter the best documents.

Blocks are searched where they lie. Only each task's best documents are
shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from syncwright.session import run_dir

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: What each byte of a text becomes before it is split at spaces.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: Characters of queries that are searched in one pass over the index.
QUERY_CHARS = 1 << 24
#: Documents that the first visits of a block cover; later visits double.
FIRST_VISIT = 256
#: Spark reads a row group of arrays at once, and Parquet writers look at the size of
#: one only after 100 rows. Blocks are large rows, so few may share a group.
FEW_BLOCKS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}
BLOCKS = """ids array<bigint>, strata array<bigint>, starts array<int>,
    terms array<string>, ends array<int>, places array<int>, counts array<int>"""
FOUND = "item bigint, doc_id bigint, score bigint"


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The terms of all texts, A-Z lower-cased, and the text that each is from."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    _, offsets, data = texts.buffers()
    data = b"" if data is None else data.to_pybytes().translate(TERM_BYTES)
    spaced = pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(data), offset=texts.offset)
    parts = pc.split_pattern(spaced, " ")
    terms, owners = parts.flatten(), pc.list_parent_indices(parts)
    filled = pc.not_equal(pc.binary_length(terms), 0)
    return owners.filter(filled).to_numpy(zero_copy_only=False), terms.filter(filled).dictionary_encode()


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


@dataclass
class Index:
    """Blocks of postings, and the documents and terms that they hold in all."""

    blocks: DataFrame
    n_docs: int
    n_terms: int


def index_documents(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> Index:
    """Index every document with at least one term, written to the shared folder.

    Null texts have no terms. Rows without an id are left out; rows that repeat
    one are documents of their own.
    """
    docs = docs.select(docs[id_column].cast("bigint").alias("id"), docs[text_column].cast("string").alias("text")) \
        .where("id is not null")
    size = F.regexp_count("text", F.lit(TERM))
    n_docs, n_terms = docs.select(size.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def build(batches):
        for batch in batches:
            owner, terms = split_terms(batch.column(1))
            sizes = np.bincount(owner, minlength=len(batch)).astype(np.int64)
            strata = 75 + 25 * sizes * n_docs // max(n_terms, 1)
            order = np.argsort(strata, kind="stable")
            order = order[sizes[order] > 0]
            place = np.empty(len(batch), np.int64)
            place[order] = np.arange(len(order))
            strata = strata[order]
            starts = _heads(strata) if len(strata) else np.empty(0, np.int64)
            stratum = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(strata))))
            # One posting per term and document, with the term's count there.
            posting = terms.indices.to_numpy().astype(np.int64) * len(batch) + place[owner]
            posting, counts = np.unique(posting, return_counts=True)
            term, places = np.divmod(posting, len(batch))
            by_count = np.lexsort((counts, stratum[places], term))
            yield pa.RecordBatch.from_arrays([
                pa.array([column], kind) for column, kind in (
                    (batch.column(0).take(pa.array(order)), pa.list_(pa.int64())), (strata[starts], pa.list_(pa.int64())),
                    (starts, pa.list_(pa.int32())), (terms.dictionary, pa.list_(pa.string())),
                    (np.cumsum(np.bincount(term, minlength=len(terms.dictionary))), pa.list_(pa.int32())),
                    (places[by_count], pa.list_(pa.int32())), (counts[by_count], pa.list_(pa.int32())))],
                names=["ids", "strata", "starts", "terms", "ends", "places", "counts"])

    path = f"{run_dir(docs.sparkSession, 'search_index')}/blocks"
    docs.mapInArrow(build, BLOCKS).write.options(**FEW_BLOCKS).parquet(path)
    return Index(docs.sparkSession.read.parquet(path), n_docs, n_terms)


@dataclass
class Queries:
    """Some queries as term numbers and how often each holds them."""

    vocabulary: pa.Array
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    weights: np.ndarray | None = None


def _query_parts(items: DataFrame, item_column: str, text_column: str) -> Iterator[tuple[list, list]]:
    """Ids and texts of the queries, some at a time."""
    ids, texts, chars = [], [], 0
    for item, text in items.select(item_column, F.col(text_column).cast("string")).toLocalIterator():
        ids.append(item)
        texts.append(text)
        chars += len(text or "")
        if chars >= QUERY_CHARS:
            yield ids, texts
            ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


def _weighted(index: Index, texts: list[str | None]) -> Queries:
    """The queries with the weight of each of their terms in the index."""
    owner, terms = split_terms(pa.array(texts, pa.string()))
    found = [Counter(terms.indices.to_numpy()[a:b].tolist()) for a, b in
             zip(np.searchsorted(owner, range(len(texts))), np.searchsorted(owner, range(len(texts)), "right"))]
    queries = Queries(terms.dictionary, [np.array(list(c), np.int64) for c in found],
                      [np.array(list(c.values()), np.int64) for c in found])
    shared = index.blocks.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def document_counts(batches):
        for batch in batches:
            for terms, ends in zip(batch.column(0), batch.column(1)):
                term = pc.index_in(terms.values, shared.value)
                n = pa.array(np.diff(ends.values.to_numpy(), prepend=0), pa.int64())
                yield pa.RecordBatch.from_arrays([term.filter(term.is_valid()), n.filter(term.is_valid())], names=["term", "n"])

    held = index.blocks.select("terms", "ends").mapInArrow(document_counts, "term int, n bigint") \
        .groupBy("term").agg(F.sum("n")).collect()  # at most the queries' vocabulary
    queries.weights = np.zeros(len(queries.vocabulary), np.int64)
    for term, n in held:
        queries.weights[term] = math.floor(1000 * math.log((2 * index.n_docs + 2) / (2 * n + 1)))
    return queries


class Block:
    """One block of the index, reduced to the terms of some queries."""

    def __init__(self, row: dict, queries: Queries):
        self.ids, self.starts, strata, ends, places, counts = (
            row[name].values.to_numpy() for name in ("ids", "starts", "strata", "ends", "places", "counts"))
        self.sizes = np.diff(self.starts, append=len(self.ids))
        # The block's number of each query term; the last one stands for none.
        term = pc.index_in(queries.vocabulary, row["terms"].values)
        known = np.flatnonzero(term.is_valid().to_numpy(zero_copy_only=False))
        self.row_of = np.full(len(queries.vocabulary), len(known))
        self.row_of[known] = np.arange(len(known))
        last = ends[term.drop_null().to_numpy()].astype(np.int64)
        first = np.append(0, ends)[term.drop_null().to_numpy()].astype(np.int64)
        taken = _ranges(first, last - first)
        self.places, counts = places[taken], counts[taken].astype(np.int64)
        row_at = np.repeat(np.arange(len(known)), last - first)
        stratum = np.searchsorted(self.starts, self.places, "right") - 1
        # A share is worked out once for each frequency of a term in a stratum.
        self.shares = np.empty(0, np.int64)
        self.first = np.zeros((len(known) + 1, len(strata)), np.int64)
        self.held, self.most = np.zeros_like(self.first), np.zeros_like(self.first)
        if len(taken):
            heads = _heads(row_at, stratum, counts)
            tf = counts[heads]
            share = 1_000_000_000 * tf // (1000 * tf + 12 * strata[stratum[heads]])
            self.shares = np.repeat(share, np.diff(heads, append=len(taken)))
            cells = _heads(row_at, stratum)
            at, held = (row_at[cells], stratum[cells]), np.diff(cells, append=len(taken))
            self.first[at], self.held[at] = cells, held
            self.most[at] = self.shares[cells + held - 1]  # frequencies rise within a stratum

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray,
             ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the documents found before and those of this block."""
        rows = self.row_of[terms]
        bounds = weights @ self.most[rows]
        order = np.argsort(-bounds, kind="stable")
        bounds, reached = bounds[order], np.cumsum(self.sizes[order])
        at, step = 0, FIRST_VISIT
        while at < len(order) and bounds[at] >= max(1, scores[-1] if len(scores) == k else 1):
            end = max(at + 1, int(np.searchsorted(reached, step, "right")))
            cells = rows[:, None], order[None, at:end]
            held = self.held[cells]
            taken = _ranges(self.first[cells].ravel(), held.ravel())
            total = np.zeros(len(self.ids), np.int64)
            np.add.at(total, self.places[taken], self.shares[taken] * np.repeat(weights, held.sum(axis=1)))
            found = np.flatnonzero(total >= max(1, scores[-1] if len(scores) == k else 1))
            scores, ids = np.concatenate([scores, total[found]]), np.concatenate([ids, self.ids[found]])
            first = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[first], ids[first]
            at, step = end, 2 * max(step, int(reached[end - 1]))
        return scores, ids


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``sizes`` of them, end to end."""
    ends = np.cumsum(sizes)
    return np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def search(index: Index, items: DataFrame, *, k: int = 20, item_column: str = "item_id",
           text_column: str = "text") -> DataFrame:
    """The ``k`` documents of the index that score highest for each item's text.

    A term that n of N documents hold weighs ``floor(1000 ln((2N + 2) / (2n + 1)))``.
    It adds its weight times ``10^9 tf div (1000 tf + 12 m)`` for each time that
    the item names it, where tf counts it in the document and m is 75 plus 25
    times the document's length over the average. Equal scores are ordered by
    id. Returns ``item_id, rank`` (from 1), ``doc_id, score``; items without a
    scoring document have no row, and items that repeat an id are ranked apart.
    """
    spark = items.sparkSession
    folder, numbered = run_dir(spark, "search"), 0
    names = StructType([StructField("item", LongType()), StructField("item_id", items.schema[item_column].dataType)])
    spark.createDataFrame([], names).write.parquet(f"{folder}/items")
    spark.createDataFrame([], f"{FOUND}, part int").write.parquet(f"{folder}/found")
    for ids, texts in _query_parts(items, item_column, text_column):
        shared = spark.sparkContext.broadcast(_weighted(index, texts))

        def visit(batches, start=numbered, shared=shared):
            queries = shared.value
            best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.terms)
            for batch in batches:
                for i in range(len(batch)):
                    block = Block({name: batch.column(name)[i] for name in batch.schema.names}, queries)
                    for q, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats)):
                        if len(terms):
                            best[q] = block.best(terms, repeats * queries.weights[terms], k, *best[q])
            n = [len(scores) for scores, _ in best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(start, start + len(best)), n)),
                 pa.array(np.concatenate([ids for _, ids in best])),
                 pa.array(np.concatenate([scores for scores, _ in best]))], names=["item", "doc_id", "score"])

        index.blocks.mapInArrow(visit, FOUND).withColumn("part", F.spark_partition_id() % 1024) \
            .write.mode("append").parquet(f"{folder}/found")
        spark.createDataFrame(list(enumerate(ids, numbered)), names).write.mode("append").parquet(f"{folder}/items")
        numbered += len(ids)
    found = spark.read.parquet(f"{folder}/found")
    for group in (["item", "part"], ["item"]):  # no task gets the finds of all tasks
        best = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.join(spark.read.parquet(f"{folder}/items"), "item").select("item_id", "rank", "doc_id", "score")
