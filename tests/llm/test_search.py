"""Lexical search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from syncwright.llm import search

TERM = re.compile(search.TERM)
WORDS = [f"w{i}" for i in range(40)] + ["É", "ß", "漢字"]


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def by_scoring_all(texts, items, k):
    held = [(i, terms(t)) for i, t in texts if i is not None]
    held = [(i, c) for i, c in held if c]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in df.items()}
    found = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n // length
            score = sum(r * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, r in terms(text).items() if t in c)
            scores += [(-score, i)] if score else []
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("query_chars", [1 << 24, 30])
def test_best_documents_equal_scoring_all(spark, docs, texts, monkeypatch, query_chars):
    monkeypatch.setattr(search, "QUERY_CHARS", query_chars)
    monkeypatch.setattr(search, "FIRST_VISIT", 8)
    random_words = random.Random(3)
    rows = list(texts.items()) + [
        (1000 + i % 390, " ".join(random_words.choices(WORDS, range(len(WORDS), 0, -1), k=1 + i % 60))) for i in range(400)]
    rows.append((None, "w1 w2"))
    items = [(7, "W1 w1, w40 É"), (7, "same words"), (8, None), (9, "nowhere"), (10, "w3-w3\tw5 漢字 w39 ß"), (None, "copy word3")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    index = search.index_documents(frame)
    got = search.search(index, spark.createDataFrame(items, "item_id int, text string"), k=15)
    expected = by_scoring_all(rows, items, 15)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "word1")], "item_id bigint, text string")
    assert search.search(search.index_documents(docs.where("false")), items).count() == 0
    assert search.search(search.index_documents(docs), items.where("false")).count() == 0
    assert search.search(search.index_documents(docs), items).count() > 0


def test_blocks_are_stored_a_few_at_a_time(spark, monkeypatch):
    monkeypatch.setitem(search.FEW_BLOCKS, "parquet.block.size", 1 << 20)
    # Made-up documents of 30,000 different words each, one block for each document.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        docs = spark.range(48).coalesce(1).selectExpr(
            "id as doc_id", "concat_ws(' ', transform(sequence(1, 30000), i -> concat('term', id * 30000 + i))) as text")
        files = [f.removeprefix("file:") for f in search.index_documents(docs).blocks.inputFiles()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    groups = [m.row_group(i) for m in map(pq.read_metadata, files) for i in range(m.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 48
    assert max(g.num_rows for g in groups) < 48
