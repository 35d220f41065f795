"""Line dedup, near documents and near vectors against brute force."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from syncwright.llm import lines, minhash, vectors

SPACE = " \t\n\v\f\r"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def groups(ids, links):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_shared_lines_stay_in_one_document(docs, texts):
    owners = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            owners[lowered(line).strip(SPACE)].add(i)

    def lost(i, line):
        key = lowered(line).strip(SPACE)
        return len(key) >= 40 and len(owners[key]) >= 4 and i != max(owners[key])

    shorter = lines.drop_shared_lines(docs, min_docs=4)
    assert shorter.columns == [*docs.columns, "n_lines", "n_dropped"]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in shorter.collect()}
    for i, text in texts.items():
        before = (text or "").split("\n")
        after = [line for line in before if not lost(i, line)]
        kept = None if text is None else "\n".join(after)
        assert got[i] == (kept, len(before), len(before) - len(after))
    assert sum(dropped for _, _, dropped in got.values()) == 5
    assert lines.drop_shared_lines(docs.where("false")).count() == 0


@pytest.mark.parametrize("width", [2, 5])
def test_near_documents_equal_all_pairs(spark, docs, texts, width):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", lowered(t)) for i, t in texts.items()}
    sets = {i: {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
            for i, w in words.items()}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = groups(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in minhash.near_duplicates(docs, width=width).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_outsiders_of_a_center_find_each_other(spark):
    """Made-up chains: neighbours share most words, the ends don't."""
    base = [f"w{i}" for i in range(400)]
    rows = [(n, " ".join(base[12 * n:12 * n + 120])) for n in range(24)]
    got = {r.doc_id: r.component_id
           for r in minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), width=2).collect()}
    assert set(got.values()) == {0}


def test_near_documents_of_an_empty_table(docs):
    assert minhash.near_duplicates(docs.where("false")).count() == 0


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 100)
    monkeypatch.setattr(vectors, "SLICE", 40 * 8 * 8)
    monkeypatch.setattr(vectors, "PASSING", 2)
    random = np.random.default_rng(7)
    centers = random.normal(size=(30, 8))
    table = [(i, (centers[i % 30] + random.normal(scale=0.25, size=8)).tolist()) for i in range(400)]
    table += [(400, table[0][1]), (401, table[0][1]), (402, None), (403, []), (404, [0.0] * 8), (405, [None] * 8),
              (406, [float("nan")] * 8), (407, [1e200] + [0.0] * 7), (408, [1e-200] + [0.0] * 7), (409, [1.0])]
    good = {i: np.array(v) / np.abs(v).max() for i, v in table
            if v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, b in combinations(good, 2) if len(good[a]) == len(good[b])
             and good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= 0.9]
    group, degree = groups([i for i, _ in table], links), Counter(i for link in links for i in link)
    frame = spark.createDataFrame(table, "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(frame).collect()}
    assert got == {i: (degree[i], group[i], group[i] == i) for i, _ in table}
    assert vectors.near_vectors(frame.where("false")).count() == 0
    nameless = frame.where("vec_id in (1, 400)").selectExpr("nullif(vec_id, 400) as vec_id", "embedding")
    nameless = nameless.union(nameless.where("vec_id is null"))
    assert sorted(vectors.near_vectors(nameless).collect(), key=str) == [(1, 0, 1, True), *[(None, 0, None, True)] * 2]


def test_pipeline_tells_documents_with_one_id_apart(spark):
    def text(word):  # made-up words
        return " ".join(f"{word}{i}" for i in range(60))

    rows = [(1, text("a")), (1, text("a")), (2, text("a")), (2, text("b")), (3, text("c")), (4, text("b")), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text or "")[:1] for r in kept) == ["", "a", "b", "c"]
    unique = docs.where("doc_id in (3, 4)")
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, unique, "").count() == 2
