"""Source mixing against its definition, on made-up document sizes."""

import random

import pytest
from pyspark.sql import functions as F

from syncwright.llm.mixing import emitted, mix_sources, positions, with_targets

SIZES = random.Random(5)
#: Made-up documents; one source holds most, one is null, one is empty of words.
ROWS = [(i, "hot", SIZES.randint(0, 300), "x") for i in range(600)] \
    + [(600 + i, ["a", "b", None][i % 3], SIZES.randint(1, 90), "x") for i in range(150)] \
    + [(750, "none", 0, "x"), (751, "none", None, "x"), (1, "hot", 40, "x"), (1, "hot", 40, "x")]
WEIGHTS = [("hot", 1.0), ("a", 5.0), ("b", 2.0), (None, 2.0), ("none", 7.0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id bigint, source string, size bigint, copies string").repartition(4)


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(WEIGHTS, "source string, weight double")


def expected_targets():
    sizes = {s: sum(r[2] or 0 for r in ROWS if r[1] == s) for s, _ in WEIGHTS}
    targets, left, opened = {}, float(sum(sizes.values())), dict(WEIGHTS)
    while opened:
        level = left / sum(opened.values())
        full = [s for s in opened if opened[s] * level >= 3 * sizes[s]]
        for s in full or list(opened):
            targets[s] = 3.0 * sizes[s] if full else opened[s] * level
            left -= targets[s]
            del opened[s]
    return sizes, targets


def test_sources_reach_their_targets(docs, weights):
    sizes, targets = expected_targets()
    mixed = mix_sources(docs, weights)
    assert mixed.columns == ["doc_id", "source", "size", "source_size", "target", "copies"]
    rows = mixed.collect()
    assert sorted(r[0] for r in rows) == sorted(r[0] for r in ROWS)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(target)
        rate = target / sizes[source] if sizes[source] else 0
        assert {r.copies for r in own} <= {int(rate), -int(-rate // 1)}
        taken = sum(r.copies * (r.size or 0) for r in own)
        assert abs(taken - target) <= max(r.size or 0 for r in own)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert sorted(map(str, mix_sources(docs.repartition(7), weights).collect())) == sorted(map(str, rows))
    assert emitted(mixed).count() == sum(r.copies for r in rows)


def test_positions_equal_a_single_sort(docs):
    placed = positions(docs.where("source is not null"), "source", ["size", "doc_id"]).collect()
    for source in ("hot", "a", "b", "none"):
        own = sorted((r for r in placed if r.source == source), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(len(own)))
        keys = [(r.size if r.size is not None else -1, r.doc_id) for r in own]
        assert keys == sorted(keys)


def test_mix_of_odd_tables(spark, docs, weights):
    assert mix_sources(docs.where("false"), weights).count() == 0
    unweighted = mix_sources(docs, weights.where("false"))
    assert unweighted.agg(F.sum("copies"), F.max("target")).first() == (0, 0.0)
    sources = spark.createDataFrame([(10, 1.0), (10, -1.0), (10, None), (0, 1.0)], "source_size bigint, weight double")
    assert [r.target for r in with_targets(sources, share=0.5).collect()] == [15.0, 0.0, 0.0, 0.0]
