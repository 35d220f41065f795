"""The stages of the corpus pipeline on made-up documents."""

import random

import pytest

import corpus_pipeline
from syncwright.llm import tokenfile

SHARED = "This made-up line is long enough and stands in more than five of the documents."


@pytest.fixture(scope="module")
def docs(spark):
    words = random.Random(1)

    def text(n):
        return " ".join("".join(words.choices("abcdefghij", k=words.randint(3, 7))) for _ in range(n))

    texts = [f"{text(60)}\n{SHARED}" for _ in range(8)] + [None, "", "too short", "again and again " * 30]
    copied = text(80)
    rows = list(enumerate(texts)) + [(20, copied), (21, copied + " end"), (0, texts[0])]
    return spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id bigint, text string, lang string, source string")


def test_stages_take_effect_without_optional_columns(spark, docs):
    good = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert good.columns == docs.columns
    assert sorted(r.doc_id for r in good.collect()) == [0, 0, *range(1, 8), 20, 21]
    shorter = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert shorter.columns == docs.columns
    texts = {r.doc_id: r.text for r in shorter.collect()}
    assert [i for i, t in texts.items() if SHARED in (t or "")] == [7]
    assert texts[8] is None and texts[9] == ""
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in single.collect()) == [*range(12), 20]
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in docs.collect()}
    assert {r.doc_tokens for r in pieces if r.doc_id in (8, 9)} == {1}


def test_whole_run(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {*range(8), 20}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0


def test_shard_paths_may_use_spark_names_of_stores():
    store, path = tokenfile._filesystem("s3a://bucket/shards/0?region=us-east-1")
    assert (store.type_name, path) == ("s3", "bucket/shards/0")
