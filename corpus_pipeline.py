"""From raw documents to training sequences, in four stages.

``run(spark, folder)`` applies :data:`STAGES` to ``folder/documents.parquet``.
Each stage takes ``(spark, docs, folder)`` and returns a table, which is
written as Parquet and read again as the next stage's input, so a lost
executor never sets a run back by more than one stage. All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm import lines, minhash, packing, quality
from syncwright.llm.jobs import job
from syncwright.session import run_dir


@job
def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, which null and empty texts don't."""
    verdict = lines.free_name(docs, "quality")
    return quality.with_quality(docs, verdict).where(F.col(verdict)["kept"]).drop(verdict)


@job
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long lines they share with others.

    A column ``n_chars`` follows the text; null and empty texts stay as they are.
    """
    before, lost = lines.free_name(docs, "lines_before"), lines.free_name(docs, "lines_lost")
    shorter = lines.drop_shared_lines(docs, counts=(before, lost))
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.when(F.col(lost) > 0, F.length("text")).otherwise(F.col("n_chars")))
    return shorter.select(*docs.columns)


def _keyed(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """One row per id and text, with a column ``key`` that no two of them share.

    The key is the id. Where texts share an id, one has it and the others get a
    hash from 2**62 on, so that documents with usual ids come first.
    """
    path = f"{run_dir(spark, 'repeated_ids')}/ids"
    text_hash, shown = F.xxhash64("text"), lines.free_name(docs, "shown")
    docs.groupBy("doc_id").agg(F.count("*").alias("n"), F.min(text_hash).alias(shown)) \
        .where("n > 1 and doc_id is not null").select("doc_id", shown).write.parquet(path)
    ids, own = spark.read.parquet(path), F.col("doc_id").cast("bigint")
    if ids.isEmpty():
        return docs.withColumn(key, own)
    hashed = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    again = docs.join(ids, "doc_id").dropDuplicates(["doc_id", "text"]) \
        .withColumn(key, F.when(text_hash == F.col(shown), own).otherwise(hashed)).drop(shown)
    return docs.join(ids, "doc_id", "left_anti").withColumn(key, own).unionByName(again)


@job
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group that shares most five-word shingles.

    Rows that repeat an id and its text are one document, rows that share an id
    but not the text are several.
    """
    key = lines.free_name(docs, "key")
    keyed = _keyed(spark, docs, key)
    repeated = minhash.near_duplicates(keyed, id_column=key).where("not kept").select(F.col("doc_id").alias(key))
    return keyed.join(repeated, key, "left_anti").select(*docs.columns)


@job
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in training sequences; null and empty texts give
    their end token alone."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=1)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the result of the last."""
    work, docs = run_dir(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
