"""The text operators applied to a folder of Parquet tables.

Each job takes ``(spark, root)``, where ``root`` holds ``{table}.parquet``, and
returns a small table of counts and digests per row, which tells whether two
runs, machines or versions treated every text alike. Tokenizer files are taken
from ``tokenizers``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright import session
from syncwright.llm import (
    alignment,
    bytepairs,
    counts,
    lines,
    minhash,
    mixing,
    packing,
    quality,
    search,
    tokenfile,
    vectors,
)

#: How the byte-level rank files split a text before merging.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Weights of the sources in the mix, in turn.
SOURCE_WEIGHTS = (5, 2, 1)


def job(fn):
    """Apply the session settings; whole texts travel to Python in small batches."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        session.configure(spark)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        return fn(spark, *args, **kwargs)

    return run


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@job
def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                                    _tokenizer(tokenizers, "word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


@job
def stored_token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token ids, written to shard files and read back."""
    manifest = tokenfile.write_token_shards(
        spark.read.parquet(f"{root}/documents.parquet"), _tokenizer(tokenizers, "word_bpe_49k.json"),
        session.run_dir(spark, "token_shards"), end_id=2)
    return tokenfile.read_token_shards(manifest).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


@job
def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_quality(spark.read.parquet(f"{root}/documents.parquet"))


@job
def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Size of every document, and whether it exceeds a context of ``limit`` tokens."""
    counted = counts.count_tokens(spark.read.parquet(f"{root}/documents.parquet"),
                                  _tokenizer(tokenizers, "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


@job
def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text they decode to."""
    ranks = _tokenizer(tokenizers, "byte_bpe_50k.tiktoken")
    encoded = bytepairs.encode_texts(spark.read.parquet(f"{root}/documents.parquet"), ranks,
                                     BYTE_LEVEL_PATTERN, decoded=True)
    return encoded.select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


@job
def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that every document loses to shared passages, and what it keeps."""
    kept = lines.drop_shared_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


@job
def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return vectors.near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


@job
def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return minhash.near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=2)


@job
def best_documents_per_item(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that are lexically closest to each benchmark item."""
    index = search.index_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return search.search(index, spark.read.parquet(f"{root}/benchmark.parquet"))


@job
def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a word-piece vocabulary cut each document, and how
    usual the links between their tokens are."""
    aligned = alignment.align_tokenizers(
        spark.read.parquet(f"{root}/documents.parquet"), _tokenizer(tokenizers, "byte_bpe_50k.json"),
        _tokenizer(tokenizers, "piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


@job
def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document gives to a mix of as many words as there are,
    where the sources, in order, weigh 5, 2, 1, 5, 2, 1 and so on."""
    path = f"{session.run_dir(spark, 'document_sizes')}/sizes"
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", words.alias("size")).write.parquet(path)
    docs = spark.read.parquet(path)
    sources = docs.select("source").distinct().withColumn("all", F.lit("all"))
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (F.col("position") % len(SOURCE_WEIGHTS) + 1).cast("int"))
    weights = mixing.positions(sources, "all", [F.asc_nulls_last("source")]).select("source", weight.alias("weight"))
    return mixing.mix_sources(docs, weights).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
