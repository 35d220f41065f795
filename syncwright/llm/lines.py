"""Removal of long lines that many documents share.

Two Bloom filters over line keys, "seen" and "seen again", are built in one
pass over the texts and merged across tasks: a bit set by two parts is set in
the second filter too. Lines that the second filter doesn't hold occur once
and stay where they are; only digests of the others are shuffled, to count
their documents exactly and to choose the one that keeps the line.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from syncwright.session import run_dir

SPACE = " \t\n\v\f\r"
#: Bits of one row of a filter while the tasks' filters are merged.
CHUNK_BITS = 1 << 20
#: Largest filter (16 MB). Over corpora that fill it more lines are suspected and
#: their digests shuffled; none is missed.
MOST_BITS = 1 << 27


def line_keys(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, pa.Array]:
    """Keys of all lines of at least ``min_chars``, with the row each is from.

    A key is the line without white space at its ends and with A-Z lower-cased.
    """
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), SPACE))
    rows = pc.list_parent_indices(lines)
    long = pc.greater_equal(pc.utf8_length(keys), min_chars)
    return rows.filter(long).to_numpy(zero_copy_only=False), keys.filter(long)


def _places(rows: np.ndarray, keys: pa.Array, n_bits: int) -> np.ndarray:
    """The two filter bits of each key; a key that a row repeats comes once."""
    hashes = pd.util.hash_array(keys.to_numpy(zero_copy_only=False), categorize=False)
    hashes = pd.DataFrame({"row": rows, "hash": hashes}).drop_duplicates()["hash"].to_numpy()
    mask = np.uint64(n_bits - 1)
    return np.stack([hashes & mask, (hashes >> np.uint64(32)) & mask]).astype(np.int64)


def _pack(bits: np.ndarray) -> bytes:
    return zstandard.compress(np.packbits(bits).tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zstandard.decompress(packed), np.uint8)).view(bool)


def seen_again(docs: DataFrame, text_column: str, min_chars: int) -> np.ndarray:
    """The filter of line keys that more than one text may hold, as booleans.

    Its size follows the text volume up to ``MOST_BITS``.
    """
    chars = docs.agg(F.sum(F.length(text_column))).first()[0] or 0
    n_bits = CHUNK_BITS
    while n_bits < min(MOST_BITS, 8 * chars // min_chars):
        n_bits *= 2

    def build(batches):
        once, again = np.zeros(n_bits, bool), np.zeros(n_bits, bool)
        for batch in batches:
            places = _places(*line_keys(batch.column(0), min_chars), n_bits)
            met = once[places].all(axis=0) | pd.DataFrame(places.T).duplicated().to_numpy()
            again[places[:, met]] = True
            once[places] = True
        for chunk in range(n_bits // CHUNK_BITS):
            part = slice(chunk * CHUNK_BITS, (chunk + 1) * CHUNK_BITS)
            if once[part].any():
                yield pa.RecordBatch.from_pydict(
                    {"chunk": [chunk], "once": [_pack(once[part])], "again": [_pack(again[part])]})

    def merge(batches):
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for chunk, *bits in zip(*(c.to_pylist() for c in batch.columns)):
                once, again = map(_unpack, bits)
                seen, more = held.get(chunk, (np.zeros_like(once), np.zeros_like(again)))
                held[chunk] = seen | once, more | again | (seen & once)
        for chunk, (_, again) in held.items():
            yield pa.RecordBatch.from_pydict({"chunk": [chunk], "again": [_pack(again)]})

    parts = docs.select(docs[text_column].cast("string")) \
        .mapInArrow(build, "chunk bigint, once binary, again binary")
    merged = parts.repartition(n_bits // CHUNK_BITS, "chunk") \
        .mapInArrow(merge, "chunk bigint, again binary")
    found = np.zeros(n_bits, bool)
    for chunk, again in merged.collect():  # at most MOST_BITS in all
        found[chunk * CHUNK_BITS:(chunk + 1) * CHUNK_BITS] = _unpack(again)
    return found


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def shared_lines(docs: DataFrame, *, min_chars: int, min_docs: int, id_column: str,
                 text_column: str) -> DataFrame:
    """For each document the digests of the line keys that it has to give up:
    keys in at least ``min_docs`` documents, but for the largest id's."""
    spark = docs.sparkSession
    repeated = spark.sparkContext.broadcast(np.packbits(seen_again(docs, text_column, min_chars)))

    def suspects(batches):
        bits = np.unpackbits(repeated.value).view(bool)
        for batch in batches:
            ids, texts = batch.columns
            rows, keys = line_keys(texts, min_chars)
            hashes = pd.util.hash_array(keys.to_numpy(zero_copy_only=False), categorize=False)
            mask = np.uint64(len(bits) - 1)
            again = bits[hashes & mask] & bits[(hashes >> np.uint64(32)) & mask]
            found = {(row, _digest(key.encode()))
                     for row, key in zip(rows[again].tolist(), keys.filter(pa.array(again)).to_pylist())}
            rows, digests = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_pydict({
                "id": ids.take(pa.array(rows, pa.int64())), "line": pa.array(digests, pa.binary())})

    found = docs.select(docs[id_column].cast("bigint"), docs[text_column].cast("string")) \
        .where(docs[id_column].isNotNull()).mapInArrow(suspects, "id bigint, line binary")
    folder = run_dir(spark, "shared_lines")
    found.write.parquet(f"{folder}/suspects")
    found = spark.read.parquet(f"{folder}/suspects")
    shared = found.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper")) \
        .where(F.col("n_docs") >= min_docs)
    # Joined straight from its aggregation, a line that very many documents hold
    # would stay in one task; read from a table, adaptive execution can split it.
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    return found.join(shared, "line").where("id < keeper") \
        .groupBy("id").agg(F.collect_set("line").alias("lines"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name


def drop_shared_lines(docs: DataFrame, *, min_chars: int = 40, min_docs: int = 5,
                      id_column: str = "doc_id", text_column: str = "text",
                      counts: tuple[str, str] = ("n_lines", "n_dropped")) -> DataFrame:
    """Texts without the long lines that at least ``min_docs`` documents share.

    Lines are compared without white space at their ends and without the case
    of A-Z. A shared line stays in the largest id that holds it and goes, with
    its repeats, from all others; the remaining lines are joined by line feeds.
    Returns the columns of ``docs`` with the text rewritten, and two ``counts``:
    lines before, and lines dropped; they replace columns of those names. A
    null text stays null and counts as one empty line. Each row counts as a
    document; rows without an id lose nothing and aren't counted.
    """
    lost = shared_lines(docs, min_chars=min_chars, min_docs=min_docs,
                        id_column=id_column, text_column=text_column)
    key, lines = free_name(docs, "line_owner"), free_name(docs, "lost_lines")
    joined = docs.join(lost.toDF(key, lines), docs[id_column] == F.col(key), "left").drop(key)
    names = [c for c in docs.columns if c not in counts]
    schema = docs.select(*names).schema.add(counts[0], LongType()).add(counts[1], LongType())

    def rewrite(batches):
        for batch in batches:
            at = names.index(text_column)
            texts, n_lines, n_dropped = [], [], []
            for text, gone in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist()):
                before = after = (text or "").split("\n")
                if gone:
                    gone = set(gone)
                    after = [x for x in before if len(k := x.strip(SPACE)) < min_chars
                             or _digest(k.encode().lower()) not in gone]
                    text = "\n".join(after)
                texts.append(text)
                n_lines.append(len(before))
                n_dropped.append(len(before) - len(after))
            columns = batch.columns[:len(names)]
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.record_batch(columns + [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                  names=names + list(counts))

    return joined.select(*names, lines).mapInArrow(rewrite, schema)
