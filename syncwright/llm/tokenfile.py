"""Token-id shards as wavelet matrices: one compressed file per shard that
answers questions about its tokens without being unpacked.

The tokens of a shard are numbered densely and stored bit by bit. Each plane
holds one bit of every token, highest first; after a plane the tokens are
reordered, those with a 0 before those with a 1, keeping their order. Counts
of ones before every block make ``rank`` a look into one block per plane, which
is what token access, counting and finding occurrences need.

A shard file holds, in this order: the magic ``WMX1``, the header's length
(little-endian unsigned 32-bit), the header (JSON), and zstd-compressed
sections: document ids, document bounds, the different tokens, the block counts,
then the blocks of all planes. The header has the sections' places.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncwright.llm.words import word_ids

MAGIC = b"WMX1"
BLOCK = 1 << 18  # bits
#: Tokens after which a shard is closed, at the end of a document.
SHARD_TOKENS = 4_000_000


def _filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    path = re.sub("^s3[an]://", "s3://", path)  # Spark's names for what Arrow calls s3
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return pa.fs.FileSystem.from_uri(path)
    return pa.fs.LocalFileSystem(), path


def encode_shard(doc_ids: list, bounds: np.ndarray, tokens: np.ndarray) -> Iterator[bytes]:
    """The content of a shard file, in pieces; ``bounds`` are the documents'
    edges in ``tokens``."""
    alphabet = np.flatnonzero(np.bincount(tokens)) if len(tokens) else np.empty(0, np.int64)
    dense = np.zeros(int(alphabet[-1]) + 1 if len(alphabet) else 1, np.uint16 if len(alphabet) <= 1 << 16 else np.uint32)
    dense[alphabet] = np.arange(len(alphabet))
    codes = dense[tokens]
    depth = max(1, int(len(alphabet) - 1).bit_length())
    zeros, ones, blocks = [], [], []
    for bit in range(depth - 1, -1, -1):
        plane = (codes >> bit & 1).astype(bool)
        for at in range(0, len(plane), BLOCK):
            ones.append(int(np.count_nonzero(plane[at:at + BLOCK])))
            blocks.append(zstandard.compress(np.packbits(plane[at:at + BLOCK]).tobytes(), 1))
        low = codes.compress(~plane)
        zeros.append(len(low))
        codes = np.concatenate([low, codes.compress(plane)])
    sections = [json.dumps(doc_ids).encode(), np.asarray(bounds, "<i8").tobytes(),
                alphabet.astype("<u4").tobytes(), np.array(ones, "<i8").tobytes()]
    sections = [zstandard.compress(s) for s in sections] + blocks
    header = json.dumps({"tokens": len(tokens), "depth": depth, "zeros": zeros,
                         "ends": np.cumsum([len(s) for s in sections]).tolist()}).encode()
    yield MAGIC + len(header).to_bytes(4, "little") + header
    yield from sections


class Shard:
    """A shard file opened for reading; blocks are read when they are needed."""

    def __init__(self, path: str):
        files, inner = _filesystem(path)
        self.file = files.open_input_file(inner)
        magic, size = self.file.read(4), int.from_bytes(self.file.read(4), "little")
        if magic != MAGIC:
            raise ValueError(f"{path} is no token shard")
        header = json.loads(self.file.read(size))
        self.n, self.depth, self.zeros = header["tokens"], header["depth"], header["zeros"]
        self.ends, self.start = [0, *header["ends"]], 8 + size
        self.doc_ids = json.loads(self._section(0))
        self.bounds = np.frombuffer(self._section(1), "<i8")
        self.alphabet = np.frombuffer(self._section(2), "<u4")
        self.per_plane = -(-self.n // BLOCK)
        ones = np.frombuffer(self._section(3), "<i8").reshape(self.depth, self.per_plane)
        self.before = np.concatenate([np.zeros((self.depth, 1), np.int64), np.cumsum(ones, axis=1)], axis=1)

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self.file.close()

    def _section(self, number: int) -> bytes:
        start, end = self.ends[number:number + 2]
        return zstandard.decompress(self.file.read_at(end - start, self.start + start))

    def _block(self, plane: int, number: int) -> np.ndarray:
        packed = np.frombuffer(self._section(4 + plane * self.per_plane + number), np.uint8)
        return np.unpackbits(packed)[:min(BLOCK, self.n - number * BLOCK)].view(bool)

    def _ones(self, plane: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        number, rest = divmod(end, BLOCK)
        inside = int(np.count_nonzero(self._block(plane, number)[:rest])) if rest else 0
        return int(self.before[plane, number]) + inside

    def token(self, position: int) -> int:
        """The token at a position of the shard."""
        code = 0
        for plane in range(self.depth):
            bit = bool(self._block(plane, position // BLOCK)[position % BLOCK])
            ones = self._ones(plane, position)
            position = self.zeros[plane] + ones if bit else position - ones
            code = code * 2 + bit
        return int(self.alphabet[code])

    def _range(self, token: int, end: int) -> tuple[int, int, list[bool]] | None:
        """Where the token's occurrences before ``end`` lie below the last plane."""
        code = int(np.searchsorted(self.alphabet, token))
        if code == len(self.alphabet) or self.alphabet[code] != token:
            return None
        first, bits = 0, [bool(code >> b & 1) for b in range(self.depth - 1, -1, -1)]
        for plane, bit in enumerate(bits):
            a, b = self._ones(plane, first), self._ones(plane, end)
            first, end = (self.zeros[plane] + a, self.zeros[plane] + b) if bit else (first - a, end - b)
        return first, end, bits

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before position ``end`` (default: in all)."""
        found = self._range(token, self.n if end is None else end)
        return found[1] - found[0] if found else 0

    def find(self, token: int, number: int) -> int:
        """Position of the token's occurrence ``number``, counted from 0."""
        first, end, bits = self._range(token, self.n) or (0, 0, [])
        if not 0 <= number < end - first:
            raise IndexError(f"token {token} occurs {end - first} times")
        position = first + number
        for plane in range(self.depth - 1, -1, -1):
            bit = bits[plane]
            rank = position - self.zeros[plane] if bit else position
            starts = self.before[plane] if bit else \
                np.minimum(np.arange(self.per_plane + 1) * BLOCK, self.n) - self.before[plane]
            block = int(np.searchsorted(starts, rank, side="right")) - 1
            places = np.flatnonzero(self._block(plane, block) == bit)
            position = block * BLOCK + int(places[rank - starts[block]])
        return position

    def tokens(self) -> np.ndarray:
        """All tokens in order, unpacked from the last plane up."""
        codes = np.zeros(self.n, np.uint16 if len(self.alphabet) <= 1 << 16 else np.uint32)
        for plane in range(self.depth - 1, -1, -1):
            bits = np.concatenate([self._block(plane, b) for b in range(self.per_plane)] or [np.empty(0, bool)])
            above = np.empty_like(codes)
            above[np.flatnonzero(~bits)] = codes[:self.zeros[plane]]
            above[np.flatnonzero(bits)] = codes[self.zeros[plane]:] | (1 << self.depth - 1 - plane)
            codes = above
        return self.alphabet[codes]


def write_token_shards(docs: DataFrame, tokenizer: str, folder: str, *, end_id: int,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise all documents and write them in ascending id order as shard
    files under ``folder``, a new path on storage that all executors share.

    Returns the manifest (``task, number, path, n_docs, n_tokens``), which is
    stored in ``folder/manifest`` and is the list of valid files: a task that is
    run again writes files of its own, and only those of the run that counted
    are listed. Null and empty texts are the end id alone; rows without an id
    come first; repeated rows are written as often as they come.
    """
    spark = docs.sparkSession

    def write(batches):
        files, inner = _filesystem(folder)
        words, end = word_ids(tokenizer), end_id.to_bytes(4, "little")
        task, number, ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def close():
            name = f"part-{task:05d}-{number:05d}-{uuid.uuid4().hex}.wmx"
            bounds = np.concatenate([[0], np.cumsum([len(t) // 4 for t in texts])])
            with files.open_output_stream(f"{inner}/shards/{name}") as out:
                for piece in encode_shard(ids, bounds, np.frombuffer(b"".join(texts), "<u4")):
                    out.write(piece)
            return pa.RecordBatch.from_pydict({
                "task": [task], "number": [number], "path": [f"{folder}/shards/{name}"],
                "n_docs": [len(ids)], "n_tokens": [int(bounds[-1])]})

        files.create_dir(f"{inner}/shards", recursive=True)
        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), words.of(batch.column(1).to_pylist())):
                ids.append(doc_id)
                texts.append(found + end)
                held += len(texts[-1]) // 4
                if held >= SHARD_TOKENS:
                    yield close()
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield close()

    ddl = "task bigint, number bigint, path string, n_docs bigint, n_tokens bigint"
    ordered = docs.select(docs[id_column].cast("bigint").alias("id"),
                          docs[text_column].cast("string").alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, ddl).write.parquet(f"{folder}/manifest")
    return spark.read.schema(ddl).parquet(f"{folder}/manifest")


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """All documents of the shards: ``doc_id, start`` (tokens of the documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    def read(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                with Shard(path) as shard:
                    tokens, bounds = shard.tokens().astype("<u4"), shard.bounds
                    for at in range(0, len(shard.doc_ids), 1000):
                        edges = bounds[at:at + 1001]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(shard.doc_ids[at:at + 1000], pa.int64()), pa.array(edges[:-1] + start),
                             pa.array(np.diff(edges)),
                             pa.array([tokens[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())],
                            names=["doc_id", "start", "n_tokens", "ids"])

    # One row here is a whole file, so rows are spread over as many tasks.
    return placed.select("path", "start").repartition(max(1, manifest.count())) \
        .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
