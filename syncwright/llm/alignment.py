"""Alignment of two tokenizers over a corpus, by inverted bitmaps of token pairs.

Both tokenizers cut a text into stretches of the same bytes. A token of one and
a token of the other are linked where their stretches overlap, and the places
where both end cut the text into groups. Neither tokenizer merges across a
single space between two visible characters, so texts are aligned word by word
and a worker keeps the alignments of the words it has met.

The links are turned round: every pair of ids has, for each block of documents,
a compressed bitmap of those that hold it, and further planes with the binary
digits of how often they repeat it. Merged by OR and popcounted, they give the
pair's documents and links over the corpus. Joined with those counts again, the
bitmaps say which documents each count belongs to.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Container
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from syncwright.llm.words import Merges, latin_letters, spaced_words
from syncwright.llm.words import byte_characters as _byte_characters
from syncwright.session import run_dir

#: Characters of the words that a worker keeps; each word takes some 300 bytes more.
CACHED_CHARS = 6_000_000
#: A non-zero part of a bitmap: its plane, its place, and 32 documents. Plane 0
#: tells who holds a pair; plane p adds 2^(p - 1) links to that one.
PART = np.dtype([("plane", "u1"), ("place", "<u2"), ("bits", "<u4")])
BLOCKS = """block bigint,
    docs array<struct<doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string>>,
    pairs array<struct<a: int, b: int, n_docs: int, n_links: bigint, parts: binary>>"""
SCORED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


class Aligner:
    """Aligns texts word by word and keeps the words that it has met.

    A word has a number, by which ``sizes`` gives its tokens of either side,
    groups and links, ``groups`` its groups as text, and ``pairs``, from ``first``
    on, its linked pairs as ``a * width + b``. Text that the tokenizers don't give
    back alike has none of them.
    """

    def __init__(self, byte_level: str, pieces: str):
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.merges = Merges(self.a)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        byte_of, vocab = {c: b for b, c in _byte_characters().items()}, self.a.get_vocab(with_added_tokens=False)
        self.shows_all = byte_of.keys() <= vocab.keys()
        self.a_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.a_bytes[i] = bytes(byte_of[c] for c in token)
        shown = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                        for p in shown]
        self.a_sizes, self.b_sizes = (np.array([*map(len, b)], np.int64) for b in (self.a_bytes, self.b_bytes))
        self.width = len(self.b_bytes)
        self.most = max(len(self.a_bytes), self.width)
        self.ids = [f"{i}{mark}" for mark in ",|;" for i in range(self.most)]
        self.id_chars = np.array([*map(len, self.ids)], np.int64)
        self.forget()

    def forget(self) -> None:
        self.numbers, self.chars, self.groups = defaultdict(count().__next__), 0, []
        self.sizes, self.first, self.pairs = np.empty((0, 4), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' words, in order, and how many each text has."""
        if self.chars > CACHED_CHARS:
            self.forget()
        word, n = self._look_up(texts, ())
        odd = np.flatnonzero(self.sizes[word, 0] == 0)
        if len(odd):  # the whole text decides
            word, n = self._look_up(texts, {*np.searchsorted(n.cumsum(), odd, side="right").tolist()})
        return word, n

    def _look_up(self, texts: list[str | None], whole: Container[int]) -> tuple[np.ndarray, np.ndarray]:
        word, n = array("q"), np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = [] if not text else [text] if i in whole else spaced_words(text)
            word.extend(map(self.numbers.__getitem__, words))
            n[i] = len(words)
        word = np.array(word, np.int64)
        if new := [*islice(self.numbers, len(self.groups), None)]:
            self._align(new)
        return word, n

    def _align(self, words: list[str]) -> None:
        """Keep the alignments of new words, each with a space before it."""
        self.chars += sum(map(len, words))
        spaced, b = [b" " + w.encode() for w in words], self.b.encode(words, num_threads=1)
        plain, others, shown = [], [], []
        for i, word in enumerate(words):
            if b"".join(map(self.b_bytes.__getitem__, b[i])) != spaced[i]:
                continue
            if self.shows_all and latin_letters(word):
                plain.append(i)
                shown.append(" " + word)
            elif self.shows_all and word[-1] in ".," and latin_letters(word[:-1]):  # a mark after letters stands alone
                plain.append(i)
                shown += " " + word[:-1], word[-1]
            else:
                others.append(i)
        # Splitting leaves letters as they are, so only the merges are left to do.
        a = self.merges.ids(shown)
        encoded = self.a.encode_batch_fast([" " + words[i] for i in others], add_special_tokens=False)
        for i, ids in zip(others, (e.ids for e in encoded)):
            if b"".join(map(self.a_bytes.__getitem__, ids)) == spaced[i]:
                plain.append(i)
                a += ids
        self._keep(len(words), plain, np.array([len(spaced[i]) for i in plain], np.int64).cumsum(),
                   np.array(a, np.int64), np.array([*chain.from_iterable(map(b.__getitem__, plain))], np.int64))

    def _keep(self, n_words: int, which: list[int], ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        """Link the tokens of words that lie one after another, up to the bytes ``ends``.

        A link is a stretch between two places where a token of either side ends,
        a group one between places where both end.
        """
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        in_a, in_b = np.zeros((2, int(ends[-1]) + 1 if which else 1), bool)
        in_a[a_ends] = in_b[b_ends] = True
        both, links = in_a & in_b, np.flatnonzero(in_a | in_b)
        n_a, n_b, n_groups = in_a.cumsum(), in_b.cumsum(), both.cumsum()
        pairs = a[n_a[links - 1]] * self.width + b[n_b[links - 1]]
        link_ends = np.searchsorted(links, ends, side="right")
        sizes = np.zeros((n_words, 4), np.int64)
        sizes[which] = np.diff([n_a[ends], n_b[ends], n_groups[ends], link_ends], axis=1, prepend=0).T
        first = np.zeros(n_words, np.int64)
        first[which] = len(self.pairs) + link_ends - sizes[which, 3]
        # Each group lists its tokens of the one side, then those of the other.
        edges = np.append(0, np.flatnonzero(both))
        listed = np.empty(len(a) + len(b), np.int64)
        listed[np.arange(len(a)) + n_b[edges[n_groups[a_ends - 1]]]] = a + self.most * both[a_ends]
        listed[np.arange(len(b)) + n_a[edges[n_groups[b_ends - 1] + 1]]] = b + 2 * self.most * both[b_ends]
        text = "".join(map(self.ids.__getitem__, listed.tolist()))
        cuts = np.append(0, self.id_chars[listed].cumsum())[n_a[ends] + n_b[ends]].tolist()
        groups = [""] * n_words
        for i, start, end in zip(which, [0, *cuts], cuts):
            groups[i] = text[start:end - 1]
        self.groups += groups
        self.sizes, self.first = np.vstack([self.sizes, sizes]), np.append(self.first, first)
        self.pairs = np.append(self.pairs, pairs)


@functools.lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def pair_bitmaps(docs: np.ndarray, pairs: np.ndarray, links: np.ndarray) -> pa.StructArray:
    """Each pair's ids, documents, links and bitmap parts, from ``links`` (over 0)
    between the ids of ``pairs`` in ``docs``, ordered by pair and document."""
    n_planes = int(links.max(initial=1) - 1).bit_length() + 1
    planes = [np.flatnonzero(links > 0), *(np.flatnonzero((links - 1) >> p & 1) for p in range(n_planes - 1))]
    plane, at = np.repeat(np.arange(n_planes), [len(p) for p in planes]), np.concatenate(planes)
    doc, pair = docs[at], pairs[at]
    order = np.argsort(pair * n_planes + plane, kind="stable")
    doc, pair, plane = doc[order], pair[order], plane[order]
    heads = _runs(pair, plane, doc >> 5)
    parts = np.empty(len(heads), PART)
    parts["plane"], parts["place"] = plane[heads], doc[heads] >> 5
    if len(heads):
        parts["bits"] = np.bitwise_or.reduceat(np.uint32(1) << (doc & 31).astype(np.uint32), heads)
    held = np.bitwise_count(parts["bits"]).astype(np.int64)
    pair = pair[heads]
    first = _runs(pair)
    if len(first):
        n_docs = np.add.reduceat(np.where(parts["plane"] == 0, held, 0), first)
        n_links = np.add.reduceat(held << np.maximum(parts["plane"].astype(np.int64) - 1, 0), first)
    else:
        n_docs = n_links = first
    ends = np.append(first, len(heads)).astype(np.int32) * PART.itemsize
    bitmaps = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(parts)])
    return pa.StructArray.from_arrays(
        [pa.array(pair[first] >> 32, pa.int32()), pa.array(pair[first] & 0xFFFFFFFF, pa.int32()),
         pa.array(n_docs, pa.int32()), pa.array(n_links, pa.int64()), bitmaps],
        names=["a", "b", "n_docs", "n_links", "parts"])


def aligned_blocks(docs: DataFrame, byte_level: str, pieces: str, *, digest: bool = False,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Blocks of aligned documents with their pairs' bitmaps, written to the shared folder.

    ``byte_level`` is a byte-level tokenizer file, ``pieces`` a model that marks
    spaces and puts one before each text. Special tokens inside texts are plain
    text. ``groups`` lists each document's groups as ``a1,a2|b1;a3|b2,b3``; with
    ``digest`` it holds their sha256 instead. Null and empty texts, and those that
    either tokenizer doesn't give back byte by byte, have no tokens.
    """

    def build(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy
        aligner, numbers = _aligner(byte_level, pieces), count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            word, n = aligner.texts(batch.column(1).to_pylist())
            shown = map(aligner.groups.__getitem__, word.tolist())
            groups = [";".join(islice(shown, k)) for k in n.tolist()]
            if digest:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else g for g in groups]
            yield _block(next(numbers), batch.column(0), aligner, word, n, groups)

    texts = docs.select(docs[id_column].cast("bigint"), docs[text_column].cast("string"))
    path = f"{run_dir(docs.sparkSession, 'alignment')}/blocks"
    texts.mapInArrow(build, BLOCKS).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _block(number: int, ids: pa.Array, known: Aligner, word: np.ndarray, n_words: np.ndarray,
           groups: list[str]) -> pa.RecordBatch:
    """One block of documents, given as the numbers of their words."""
    doc = np.repeat(np.arange(len(ids)), n_words)
    sizes = [np.bincount(doc, known.sizes[word, i], len(ids)).astype(np.int64) for i in range(4)]
    held, repeats = np.unique(doc * len(known.sizes) + word, return_counts=True)
    doc, word = np.divmod(held, max(len(known.sizes), 1))
    # The pairs of each document's words, a pair once per document.
    n = known.sizes[word, 3]
    at = np.arange(n.sum()) + np.repeat(known.first[word] - n.cumsum() + n, n)
    held = known.pairs[at] * len(ids) + np.repeat(doc, n)
    order = np.argsort(held)
    held, links = held[order], np.repeat(repeats, n)[order]
    heads = _runs(held)
    links = np.add.reduceat(links, heads) if len(heads) else links
    pair, doc = np.divmod(held[heads], max(len(ids), 1))
    a, b = np.divmod(pair, known.width)
    bitmaps = pair_bitmaps(doc, a << 32 | b, links)
    docs = pa.StructArray.from_arrays(
        [ids, *(pa.array(c, pa.int64()) for c in sizes), pa.array(groups, pa.string())],
        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (docs, bitmaps))],
        names=["block", "docs", "pairs"])


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For every linked pair of ids ``a, b``: the ``documents`` that hold it and
    its ``links`` in all of them. Blocks hold different documents, so their
    bitmaps' counts add up."""
    return blocks.select(F.inline("pairs")).groupBy("a", "b").agg(
        F.sum("n_docs").alias("documents"), F.sum("n_links").alias("links"))


def _scored(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of one block with the counts that their pairs' bitmaps bring."""
    docs = docs.drop_columns(["block"]).sort_by("place")
    best, total = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    for batch in pairs.to_batches(max_chunksize=10_000):
        documents, is_best, bitmaps = (batch.column(name) for name in ("documents", "best", "parts"))
        n = np.array([len(p) // PART.itemsize for p in bitmaps.to_pylist()])
        parts = np.frombuffer(b"".join(bitmaps.to_pylist()), PART)
        documents = np.repeat(documents.to_numpy(), n)
        is_best = np.repeat(is_best.to_numpy(zero_copy_only=False), n)
        part, bit = np.nonzero(parts["bits"][:, None] >> np.arange(32, dtype=np.uint32) & 1)
        doc = parts["place"][part].astype(np.int64) * 32 + bit
        links = np.int64(1) << np.maximum(parts["plane"][part].astype(np.int64) - 1, 0)
        np.add.at(best, doc, links * is_best[part])
        np.add.at(total, doc, links * documents[part])
    return pa.table([*docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"]).columns, pa.array(best), pa.array(total),
                     docs["groups"]], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, *, digest: bool = False,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How two tokenizers cut each document, and how usual its links are.

    Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links``, ``n_best`` (links
    whose pair is in more documents than, or as many as, all other pairs of its
    first id), ``count_sum`` (over the links, the documents with their pair) and
    ``groups``, as set out at :func:`aligned_blocks`. Rows that repeat an id are
    documents of their own.
    """
    blocks = aligned_blocks(docs, byte_level, pieces, digest=digest, id_column=id_column, text_column=text_column)
    most = F.max("documents").over(Window.partitionBy("a"))
    counts = pair_counts(blocks).withColumn("best", F.col("documents") == most).drop("links")
    pairs = blocks.select("block", F.inline("pairs")).select("block", "a", "b", "parts") \
        .join(counts, ["a", "b"]).select(F.col("block").alias("of"), "documents", "best", "parts")
    rows = blocks.select("block", F.posexplode("docs").alias("place", "doc")).select("block", "place", "doc.*")
    return rows.groupBy("block").cogroup(pairs.groupBy("of")).applyInArrow(_scored, SCORED)
