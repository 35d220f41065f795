"""Packing of tokenised documents into training sequences of one length.

Each task packs the documents of its own partition, so nothing is shuffled.
Whole sequences are cut from long documents first. The tails that remain are
gathered until they fill some dozens of windows, and multiway differencing
(Karmarkar and Karp) deals them out: it merges the two partial partitions with
the largest spread, the heavy windows of one with the light ones of the other,
until one partition of nearly equal windows is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from syncwright.llm.words import word_ids

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECES_DDL = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
#: Windows that one differencing run fills.
GROUP = 32
WIDTH = 4  # bytes of an id


def near_equal_windows(sizes: list[int], count: int) -> list[list[int]]:
    """Deal items of the given sizes into ``count`` windows of nearly equal
    sums; returns the item numbers of each window."""
    heap = []
    for item, size in enumerate(sizes):
        sums = [0] * (count - 1) + [size]
        heap.append((-size, item, sums, [None] * (count - 1) + [item]))
    heapq.heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        _, _, sums, trees = heapq.heappop(heap)
        _, _, others, grafts = heapq.heappop(heap)
        merged = [a + b for a, b in zip(sums, reversed(others))]
        joined = [b if a is None else a if b is None else (a, b)
                  for a, b in zip(trees, reversed(grafts))]
        order = sorted(range(count), key=merged.__getitem__)
        sums = [merged[i] for i in order]
        heapq.heappush(heap, (sums[0] - sums[-1], serial, sums, [joined[i] for i in order]))
        serial += 1
    return [_leaves(tree) for tree in heap[0][3]] if heap else [[] for _ in range(count)]


def _leaves(tree) -> list[int]:
    found, todo = [], [] if tree is None else [tree]
    while todo:
        node = todo.pop()
        if isinstance(node, tuple):
            todo.extend(node)
        else:
            found.append(node)
    return found


class _Packer:
    """Pieces ``(doc_id, start, ids, doc_tokens)`` in, finished sequences out."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.pool: list[tuple] = []
        self.pooled = 0

    def sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // WIDTH
            yield doc_id, start, length, ids, total, self.next, offset
            offset += length
        self.next += 1

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        total, full = len(ids) // WIDTH, self.capacity * WIDTH
        cut = len(ids) - len(ids) % full
        for at in range(0, cut, full):
            yield from self.sequence([(doc_id, at // WIDTH, ids[at:at + full], total)])
        if cut < len(ids):
            self.pool.append((doc_id, cut // WIDTH, ids[cut:], total))
            self.pooled += total - cut // WIDTH
        # A little more than the windows hold, so that the lightest is full too.
        if self.pooled >= self.capacity * (GROUP + 0.25):
            yield from self.deal(GROUP)

    def deal(self, count: int) -> Iterator[tuple]:
        """Fill ``count`` windows; what exceeds a window goes back to the pool."""
        pieces, self.pool, self.pooled = self.pool, [], 0
        for window in near_equal_windows([len(p[2]) for p in pieces], count):
            room, kept = self.capacity * WIDTH, []
            for doc_id, start, ids, total in (pieces[i] for i in window):
                if room:
                    kept.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    self.pool.append((doc_id, start + room // WIDTH, ids[room:], total))
                    self.pooled += (len(ids) - room) // WIDTH
                room = max(0, room - len(ids))
            if kept:
                yield from self.sequence(kept)

    def finish(self) -> Iterator[tuple]:
        """Pack the rest uncut: one more window whenever one is over capacity."""
        if not self.pool:
            return
        sizes = [len(p[2]) // WIDTH for p in self.pool]
        count = -(-self.pooled // self.capacity)
        while True:
            windows = near_equal_windows(sizes, count)
            if max(sum(sizes[i] for i in w) for w in windows) <= self.capacity:
                break
            count += 1
        for window in windows:
            if window:
                yield from self.sequence([self.pool[i] for i in window])


def pack_documents(docs: DataFrame, tokenizer: str, *, end_id: int, capacity: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file whose vocabulary drops white
    space and case. A document is its token ids and then ``end_id``; a null or
    empty text is the end id alone. Returns one row per piece of a document:
    its first position in the document (``start``), its ``length`` and ``ids``
    (little-endian unsigned 32-bit), the document's ``doc_tokens``, and where
    it lies (``sequence_id``, ``offset``). Repeated rows are packed as often as
    they come; an empty table gives no row.
    """

    def pack(batches):
        words, end = word_ids(tokenizer), end_id.to_bytes(WIDTH, "little")
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)

        def rows():
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), words.of(batch.column(1).to_pylist())):
                    yield from packer.add(doc_id, ids + end)
            yield from packer.finish()

        block, held = [], 0
        for row in rows():
            block.append(row)
            held += len(row[3])
            if held > 4_000_000:
                yield _batch(block)
                block, held = [], 0
        if block:
            yield _batch(block)

    return docs.select(docs[id_column].cast("bigint"), docs[text_column].cast("string")) \
        .mapInArrow(pack, PIECES_DDL)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)
