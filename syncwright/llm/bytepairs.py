"""Byte-pair encoding and decoding in SQL, on a DuckDB connection per worker.

Encoding is a recursive query over rows ``(word, place, token pair)``: in every
step each word's neighbouring tokens join the merge table, and the word's
leftmost pair of the lowest rank becomes one token, until no word has such a
pair. Decoding joins ids with the vocabulary and aggregates their bytes in
order. Words are encoded once per worker, not once per occurrence.

Very long words, such as base64 text, are cut where two bytes meet that no token holds
side by side, as nothing is ever merged there. What stays long, such as a ruled line,
contracts all places of its lowest rank in one step.
"""

from __future__ import annotations

import base64
import functools
import itertools

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: Parts of texts a worker keeps before it starts afresh.
KNOWN_PARTS = 500_000
#: Bytes of text encoded at a time; a longer text is taken alone.
SLICE_BYTES = 4 << 20
#: Most bytes of a short word, and of one that contracts one place in each step.
SHORT, SINGLE = 64, 1024
#: Stands for the follower of a word's last token.
NO_TOKEN = (1 << 20) - 1

# A row is a token and its follower, packed as id * 2^20 + next id (2^20 - 1 at a
# word's end). A merge's rank is the id of the token it makes; the lowest rank
# and the first place holding it are found as one minimum, rank * 2^32 + place.
# Steps pile up, which is fastest for short words; the keys given for long ones
# make each step replace the one before.
CONTRACT = """
WITH RECURSIVE tokens(word, place, pair, step) {keys} AS (
    SELECT word, place, pair, 0 FROM bytes
    UNION ALL
    (WITH best AS MATERIALIZED (
        SELECT word, min((made << 32) + place) AS best
        FROM tokens JOIN merges USING (pair) GROUP BY word),
    chosen AS MATERIALIZED (SELECT word, best & 4294967295 AS spot, best >> 32 AS made FROM best)
    SELECT word, place - (place > spot)::BIGINT, CASE place - spot
            WHEN 1 THEN (made << 20) + (pair & 1048575)
            WHEN -1 THEN (pair >> 20 << 20) + made
            ELSE pair END, step + 1
    FROM tokens JOIN chosen USING (word)
    WHERE place <> spot)
)
SELECT word, list(pair >> 20 ORDER BY place) AS ids
FROM tokens JOIN (SELECT word, max(step) AS step FROM tokens GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

# One place after the other, from the left, is what the rule asks for. Contracting them
# together is the same until a new token and its neighbour form a pair of lower rank,
# which would be next: places after the first of that kind ("early") wait. Places
# that follow each other overlap, so every second one of such a run is taken.
CONTRACT_LONG = """
WITH RECURSIVE tokens(word, place, id, step) USING KEY (word, place) AS (
    SELECT word, place, pair >> 20, 0 FROM bytes
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT word, place, id, step, lag(id) OVER along AS before, lead(id) OVER along AS next,
            lead(id, 2) OVER along AS after
        FROM tokens WINDOW along AS (PARTITION BY word ORDER BY place)),
    ranked AS MATERIALIZED (
        SELECT word, place, before, after, made
        FROM pairs JOIN merges ON pair = (id << 20) + next
        QUALIFY made = min(made) OVER (PARTITION BY word)),
    runs AS (
        SELECT *, place - row_number() OVER (PARTITION BY word ORDER BY place) AS run FROM ranked),
    apart AS (
        SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY place) % 2 = 1),
    beside AS MATERIALIZED (
        SELECT word, place, after, made, CASE WHEN lag(place) OVER (PARTITION BY word ORDER BY place) = place - 2
            THEN made ELSE before END AS before
        FROM apart),
    early AS MATERIALIZED (
        SELECT word, min(place) AS place FROM (
            SELECT word, place, beside.made AS made, (before << 20) + beside.made AS pair FROM beside
            UNION ALL SELECT word, place, beside.made, (beside.made << 20) + after FROM beside) formed
        JOIN merges USING (pair) WHERE merges.made < formed.made GROUP BY word),
    chosen AS MATERIALIZED (
        SELECT beside.word, beside.place, made FROM beside LEFT JOIN early USING (word)
        WHERE early.place IS NULL OR beside.place <= early.place)
    SELECT pairs.word, row_number() OVER (PARTITION BY pairs.word ORDER BY pairs.place) - 1,
        coalesce(first.made, id), step + 1
    FROM pairs LEFT JOIN chosen first ON pairs.word = first.word AND pairs.place = first.place
        LEFT JOIN chosen second ON pairs.word = second.word AND pairs.place = second.place + 1
    WHERE second.word IS NULL AND pairs.word IN (SELECT word FROM chosen))
)
SELECT word, list(id ORDER BY place) AS ids
FROM tokens JOIN (SELECT word, max(step) AS step FROM tokens GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

DECODE = """
SELECT text, string_agg(piece, '' ORDER BY position) AS content
FROM ids JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _byte_pairs_of(text: bytes) -> np.ndarray:
    """Each byte with the next one, as a number."""
    values = np.frombuffer(text, np.uint8).astype(np.int64)
    return (values[:-1] << 8) + values[1:]


class BytePairs:
    """Encoder and decoder for one vocabulary and split pattern."""

    def __init__(self, path: str, pattern: str):
        self.ranks, self.pattern = read_ranks(path), regex.compile(pattern)
        self.parts: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        if max(self.ranks.values()) >= NO_TOKEN:
            raise ValueError(f"{path} has ranks of {NO_TOKEN} or more")
        merges = [((self.ranks[t[:i]] << 20) + self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self._table("merges", dict(zip(("pair", "made"), np.array(merges, np.int64).T)))
        self.neighbours = np.zeros(1 << 16, bool)  # pairs of bytes that some token holds
        for token in self.ranks:
            self.neighbours[_byte_pairs_of(token)] = True
        self._table("vocabulary", {"id": list(self.ranks.values()), "piece": [t.hex() for t in self.ranks]})

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, packed, by the recursive query."""
        if not pieces:
            return []
        sizes = np.array([len(p) for p in pieces])
        single = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        ends = np.cumsum(sizes)
        ids = single[np.frombuffer(b"".join(pieces), np.uint8)]
        followers = np.append(ids[1:], NO_TOKEN)
        followers[ends - 1] = NO_TOKEN
        self._table("bytes", {
            "word": np.repeat(np.arange(len(pieces)), sizes),
            "place": np.arange(len(ids)) - np.repeat(ends - sizes, sizes),
            "pair": (ids << 20) + followers})
        keys = "USING KEY (word, place)" if sizes.max() > SHORT else ""
        query = CONTRACT_LONG if sizes.max() > SINGLE else CONTRACT.format(keys=keys)
        ids = self.db.sql(query).to_arrow_table()["ids"].combine_chunks()
        flat, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        return [flat[a:b].tobytes() for a, b in itertools.pairwise(ends)]

    def merged_long(self, word: bytes) -> bytes:
        """Packed ids of a very long word, by way of its independent pieces."""
        cuts = [0, *(np.flatnonzero(~self.neighbours[_byte_pairs_of(word)]) + 1).tolist(), len(word)]
        pieces = [word[a:b] for a, b in itertools.pairwise(cuts)]
        return b"".join(map(self._by_length(set(pieces)).__getitem__, pieces))

    def _by_length(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """Packed ids of each piece; pieces of like length share a query."""
        groups = [[], [], []]
        for piece in pieces:
            groups[(len(piece) > SHORT) + (len(piece) > SINGLE)].append(piece)
        short, long, longest = groups
        found = {}
        for some in [longest, long, *(short[at:at + 25_000] for at in range(0, len(short), 25_000))]:
            found.update(zip(some, self.merged(some)))
        return found

    def learn(self, parts: set[str]) -> None:
        """Encode parts of texts: those that are tokens directly, others by merges."""
        unknown = {}
        for part in parts:
            encoded = part.encode()
            if (rank := self.ranks.get(encoded)) is not None:
                self.parts[part] = rank.to_bytes(4, "little")
            elif len(encoded) > SINGLE:
                self.parts[part] = self.merged_long(encoded)
            else:
                unknown[encoded] = part
        self.parts.update((unknown[encoded], ids) for encoded, ids in self._by_length(set(unknown)).items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids (little-endian unsigned 32-bit) of each text."""
        split = [self.pattern.findall(text or "") for text in texts]
        needed = set().union(*split)
        missing = needed.difference(self.parts)
        if len(self.parts) + len(missing) > KNOWN_PARTS:
            self.parts.clear()
            missing = needed
        self.learn(missing)
        return [b"".join(map(self.parts.__getitem__, parts)) for parts in split]

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that each list of packed ids stands for."""
        sizes = np.array([len(p) // 4 for p in packed])
        ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
        self._table("ids", {"text": np.repeat(np.arange(len(packed)), sizes),
                            "position": np.arange(len(ids)), "id": ids})
        found = dict(self.db.execute(DECODE).fetchall())
        return [bytes.fromhex(found.get(i, "")) for i in range(len(packed))]


def _slices(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """The batch in runs of rows with about :data:`SLICE_BYTES` of text each."""
    before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    edges = np.flatnonzero(np.diff(before // SLICE_BYTES)) + 1
    return [batch[a:b] for a, b in itertools.pairwise([0, *edges.tolist(), len(batch)])]


@functools.lru_cache(maxsize=2)
def _byte_pairs(path: str, pattern: str) -> BytePairs:
    return BytePairs(path, pattern)


def encode_texts(docs: DataFrame, ranks: str, pattern: str, *, id_column: str = "doc_id",
                 text_column: str = "text", decoded: bool = False) -> DataFrame:
    """Token ids of every whole text.

    ``ranks`` is the path of a rank file, ``pattern`` splits texts into the
    parts that are encoded separately. There are no special tokens. Returns
    ``doc_id, ids`` (little-endian unsigned 32-bit); null and empty texts have
    none. With ``decoded`` the ids are decoded again in the same task, as
    :func:`decode_ids` does, into ``content``. One row per input row.
    """

    def encode(batches):
        pairs = _byte_pairs(ranks, pattern)
        for batch in itertools.chain.from_iterable(map(_slices, batches)):
            ids = pairs.encode(batch.column(1).to_pylist())
            columns = {"doc_id": batch.column(0), "ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["content"] = pa.array(pairs.decode(ids), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(docs[id_column].cast("bigint"), docs[text_column].cast("string")) \
        .mapInArrow(encode, "doc_id bigint, ids binary" + ", content binary" * decoded)


def decode_ids(encoded: DataFrame, ranks: str, pattern: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the bytes the ids stand for, ``content``."""

    def decode(batches):
        for batch in batches:
            ids = [x or b"" for x in batch.column(1).to_pylist()]
            content = _byte_pairs(ranks, pattern).decode(ids)
            yield pa.record_batch([*batch.columns, pa.array(content, pa.binary())],
                                  names=["doc_id", "ids", "content"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, content binary")
