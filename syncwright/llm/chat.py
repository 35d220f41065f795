"""Chat transcripts from conversation rows, assembled column by column.

A turn is written as ``### role: text</turn>`` and a line feed. In roles and
texts a backslash goes before every backslash, ``### `` and ``</turn>`` (in
roles also before ``:``), so the transcript can be read back exactly.

The turns of a batch are joined without a Python step per turn: the lengths of
all pieces give their places in the output, and one scatter per column copies
its bytes into a buffer allocated once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

HEAD, COLON, END = b"### ", b": ", b"</turn>\n"
#: Turns after which a very long conversation goes on in another part.
PART_TURNS = 20_000

TRANSCRIPTS = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("n_turns", pa.int64()),
    ("formatted", pa.large_string()), ("loss_starts", pa.list_(pa.int64())),
    ("loss_ends", pa.list_(pa.int64())),
])
TRANSCRIPTS_DDL = ("conv_id bigint, part bigint, n_turns bigint, formatted string, "
                   "loss_starts array<bigint>, loss_ends array<bigint>")


def _escaped(column: pa.Array, controls: str) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(column, ""), controls, r"\\\0").cast(pa.large_string())


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and content of a large string column."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return offsets - offsets[0], content[offsets[0]:offsets[-1]]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns as one byte buffer, with the end of each turn in it and the
    start of each text."""
    roles, texts = _escaped(roles, r"\\|:|### |</turn>"), _escaped(texts, r"\\|### |</turn>")
    columns = [_bytes(roles), _bytes(texts)]
    role_sizes, text_sizes = (np.diff(offsets) for offsets, _ in columns)
    ends = np.cumsum(role_sizes + text_sizes + len(HEAD + COLON + END))
    heads = ends - text_sizes - role_sizes - len(HEAD + COLON + END)
    role_starts = heads + len(HEAD)
    text_starts = role_starts + role_sizes + len(COLON)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    for mark, starts in ((HEAD, heads), (COLON, role_starts + role_sizes),
                         (END, text_starts + text_sizes)):
        out[starts[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for starts, (offsets, content) in zip((role_starts, text_starts), columns):
        out[np.repeat(starts - offsets[:-1], np.diff(offsets)) + np.arange(len(content))] = content
    return out, ends, text_starts


def format_conversations(turns: DataFrame, *, trained_role: str = "assistant") -> DataFrame:
    """One transcript per conversation, with the spans a model is trained on.

    Reads ``conv_id, turn, role, text``. Turns are ordered by ``turn``, then
    role and text; nulls come first, and a null role or text is empty. Repeated
    rows are repeated turns. Returns ``conv_id, part, n_turns, formatted`` and
    the code-point spans of the escaped texts of ``trained_role``
    (``loss_starts``, ``loss_ends``). Only conversations of over 20,000 turns
    have more than part 0: their transcript is the parts in order, so that no
    task holds one whole. An empty table gives no row.
    """

    def transcripts(batches):
        left, part, parted = None, 0, None
        for batch in batches:
            held = batch if left is None else pa.concat_batches([left, batch])
            if part and len(held) and held.column(0)[0].as_py() != parted:
                part = 0  # the conversation ended with its last part
            keys = held.column(0).to_numpy(zero_copy_only=False)
            bounds = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            last = int(bounds[-1]) if len(bounds) else 0
            if last:
                yield from _transcripts(held[:last], bounds[:-1], part, trained_role)
                part = 0
            left = held[last:]
            if len(left) >= PART_TURNS:
                yield from _transcripts(left, bounds[:0], part, trained_role)
                left, part, parted = left[:0], part + 1, left.column(0)[0].as_py()
        if left is not None and len(left):
            yield from _transcripts(left, np.empty(0, np.int64), part, trained_role)

    return (turns.selectExpr("cast(conv_id as bigint)", "cast(turn as bigint)",
                             "cast(role as string)", "cast(text as string)")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(transcripts, TRANSCRIPTS_DDL))


def _transcripts(turns: pa.RecordBatch, bounds: np.ndarray, part: int,
                 trained_role: str) -> Iterator[pa.RecordBatch]:
    """Transcripts of whole conversations; ``bounds`` are their first rows but
    the first one's."""
    conv_ids, _, roles, texts = turns.columns
    out, ends, text_starts = assemble(roles, texts)
    first = np.concatenate([[0], bounds]).astype(np.int64)
    last = np.append(first[1:], len(turns)) - 1
    edges = np.concatenate([[0], ends[last]]).astype(np.int64)
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(edges), pa.py_buffer(out))
    # Code points before each byte: every byte but the continuation bytes starts one.
    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    begun = np.repeat(points[edges[:-1]], last - first + 1)
    trained = pc.fill_null(pc.equal(roles, trained_role), False).to_numpy(zero_copy_only=False)
    per_row = np.concatenate([[0], np.cumsum(trained)])
    offsets = pa.array(np.append(per_row[first], per_row[-1]), pa.int32())
    spans = [pa.ListArray.from_arrays(offsets, pa.array((points[at] - begun)[trained], pa.int64()))
             for at in (text_starts, ends - len(END))]
    parts = np.zeros(len(first), np.int64)
    parts[0] = part
    yield pa.record_batch([conv_ids.take(pa.array(first)), pa.array(parts),
                           pa.array(last - first + 1), formatted, *spans], schema=TRANSCRIPTS)


_MARK = re.compile(r"\\(?:\\|:|### |</turn>)|</turn>\n|: ")
_ESCAPE = re.compile(r"\\(\\|:|### |</turn>)")


def unescape(text: str) -> str:
    """The text that was escaped for a transcript."""
    return _ESCAPE.sub(r"\1", text) if "\\" in text else text


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a transcript."""
    turns, start, role = [], len(HEAD), None
    for mark in _MARK.finditer(formatted):
        if mark[0] == ": " and role is None:
            role, start = unescape(formatted[start:mark.start()]), mark.end()
        elif mark[0] == "</turn>\n":
            turns.append((role, unescape(formatted[start:mark.start()])))
            start, role = mark.end() + len(HEAD), None
    return turns


DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Read transcripts back and digest what they hold, to compare a formatted
    corpus with its source.

    Takes the result of :func:`format_conversations` as it comes. Per
    conversation: ``n_turns``; ``turns_sha256`` of role, line feed, text and
    line feed of each turn; ``loss_chars`` and ``loss_sha256`` of the texts
    under the loss spans, unescaped; and ``formatted_chars``.
    """

    def digest(batches):
        now = None  # parts of a conversation follow each other
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["part"] == 0:
                    if now is not None:
                        done.append(_digest_row(now))
                    now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"]
                turns = read_turns(text)
                now[1] += len(turns)
                now[2].update("".join(f"{r}\n{t}\n" for r, t in turns).encode())
                for start, end in zip(row["loss_starts"], row["loss_ends"]):
                    trained = unescape(text[start:end])
                    now[3] += len(trained)
                    now[4].update(trained.encode())
                now[5] += len(text)
            yield _digest_batch(done)
        if now is not None:
            yield _digest_batch([_digest_row(now)])

    return transcripts.mapInArrow(digest, (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint"))


def _digest_row(state: list) -> list:
    return [x.hexdigest() if hasattr(x, "hexdigest") else x for x in state]


def _digest_batch(rows: list[list]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(DIGESTS)],
                           schema=DIGESTS)
