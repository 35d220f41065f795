"""Packing, token shards, token counts and byte pairs against the libraries."""

from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from syncwright.llm import bytepairs, counts, packing, tokenfile, words
from syncwright.llm.jobs import BYTE_LEVEL_PATTERN


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def word_ids(texts, tokenizers):
    library = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_pieces_cover_documents_and_fill_sequences(docs, tokenizers, word_ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, f"{tokenizers}/word_bpe_49k.json", end_id=1).collect():
        pieces[row.doc_id].append((row.start, bytes(row.ids)))
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.doc_tokens == len(word_ids[row.doc_id]) + 1
    assert {i: b"".join(ids for _, ids in sorted(p)) for i, p in pieces.items()} == {
        i: packed([*ids, 1]) for i, ids in word_ids.items()}
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= sum(len(i) + 1 for i in word_ids.values()) / 2048 + 3 + 1


def test_near_equal_windows_use_each_item_once():
    sizes = [8, 7, 6, 5, 4]
    windows = packing.near_equal_windows(sizes, 2)
    assert sorted(sum(windows, [])) == [0, 1, 2, 3, 4]
    assert sorted(sum(sizes[i] for i in w) for w in windows) == [14, 16]


def test_shards_hold_all_ids_in_order(docs, tokenizers, word_ids, scratch):
    manifest = tokenfile.write_token_shards(docs, f"{tokenizers}/word_bpe_49k.json", scratch + "/shards", end_id=2)
    start, got = 0, {r.doc_id: r for r in tokenfile.read_token_shards(manifest).collect()}
    for i in sorted(word_ids):
        assert (got[i].start, got[i].n_tokens) == (start, len(word_ids[i]) + 1)
        assert bytes(got[i].ids) == packed([*word_ids[i], 2])
        start += got[i].n_tokens


def test_a_batch_encodes_its_new_words_together(tokenizers, monkeypatch):
    path = f"{tokenizers}/word_bpe_49k.json"
    known, asked, library = words.WordIds(path), [], Tokenizer.from_file(path)
    encode = known._encode
    monkeypatch.setattr(known, "_encode", lambda new: (asked.append(new), encode(new)))
    texts = ["One größe, don't", None, "one x1 größe,"]
    assert known.of(texts) == [packed(library.encode(t or "").ids) for t in texts]
    assert known.of(["größe, two."]) == [packed(library.encode("größe, two.").ids)]
    assert asked == [["one", "größe,", "don't", "", "x1"], ["two."]]


def test_shard_answers_without_unpacking(scratch):
    tokens = np.random.default_rng(5).zipf(1.3, 600_000) % 5_000
    with open(f"{scratch}/x.wmx", "wb") as out:
        out.writelines(tokenfile.encode_shard([1], np.array([0, len(tokens)]), tokens))
    with tokenfile.Shard(f"{scratch}/x.wmx") as shard:
        assert (shard.tokens() == tokens).all()
        for at in (0, 262_143, 262_144, 599_999):
            token = int(tokens[at])
            before = int((tokens[:at] == token).sum())
            assert shard.token(at) == token and shard.count(token, at) == before
            assert shard.count(token) == (tokens == token).sum() and shard.find(token, before) == at
        assert shard.count(5_001) == 0
        with pytest.raises(IndexError):
            shard.find(5_001, 0)


def test_counts_equal_the_library(docs, texts, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in counts.count_tokens(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                   for i, t in texts.items()}


def test_byte_pairs_equal_the_library_and_round_trip(docs, texts, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=bytepairs.read_ranks(path),
                                special_tokens={})
    encoded = bytepairs.encode_texts(docs, path, BYTE_LEVEL_PATTERN)
    got = {r.doc_id: (bytes(r.ids), bytes(r.content))
           for r in bytepairs.decode_ids(encoded, path, BYTE_LEVEL_PATTERN).collect()}
    assert got == {i: (packed(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in texts.items()}


def test_empty_tables(docs, tokenizers, scratch):
    none, path = docs.where("false"), f"{tokenizers}/word_bpe_49k.json"
    assert packing.pack_documents(none, path, end_id=1).count() == 0
    assert tokenfile.read_token_shards(
        tokenfile.write_token_shards(none, path, scratch + "/none", end_id=2)).count() == 0
    assert counts.count_tokens(none, f"{tokenizers}/byte_bpe_50k.json").count() == 0


def test_long_words_take_the_same_merges(tokenizers):
    """Words over the short limit are merged in keyed steps; made-up letters."""
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    pairs = bytepairs.BytePairs(path, BYTE_LEVEL_PATTERN)
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    texts = ["the" * 100, "abé" * 40 + " short", "=" * 500, "x" * bytepairs.SHORT, "x" * (bytepairs.SHORT + 1)]
    assert pairs.encode(texts) == [packed(library.encode_ordinary(t)) for t in texts]
    assert pairs.decode(pairs.encode(texts)) == [t.encode() for t in texts]


def test_very_long_words_take_the_same_merges(tokenizers, monkeypatch):
    """Made-up words: random letters, runs, and words whose merges form pairs of
    lower rank. A million letters without a break must not take long."""
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    pairs = bytepairs.BytePairs(path, r"\S+")
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=pairs.ranks, special_tokens={})
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list(letters), size)) for letters in ("ab", "aeinst", "the", "=-_", "0123456789", "éaü中")
             for size in (1_100, 3_000)] + ["a" * 5_001, "-=" * 4_000, "".join(random.choice(list("etaoinshrdlu"), 4_000))]
    assert pairs.encode(words) == [packed(library.encode_ordinary(w)) for w in words]
    million = "".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 1_000_000))
    assert pairs.decode(pairs.encode([million])) == [million.encode()]
    monkeypatch.setattr(bytepairs, "SINGLE", 1)  # all words by steps that contract several places
    short = ["".join(random.choice(list("aeinst"), size)) for size in random.integers(2, 40, 300)]
    assert pairs.merged([w.encode() for w in short]) == [packed(library.encode_ordinary(w)) for w in short]
