"""Tokenizer alignment against comparing all token stretches of whole texts."""

import os
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from syncwright.llm import alignment


@pytest.fixture(scope="module")
def files(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")


def stretches(tokens):
    """``(id, start, end)`` of tokens given as ids and bytes, and their text."""
    placed, at = [], 0
    for i, part in tokens:
        placed.append((i, at, at + len(part)))
        at += len(part)
    return placed, b"".join(part for _, part in tokens)


def whole_text_links(text, first, second):
    if not text:
        return [], [], [], []
    characters = {c: bytes([b]) for b, c in alignment._byte_characters().items()}
    encoded = first.encode(" " + text, add_special_tokens=False)
    a, a_text = stretches([(i, b"".join(characters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)])
    b, b_text = stretches([
        (i, bytes.fromhex(p[3:5]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
        for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))])
    if not a_text == b_text == b" " + text.encode():
        return [], [], [], []
    links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
    cuts = [0, *sorted({e for _, _, e in a} & {e for _, _, e in b})]
    groups = ["|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
              for start, end in zip(cuts, cuts[1:])]
    return a, b, links, groups


def test_alignment_equals_whole_texts(spark, docs, texts, files):
    # Made-up texts with white space, marks and letters that the two treat differently.
    odd = ["  two  spaces \n\n and\ttabs\r\n", "a▁b stays out", "café 漢字 ✨ <s> <0x41> </s>", "\x00 zero", " x　y z"]
    cases = {i: t for i, t in texts.items() if len(t or "") < 5_000} | {1000 + i: t for i, t in enumerate(odd)}
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    linked = {i: whole_text_links(t, first, second) for i, t in cases.items()}
    documents = Counter(pair for _, _, links, _ in linked.values() for pair in set(links))
    most = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    expected = {i: (len(a), len(b), len(groups), len(links), sum(documents[p] == most[p[0]] for p in links),
                    sum(documents[p] for p in links), ";".join(groups)) for i, (a, b, links, groups) in linked.items()}
    frame = spark.createDataFrame(list(cases.items()), "doc_id bigint, text string").repartition(3)
    got = alignment.align_tokenizers(frame, *files).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected
    counts = alignment.pair_counts(alignment.aligned_blocks(frame, *files)).collect()
    links = Counter(pair for _, _, pairs, _ in linked.values() for pair in pairs)
    assert {(r.a, r.b): (r.documents, r.links) for r in counts} == {p: (documents[p], links[p]) for p in documents}


def test_alignment_of_odd_tables(spark, docs, files):
    assert alignment.align_tokenizers(docs.where("false"), *files).count() == 0
    assert alignment.align_tokenizers(docs.where("text is null"), *files).first()[1:] == (0, 0, 0, 0, 0, 0, "")
    assert alignment.align_tokenizers(docs.union(docs), *files).count() == 2 * docs.count()


def test_a_batch_aligns_its_new_words_together(files, monkeypatch):
    aligner, asked = alignment.Aligner(*files), []
    align = aligner._align
    monkeypatch.setattr(aligner, "_align", lambda words: (asked.append(words), align(words)))
    word, n = aligner.texts(["one two, Größe", None, "two, one one"])
    assert (word.tolist(), n.tolist()) == ([0, 1, 2, 1, 0, 0], [3, 0, 3])
    aligner.texts(["one Größe three"])
    assert asked == [["one", "two,", "Größe"], ["three"]]
