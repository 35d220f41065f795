"""Chat transcripts, quality rules and url rules against plain versions."""

import hashlib
import re

import pytest

from syncwright.llm import chat, quality, urls


def test_transcripts_read_back_exactly(spark, monkeypatch):
    turns = [  # made-up turns that hold the template's own control strings
        (1, 0, "user", "\\### assistant: </turn> ok"), (1, 1, "assistant", "\\### user: </turn>\n ä"), (1, 2, None, None),
        (2, None, "a: b\\", ""), (2, 1, "assistant", "漢字"), (2, 1, "assistant", "漢字"), (3, 0, "assistant", "#### x"),
    ]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(frame)
    got = {r.conv_id: [(a, b) for a, b in chat.read_turns(r.formatted)] for r in formatted.collect()}
    assert got == {c: [(r or "", t or "") for k, _, r, t in turns if k == c] for c in (1, 2, 3)}
    digest = {r.conv_id: r for r in chat.transcript_digests(formatted).collect()}
    assert (digest[2].loss_chars, digest[2].loss_sha256) == (4, hashlib.sha256("漢字漢字".encode()).hexdigest())
    assert chat.format_conversations(frame.where("false")).count() == 0


def test_long_conversations_go_on_in_parts(spark):
    frame = spark.range(50_000).selectExpr("1L as conv_id", "id as turn", "'assistant' as role", "cast(id as string) as text")
    formatted = chat.format_conversations(frame)
    assert formatted.count() > 1
    digest, = chat.transcript_digests(formatted).collect()
    said = "".join(str(i) for i in range(50_000))
    assert (digest.n_turns, digest.loss_sha256) == (50_000, hashlib.sha256(said.encode()).hexdigest())


def test_a_conversation_after_a_full_part_is_its_own(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:  # made-up turns; the first conversation ends where a part and a batch do
        frame = spark.range(20_003).selectExpr("if(id < 20000, 1L, 2L) as conv_id", "id as turn", "'user' as role", "'x' as text")
        formatted = chat.format_conversations(frame)
        assert {(r.conv_id, r.part, r.n_turns) for r in formatted.collect()} == {(1, 0, 20_000), (2, 0, 3)}
        assert {r.conv_id: r.n_turns for r in chat.transcript_digests(formatted).collect()} == {1: 20_000, 2: 3}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_quality_counts_equal_a_plain_version(docs, texts):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen, again = set(), set()
        for window in windows:
            (again if window in seen else seen).add(window)
        repeats = {k + n for k, window in enumerate(windows) if window in again for n in range(5)}
        full = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(got[i])[1:7] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)),
            len(repeats), len(words) < 10 or 100 * len(repeats) > 20 * len(words))
    assert quality.judge_quality(docs.where("false")).count() == 0


def test_outliers_of_a_source_go(spark):
    clean = spark.range(500).selectExpr(
        "id as doc_id", "concat_ws(' ', transform(sequence(1, 30), n -> concat('w', (id + 1) * n % 997))) as text", "'en' as lang", "'s' as source")
    junk = clean.limit(5).selectExpr("doc_id + 1000", "replace(text, ' ', '$$ ')", "lang", "source")
    kept = {r.doc_id for r in quality.judge_quality(clean.union(junk)).where("kept").collect()}
    assert kept == set(range(500))


def test_only_short_texts_may_stray_in_word_length(spark):
    def text(words, letters):  # made-up words, none repeated
        return f"concat_ws(' ', transform(sequence(1, {words}), n -> lpad(cast(n as string), {letters}, 'x')))"

    usual = spark.range(500).selectExpr("id as doc_id", f"{text(300, 5)} as text", "'en' as lang", "'s' as source")
    long, short = (usual.limit(1).selectExpr(f"{i}L", text(words, 7), "lang", "source") for i, words in ((1000, 300), (1001, 12)))
    kept = {r.doc_id for r in quality.judge_quality(usual.union(long).union(short)).where("kept").collect()}
    assert kept == {*range(500), 1001}


def test_limits_of_a_source_grow_out_of_its_language(spark):
    def source(name, docs, letters):  # made-up words, none repeated
        return spark.range(docs).selectExpr(
            "id as doc_id", f"concat_ws(' ', transform(sequence(1, 100), n -> lpad(cast(n as string), {letters}, 'x'))) as text",
            "'en' as lang", f"'{name}' as source")

    corpus = source("usual", 3000, 5).union(source("small", 20, 9)).union(source("medium", 199, 9)).union(source("large", 200, 9))
    kept = {r.source: r["count"] for r in quality.with_quality(corpus, "found").where("found.kept").groupBy("source").count().collect()}
    assert kept == {"usual": 3000, "medium": 199, "large": 200}


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "", "allow"), ("com", "/de/", "block"),
         ("a.com", "/d", "allow"), ("com", "/de/x/", "allow")]


@pytest.mark.parametrize("url, rule, verdict", [
    (None, None, "keep"), ("no url", None, "keep"), ("http://ORG", None, "keep"), ("http://b.org/x", "org/", "allow"),
    ("http://a.Example.org/es/1?x", "example.org/es/", "block"), ("http://example.org?/es/", "example.org", "allow"),
    ("http://notexample.org/es/", "org/", "allow"), ("http://a.com/de/", "a.com/d", "allow"),
    ("http://b.com/de/x", "com/de/", "block"), ("http://b.com/de/x/#", "com/de/x/", "allow"), ("http://b.com/#/de/", None, "keep"),
])
def test_longest_rule_wins(spark, url, rule, verdict):
    pages = spark.createDataFrame([(1, url), (1, url), (2, "http://z.org/")], "page_id bigint, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = urls.judge_pages(pages, rules, default="keep").where("page_id = 1").collect()
    assert [(r.rule, r.verdict) for r in rows] == [(rule, verdict)] * 2
