"""Quality rules whose limits follow the corpus.

What is normal differs between languages and sources, so fixed cut-offs either
spare junk or hit clean text. Here each language and source gets its own
limits from quantile sketches of its documents: a document is an outlier when a
measure lies far outside the middle half of its group. Sketches of a language's
sources are merged. The limits of a small source are close to those of its
language and turn into its own as it grows.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright.session import run_dir

#: Measures with limits, and the least distance between a quartile and a limit
#: for a text of ``n_words``. The mean word length of clean texts strays by chance,
#: the less the more words it is taken over.
SLACK = {
    "word_length": lambda n_words: 12 / F.sqrt(F.greatest(n_words, F.lit(1))),
    "symbols_per_word": lambda n_words: F.lit(0.25),
    "dup_line_share": lambda n_words: F.lit(0.5),
}
#: Distance of a limit from the quartile, in widths of the middle half.
REACH = 3.0
#: Documents from which a source has limits of its own only.
OWN_LIMITS = 200

WHITE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = 5) -> Column:
    """Words in windows of ``window`` words that the text holds at least twice."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.when(
        F.size(h) >= window,
        F.transform(F.sequence(F.lit(1), F.size(h) - (window - 1)), lambda i: F.xxhash64(F.slice(h, i, window)))))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        starts = _let(ordered, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: F.get(s, i - 1)["hash"].eqNullSafe(x["hash"])
                     | F.get(s, i + 1)["hash"].eqNullSafe(x["hash"])),
            lambda x: x["at"])))
        # Each window adds the words that the one before it doesn't cover.
        return F.aggregate(
            starts, F.struct(F.lit(-window).alias("last"), F.lit(0).alias("words")),
            lambda done, at: F.struct(at.alias("last"),
                                      (done["words"] + F.least(F.lit(window), at - done["last"])).alias("words")),
            lambda done: done["words"])

    return F.coalesce(_let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w))), F.lit(0))


def measures(text: Column) -> Column:
    """Counts of a text, as a struct.

    Words are runs of characters other than ASCII white space. ``word_chars``
    are their code points, ``n_symbols`` the characters ``# * $ % & | < >``,
    ``n_dup_lines`` lines with a word that equal an earlier one, and
    ``n_repeat_words`` words in five-word windows found twice or more.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    full_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_word = _let(F.array_remove(F.split(text, WHITE), ""), lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), repeated_words(w).alias("repeats")))
    by_line = _let(full_lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    return _let(F.struct(by_word.alias("word"), by_line.alias("line"), symbols.alias("symbols")), lambda m: F.struct(
        m["word"]["n"].cast("bigint").alias("n_words"), m["word"]["chars"].cast("bigint").alias("word_chars"),
        m["symbols"].cast("bigint").alias("n_symbols"),
        (m["line"]["n"] - m["line"]["distinct"]).cast("bigint").alias("n_dup_lines"),
        m["word"]["repeats"].cast("bigint").alias("n_repeat_words"),
        ((m["word"]["n"] < 10) | (100 * m["word"]["repeats"] > 20 * m["word"]["n"])).alias("base_failed"),
        (m["word"]["chars"] / F.greatest(m["word"]["n"], F.lit(1))).alias("word_length"),
        (m["symbols"] / F.greatest(m["word"]["n"], F.lit(1))).alias("symbols_per_word"),
        ((m["line"]["n"] - m["line"]["distinct"]) / F.greatest(m["line"]["n"], F.lit(1))).alias("dup_line_share")))


def _blended(name: str) -> Column:
    """Limits of a measure between those of the language and the source's ``own``.

    Up to half of OWN_LIMITS documents they widen until they hold both, then
    they narrow to the source's own. An average would hold neither where the
    two lie far apart.
    """
    own, shared, grown = F.col(f"own.{name}"), F.col(f"shared.{name}"), F.col("n") / OWN_LIMITS
    widened, narrowed = F.least(F.lit(1.0), 2 * grown), F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2 * grown - 1))

    def blend(part: str, wider) -> Column:
        both = wider(own[part], shared[part])
        return (shared[part] + widened * (both - shared[part]) + narrowed * (own[part] - both)).alias(part)

    return F.struct(blend("low", F.least), blend("high", F.greatest), blend("reach", F.greatest)).alias(name)


def _limits(measured: DataFrame, found: str) -> DataFrame:
    """``group_lang, group_source, limits`` for every language and source that
    has documents; ``limits`` holds the quartiles of each measure, and how far
    beyond them a value may lie."""
    sound = measured.select("group_lang", "group_source", f"{found}.*").where("not base_failed")
    sources = sound.groupBy("group_lang", "group_source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in SLACK))
    languages = sources.groupBy("group_lang").agg(*(F.kll_merge_agg_double(m).alias(m) for m in SLACK))

    def bounds(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        return F.struct(low.alias("low"), high.alias("high"), (REACH * (high - low)).alias("reach")).alias(name)

    own = sources.select("group_lang", "group_source", "n", F.struct(*map(bounds, SLACK)).alias("own"))
    shared = languages.select(F.col("group_lang").alias("language"), F.struct(*map(bounds, SLACK)).alias("shared"))
    return own.join(shared, F.col("group_lang").eqNullSafe(F.col("language"))).select(
        "group_lang", "group_source", F.struct(*map(_blended, SLACK)).alias("limits"))


def with_quality(docs: DataFrame, result: str, *, text_column: str = "text", lang_column: str = "lang",
                 source_column: str = "source") -> DataFrame:
    """``docs`` with a struct column ``result``: the :func:`measures` of the text
    and ``kept``, false for documents that fail the base rule (under ten words,
    or over a fifth of them in repeated windows) or are outliers of their
    language and source.

    A null language or source is a group like any other. A column of ``docs``
    named ``result`` is replaced. One row per input row.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c != result]
    path = f"{run_dir(spark, 'quality')}/measured"
    # Column names of docs can't clash with the ones used here inside a struct.
    docs.select(F.struct(*columns).alias("row"), docs[lang_column].alias("group_lang"),
                docs[source_column].alias("group_source"), measures(docs[text_column]).alias("found")) \
        .write.parquet(path)
    measured = spark.read.parquet(path)
    limits = _limits(measured, "found").toDF("lang", "source", "limits")
    judged = measured.join(limits, F.col("group_lang").eqNullSafe(F.col("lang"))
                           & F.col("group_source").eqNullSafe(F.col("source")), "left")
    kept = ~F.col("found.base_failed")
    for name, slack in SLACK.items():
        reach = F.greatest(slack(F.col("found.n_words")), F.col(f"limits.{name}.reach"))
        kept = kept & F.col(f"found.{name}").between(F.col(f"limits.{name}.low") - reach,
                                                     F.col(f"limits.{name}.high") + reach)
    return judged.select(*(F.col("row")[c].alias(c) for c in columns),
                         F.col("found").withField("kept", F.coalesce(kept, F.lit(False))).alias(result))


def judge_quality(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """``doc_id``, the counts of :func:`measures`, ``base_failed`` and ``kept`` of every document."""
    narrow = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"),
                         docs[lang_column].alias("lang"), docs[source_column].alias("source"))
    return with_quality(narrow, "quality").select(
        "doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed", "kept")))
