"""Allow and block rules for urls, applied by a sort-merge range join.

A rule names a host and the start of a path. Written with the host's labels
reversed (``org.example/`` and then the path), everything below a rule is one
interval of keys that starts with the rule's own key. Urls and rules are sorted
together, and a sweep carries the stack of rules that are nested around the
last rule it has passed: the rules that fit a url are on it. A url is looked up
once per level of its host, because a rule also covers all subdomains.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwright.session import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url, empty where it has none."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1))


def _key(labels: Column, path: Column) -> Column:
    # No host holds a slash, so hosts and paths can't run into each other.
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path)


def _stacked(rules: DataFrame) -> DataFrame:
    """Each rule's key and its stack: the rules of the same host around it and
    itself, shortest first."""
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                         "verdict").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    starts = rules.select("host", "path", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")), lambda n: F.substr("path", F.lit(1), n))).alias("start"))
    outer = rules.toDF("host", "start", "verdict")
    stacks = starts.join(outer, ["host", "start"]).groupBy("host", "path").agg(F.array_sort(F.collect_list(
        F.struct(F.length("start").alias("size"), F.col("start").alias("path"), "verdict"))).alias("stack"))
    return stacks.select(_key(F.split("host", r"\."), F.col("path")).alias("key"),
                         F.struct("host", "stack").alias("passed"))


def url_verdicts(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``url, host, path, rule, verdict`` for every different ``url``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all
    subdomains if the url's path starts with the rule's. The longest rule wins,
    and of equally long ones that with the longer host. ``rule`` is the winner's
    host and path, null if none fits; then ``default`` is the verdict. A null url
    or one without ``://`` has an empty host and path.
    """
    spark = urls.sparkSession
    stacked = _stacked(rules)
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    host, path = host_and_path(F.col("url"))
    urls = urls.select("url").distinct().select("url", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    levels = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))),
                         lambda n: F.slice(labels, -n, n))
    lookups = urls.select("url", "host", "path", F.explode(levels).alias("level")).select(
        _key(F.col("level"), F.col("path")).alias("key"), F.lit(None).cast(stacked.schema["passed"].dataType).alias("passed"),
        "url", "host", "path", F.array_join("level", ".").alias("level"))

    # Sorted ranges are written down, so that their numbers stay the same. Urls
    # of one key may fill several ranges; the rule with that key comes first.
    rows = lookups.unionByName(stacked, allowMissingColumns=True) \
        .repartitionByRange("key", F.when(F.col("level").isNotNull(), F.xxhash64("url"))).withColumn("range", F.spark_partition_id())
    folder = f"{run_dir(spark, 'url_rules')}/sorted"
    rows.write.parquet(folder)
    rows = spark.read.parquet(folder)
    # A range starts with the last rule of the ranges before it.
    entry = rows.groupBy("range").agg(F.max(F.when(F.col("passed").isNotNull(), F.struct("key", "passed"))).alias("rule"))
    entry = entry.select("range", F.max("rule").over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))["passed"].alias("entered"))
    sweep = Window.partitionBy("range").orderBy("key", F.col("passed").isNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = rows.withColumn("passed", F.last("passed", ignorenulls=True).over(sweep)).where("level is not null") \
        .join(entry, "range").withColumn("passed", F.coalesce("passed", "entered"))

    fitting = F.when(F.col("passed.host") == F.col("level"), F.try_element_at(F.filter(
        "passed.stack", lambda rule: F.startswith("path", rule["path"])), F.lit(-1)))
    best = swept.withColumn("fit", fitting).groupBy("url", "host", "path").agg(F.max(F.when(
        F.col("fit").isNotNull(), F.struct(
            (F.length("level") + F.col("fit.size")).alias("size"), F.length("level").alias("host_size"),
            F.concat("level", "fit.path").alias("rule"), F.col("fit.verdict").alias("verdict")))).alias("best"))
    return best.select("url", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, *, default: str = "allow", id_column: str = "page_id",
                url_column: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page, a row for each row;
    see :func:`url_verdicts`."""
    pages = pages.select(pages[id_column].alias("page_id"), pages[url_column].cast("string").alias("page_url"))
    verdicts = url_verdicts(pages.select(F.col("page_url").alias("url")), rules, default)
    return pages.join(verdicts, F.col("page_url").eqNullSafe(F.col("url"))) \
        .select("page_id", "host", "path", "rule", "verdict")
