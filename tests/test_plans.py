"""Physical-plan checks: the record pipeline stays in the JVM, never funnels
rows through one partition, and scans read only what they need."""

from __future__ import annotations

from syncwright.plans import feed_jobs, paging_jobs, strict_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lenient_pipeline_has_no_python_and_no_single_partition(spark, data_dir):
    sync = feed_jobs.lenient_sync(spark, str(data_dir / "sf0.001"))
    for df in (sync.rejects, sync.summary, sync.new_store, sync.failures):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text
        assert "SinglePartition" not in text


def test_strict_pipeline_has_no_single_partition(spark, data_dir):
    job = strict_jobs._strict(spark, str(data_dir / "sf0.001"), None)
    assert "SinglePartition" not in plan(job.new_store)
    assert "SinglePartition" not in plan(job.summary)


def test_open_records_scan_is_pruned_and_filtered(spark, data_dir):
    df = paging_jobs.open_total(spark, str(data_dir / "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<is_open:boolean>" in text
    page = paging_jobs.page_open_records(spark, str(data_dir / "sf0.001"))
    text = plan(page)
    for pushed in ("EqualTo(is_open,true)", "GreaterThanOrEqual(id,"):
        assert pushed in text
    assert "TakeOrderedAndProject" in text


def test_hot_id_join_is_split_by_adaptive_execution(spark):
    """One (batch, id) carries most rows (made-up data); with broadcasts off
    the validation join must run as a skew-split sort-merge join."""
    from pyspark.sql import functions as F

    from builders import NOW
    from syncwright.operators import lenient as L

    hot = spark.range(200_000).select(
        F.lit(1).cast("long").alias("batch_id"),
        F.col("id").alias("pos"),
        F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise(F.lit("1000"))
        .alias("id"),
        F.lit("name").alias("name"),
        F.lit("1").alias("value"),
        F.lit("ok").alias("status"),
        F.lit(None).cast("string").alias("last_modified"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        classified = L.classify(L.field_rule_flags(L.normalize(hot, NOW)))
        rows = classified.collect()
        # ids 10, 20, ..., 199990 (1000 among them); 0 is not a valid id
        assert sum(r["accepted"] for r in rows) == 19_999
        text = classified._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in text
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
