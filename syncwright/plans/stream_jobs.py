"""Streaming jobs over a table folder, run until the available files are done.

Each run keeps its checkpoint and outputs in a fresh folder under the shared
checkpoint folder; a long-running deployment passes stable folders to the
functions in :mod:`syncwright.streaming` instead, and restarts from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncwright.session import job, resolve_now, run_dir
from syncwright.sources.ranges import read_ranges
from syncwright.sources.tables import read_store
from syncwright.streaming import feed_stream, payload_stream


@job
def _outcomes(spark: SparkSession, root: str, job: str) -> DataFrame:
    base = run_dir(spark, job)
    return payload_stream.run_outcome_stream(spark, root, f"{base}/outcomes", f"{base}/checkpoint")


@job
def stream_payload_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome per fetch, classified as a stream with one final row per batch."""
    return payload_stream.outcome_columns(_outcomes(spark, root, "stream_payload_outcomes"))


@job
def windowed_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """Hourly fetch and failure counts computed from the outcome stream."""
    return payload_stream.hourly_from_outcomes(_outcomes(spark, root, "windowed_fetch_failures"))


@job
def stream_sync_feed(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Lenient sync run as a stream over the feed; returns the final summary."""
    now = resolve_now(spark, now)
    base = run_dir(spark, "stream_sync_feed")
    published = feed_stream.run_sync_stream(
        spark, root, read_store(spark, root), now, f"{base}/out", f"{base}/checkpoint")
    return read_ranges(spark, f"{published}/summary", feed_stream.SUMMARY_SCHEMA)
