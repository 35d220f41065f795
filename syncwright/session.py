"""Session settings and the shared work folder.

The jobs depend on three session properties:

* a UTC session time zone, so that ``timestamp`` values print as UTC and casts
  between ``timestamp`` and ``timestamp_ntz`` do not shift;
* adaptive query execution with skew-join splitting, because one record id (or
  one feed batch) may carry a large share of all rows;
* a shared checkpoint folder (``spark.checkpoint.dir``), where jobs write the
  intermediate tables that cut long lineages and the outputs they publish.
"""

from __future__ import annotations

import datetime as _dt
import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. They are session-scoped SQL settings, so
# applying them does not affect other sessions of the same application.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
    # Jobs write every record several times; this takes a third less than the default.
    "spark.sql.parquet.compression.codec": "zstd",
    # Response bodies and texts are large rows: each Python worker holds a batch of them.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8MB",
}

# Clock used when a job is given no ``now`` and the session sets none. A job's
# clock must be fixed for the whole run so that reruns write the same snapshot.
DEFAULT_CLOCK = _dt.datetime(2024, 6, 1, 0, 0, 0)
CLOCK_SETTING = "spark.syncwright.now"


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to the session and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def job(fn):
    """Mark a job entry point ``(spark, root, ...)``: apply the job settings
    to the session before building the plan."""

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs):
        configure(spark)
        return fn(spark, root, *args, **kwargs)

    return run


def resolve_now(spark: SparkSession, now=None) -> _dt.datetime:
    """The job clock: the argument, else the session setting, else the default."""
    if now is None:
        now = spark.conf.get(CLOCK_SETTING, None) or DEFAULT_CLOCK
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now.replace("T", " "))
    if now.tzinfo is not None:
        now = now.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    # Stored times keep millisecond precision.
    return now.replace(microsecond=(now.microsecond // 1000) * 1000)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the SparkContext.

    On a cluster an unset folder is an error: jobs never fall back to a
    machine-local folder there. In local mode (one machine, as in tests) a
    fresh temporary folder is set when none is.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="syncwright-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir) before running jobs"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/syncwright/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
