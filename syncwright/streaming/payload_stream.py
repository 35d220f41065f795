"""Classify landed fetches continuously.

The stream keeps one outcome per ``batch_id``:

* ``dropDuplicates(["batch_id"])`` keeps the seen ids in the state store, so a
  redelivered response arriving in any later micro-batch adds nothing; the
  state lives in the checkpoint and survives restarts;
* each micro-batch is classified with the same batch code as the table job
  and written to ``{out}/epoch={id}`` with overwrite, so a micro-batch replayed
  after a failure replaces its own output instead of adding to it.

The outcome table is therefore exactly the table job's result once the stream
has caught up, and the hourly failure counts are an aggregate of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncwright.operators import payloads as PO
from syncwright.sources.tables import PAYLOAD_SCHEMA, is_folder

OUTCOME_COLUMNS = ["batch_id", "fetched", "failure_status", "message", "fetched_at"]


def stream_table(spark: SparkSession, folder: str, table: str, schema, files_per_trigger=None):
    """A file stream over the table ``{folder}/{table}.parquet``, one file or a
    folder of part files (or over ``folder`` itself when ``table`` is None), with
    a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if table is not None:
        path = f"{folder}/{table}.parquet"
        if is_folder(spark, path):
            return reader.parquet(path)
        # A single file can't be streamed by its own path.
        reader = reader.option("pathGlobFilter", f"{table}.parquet")
    return reader.parquet(folder)


# Seen batch ids are kept for as long as late redeliveries may arrive, so the
# de-duplication state lives in RocksDB rather than on the executor heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def classify_stream(source: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start the outcome stream from a payload stream; returns the query.

    ``trigger`` holds the arguments of ``DataStreamWriter.trigger``, for example
    ``{"processingTime": "1 minute"}``; by default the stream ends once it has
    caught up.
    """
    source.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        outcomes = PO.outcomes(batch).select(*OUTCOME_COLUMNS)
        outcomes.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch_id}")

    return (
        source.dropDuplicates(["batch_id"])
        .writeStream.foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The outcome table written by :func:`classify_stream`."""
    schema = "batch_id bigint, fetched bigint, failure_status int, message string, " \
             "fetched_at timestamp, epoch bigint"
    return spark.read.schema(schema).parquet(out_dir).drop("epoch")


def run_outcome_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                       table: str | None = "api_payloads", files_per_trigger=None) -> DataFrame:
    """Process every payload file available now, then return the outcomes."""
    source = stream_table(spark, folder, table, PAYLOAD_SCHEMA, files_per_trigger)
    classify_stream(source, out_dir, checkpoint).awaitTermination()
    return read_outcomes(spark, out_dir)


def hourly_from_outcomes(outcomes: DataFrame) -> DataFrame:
    return PO.hourly_failures(outcomes)


def outcome_columns(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("batch_id", "fetched", "failure_status", "message")
