"""Small frames built by the tests themselves."""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from syncwright.sources.tables import FEED_SCHEMA, PAYLOAD_SCHEMA, STORE_SCHEMA

NOW = _dt.datetime(2024, 6, 1)


def feed(spark: SparkSession, rows: list[tuple], batch_id: int = 1) -> DataFrame:
    """Feed rows ``(id, name, value, status, last_modified)`` at positions 0.."""
    data = [(batch_id, pos, *r) for pos, r in enumerate(rows)]
    return spark.createDataFrame(data, FEED_SCHEMA)


def store(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Store rows ``(id, name, value, status, updated_at, is_open)``."""
    return spark.createDataFrame(rows, STORE_SCHEMA)


def payloads(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Payload rows ``(batch_id, body, error_code, http_status, status_text)``."""
    at = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)
    data = [(b, "https://api.example.test/records", at, body, code, status, text)
            for b, body, code, status, text in rows]
    return spark.createDataFrame(data, PAYLOAD_SCHEMA)


def write_tables(root: Path, **frames: DataFrame) -> str:
    """Write frames as ``{root}/{name}.parquet`` folders; returns ``root``."""
    for name, df in frames.items():
        df.write.parquet(str(root / f"{name}.parquet"))
    return str(root)
