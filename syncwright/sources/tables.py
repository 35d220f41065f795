"""Declared schemas and readers for the input tables.

Every reader passes an explicit schema, so no job ever infers one; Parquet
readers then prune to the selected columns and push filters into the scan.
Tables are addressed as ``{root}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_modified", T.StringType()),
    ]
)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DecimalType(10, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("is_open", T.BooleanType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("status_text", T.StringType()),
    ]
)

_S, _I, _B = T.StringType(), T.IntegerType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# System-view snapshots; each row carries the database it was exported from.
CATALOG_SCHEMAS = {
    "sys_schemas": _struct(("db", _S), ("schema_id", _I), ("name", _S)),
    "sys_types": _struct(
        ("db", _S),
        ("user_type_id", _I),
        ("name", _S),
        ("schema_id", _I),
        ("system_type_id", _I),
        ("is_user_defined", _B),
        ("is_table_type", _B),
        ("max_length", _I),
    ),
    "sys_table_types": _struct(
        ("db", _S),
        ("name", _S),
        ("schema_id", _I),
        ("user_type_id", _I),
        ("type_table_object_id", _I),
        ("is_user_defined", _B),
    ),
    "sys_columns": _struct(
        ("db", _S),
        ("object_id", _I),
        ("column_id", _I),
        ("name", _S),
        ("user_type_id", _I),
        ("max_length", _I),
        ("precision", _I),
        ("scale", _I),
        ("is_nullable", _B),
    ),
    "sys_procedures": _struct(
        ("db", _S),
        ("object_id", _I),
        ("name", _S),
        ("schema_id", _I),
        ("create_date", T.TimestampNTZType()),
    ),
    "sys_parameters": _struct(
        ("db", _S),
        ("object_id", _I),
        ("parameter_id", _I),
        ("name", _S),
        ("user_type_id", _I),
        ("max_length", _I),
        ("is_readonly", _B),
    ),
}


# The database that each batch is meant for (``feed_targets``, ``payload_targets``).
TARGET_SCHEMA = _struct(("batch_id", T.LongType()), ("db", _S))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The flattened record feed, ``feed_rows``."""
    return read_table(spark, table_path(root, "feed_rows"), FEED_SCHEMA)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The record store, ``record_store``."""
    return read_table(spark, table_path(root, "record_store"), STORE_SCHEMA)


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed API responses, ``api_payloads``."""
    return read_table(spark, table_path(root, "api_payloads"), PAYLOAD_SCHEMA)


def read_targets(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``batch_id, db``: one target database per batch, repeated rows removed."""
    targets = read_table(spark, table_path(root, name), TARGET_SCHEMA)
    return targets.groupBy("batch_id").agg(F.min("db").alias("db"))


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses stored one file per fetch, named after the fetch's
    batch id (``1000000003.json``), in the ``api_payloads`` schema.

    Each file is one body (``wholetext``); the landing time is the file's
    modification time. Transport fields are null: a landed file is a
    response that arrived.
    """
    raw = spark.read.text(path, wholetext=True)
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return raw.select(
        F.regexp_extract(name, r"^(\d+)", 1).try_cast("long").alias("batch_id"),
        F.col("_metadata.file_path").alias("endpoint"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
        F.lit(None).cast("string").alias("error_code"),
        F.lit(None).cast("int").alias("http_status"),
        F.lit(None).cast("string").alias("status_text"),
    )


def read_catalog(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One catalog snapshot (``sys_schemas``, ``sys_types``, ...)."""
    return read_table(spark, table_path(root, name), CATALOG_SCHEMAS[name])


class Catalog:
    """Lazy access to the six catalog snapshots under one root, each read once
    and with exact repeated rows removed."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        table = f"sys_{name}"
        if table not in CATALOG_SCHEMAS:
            raise AttributeError(name)
        if table not in self._frames:
            self._frames[table] = read_catalog(self._spark, self._root, table).dropDuplicates()
        return self._frames[table]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on whatever storage it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()
