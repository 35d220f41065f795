"""Catalog jobs over system-view snapshots of many databases.

Every relation carries ``db`` and every join matches on it, so one job audits
or renders any number of databases. Names compare exactly (binary, case
sensitive), and exact repeated rows are removed on read.

Two tools are re-expressed here:

* the contract audit -- does the record table type exist, does the update
  procedure exist, and does it take the table type as ``@RecordData``;
* the DDL script -- one ``CREATE TYPE .. AS TABLE`` statement per user-defined
  table type, in schema then type name order.

Per-type and per-database text is assembled with ``array_sort`` over
``collect_list`` of (order, text) pairs; a type has at most 1,024 columns, so
those arrays stay small.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwright.sources.tables import Catalog

# Objects of the record contract.
RECORD_TYPE = "RecordDataType"
UPDATE_PROCEDURE = "sp_UpdateOpenRecords"
RECORD_PARAMETER = "@RecordData"
CONTRACT_SCHEMA = "dbo"


class Contract(NamedTuple):
    """Names of the objects that a database needs to take record updates."""

    record_type: str = RECORD_TYPE
    procedure: str = UPDATE_PROCEDURE
    parameter: str = RECORD_PARAMETER

    @property
    def no_type(self) -> str:
        return f'User-defined table type "{self.record_type}" does not exist'

    @property
    def no_procedure(self) -> str:
        return f'Stored procedure "{self.procedure}" does not exist'

    @property
    def no_parameter(self) -> str:
        return f"Stored procedure missing {self.parameter} parameter"


RECORD_CONTRACT = Contract()

# Type names whose columns print a length, and those that print
# precision and scale; nchar and nvarchar lengths are stored in bytes.
SIZED_TYPES = ["char", "varchar", "nchar", "nvarchar", "binary", "varbinary"]
WIDE_TYPES = ["nchar", "nvarchar"]
SCALED_TYPES = ["decimal", "numeric"]

# The column lines of the record table type as the update stages it.
RECORD_TYPE_LAYOUT = ",\n".join(
    [
        "    [Id] int NOT NULL",
        "    [Name] nvarchar(255) NOT NULL",
        "    [Value] decimal(10,2) NOT NULL",
        "    [Status] nvarchar(50) NOT NULL",
        "    [UpdatedAt] datetime2 NOT NULL",
    ]
)


def user_table_types(cat: Catalog) -> DataFrame:
    """User-defined table types whose schema exists, with the schema name."""
    schemas = cat.schemas.select("db", "schema_id", F.col("name").alias("schema_name"))
    return (
        cat.table_types.filter(F.col("is_user_defined"))
        .join(schemas, ["db", "schema_id"])
        .select(
            "db",
            "schema_name",
            F.col("name").alias("type_name"),
            "user_type_id",
            "type_table_object_id",
        )
    )


def typed_columns(cat: Catalog) -> DataFrame:
    """Columns of user table types that have a type row, with its name."""
    types = cat.types.select(
        "db", F.col("user_type_id").alias("col_type_id"), F.col("name").alias("data_type")
    )
    cols = cat.columns.select(
        "db",
        F.col("object_id").alias("type_table_object_id"),
        "column_id",
        F.col("name").alias("column_name"),
        F.col("user_type_id").alias("col_type_id"),
        "max_length",
        "precision",
        "scale",
        "is_nullable",
    )
    return (
        user_table_types(cat)
        .join(cols, ["db", "type_table_object_id"])
        .join(types, ["db", "col_type_id"])
        .select(
            "db",
            "user_type_id",
            "schema_name",
            "type_name",
            "column_id",
            "column_name",
            "data_type",
            "max_length",
            "precision",
            "scale",
            "is_nullable",
        )
    )


def column_definition(
    name: Column, data_type: Column, max_length: Column, precision: Column, scale: Column,
    is_nullable: Column,
) -> Column:
    """``    [name] type(size) NULL|NOT NULL`` as the DDL script renders it."""
    length = F.when(max_length == -1, F.lit("MAX")).otherwise(
        F.when(data_type.isin(WIDE_TYPES), F.floor(max_length / 2)).otherwise(max_length)
        .cast("string")
    )
    suffix = (
        F.when(data_type.isin(SIZED_TYPES), F.concat(F.lit("("), length, F.lit(")")))
        .when(
            data_type.isin(SCALED_TYPES),
            F.concat(F.lit("("), precision.cast("string"), F.lit(","), scale.cast("string"),
                     F.lit(")")),
        )
        .otherwise(F.lit(""))
    )
    nullability = F.when(is_nullable, F.lit(" NULL")).otherwise(F.lit(" NOT NULL"))
    return F.concat(F.lit("    ["), name, F.lit("] "), data_type, suffix, nullability)


def column_definitions(cat: Catalog) -> DataFrame:
    cols = typed_columns(cat)
    return cols.select(
        "db",
        "user_type_id",
        "schema_name",
        "type_name",
        "column_id",
        column_definition(
            F.col("column_name"), F.col("data_type"), F.col("max_length"),
            F.col("precision"), F.col("scale"), F.col("is_nullable"),
        ).alias("definition"),
    )


def _joined_in_order(order: str, text: str, sep: str) -> Column:
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order), F.col(text))))
    return F.array_join(F.transform(pairs, lambda p: p[text]), sep)


def type_layouts(cat: Catalog) -> DataFrame:
    """Per user table type with at least one rendered column: its column lines
    joined by a comma and a line feed, in column order, and their count."""
    return column_definitions(cat).groupBy("db", "user_type_id").agg(
        _joined_in_order("column_id", "definition", ",\n").alias("layout"),
        F.count(F.lit(1)).alias("columns"),
    )


def type_statements(cat: Catalog) -> DataFrame:
    """One ``CREATE TYPE`` statement per user table type; null text for a type
    with no rendered column."""
    ddl = F.concat(
        F.lit("\nCREATE TYPE ["),
        F.col("schema_name"),
        F.lit("].["),
        F.col("type_name"),
        F.lit("] AS TABLE\n(\n"),
        F.col("layout"),
        F.lit("\n);\nGO\n\n"),
    )
    return (
        user_table_types(cat)
        .join(type_layouts(cat), ["db", "user_type_id"], "left")
        .select("db", "user_type_id", "schema_name", "type_name", ddl.alias("ddl"))
    )


def render_table_ddl(cat: Catalog) -> DataFrame:
    """:func:`type_statements`, numbered per db by (schema name, type name)."""
    order = Window.partitionBy("db").orderBy("schema_name", "type_name", "user_type_id")
    return type_statements(cat).select(
        "db", F.row_number().over(order).cast("int").alias("seq"), "schema_name", "type_name", "ddl"
    )


def deploy_table_types(cat: Catalog, source: str) -> DataFrame:
    """What every other database needs to have the table types of ``source``.

    One row per database and type of ``source`` that is missing there ('create')
    or that none of its types of that name defines alike ('replace'), with the
    source's statement, whether the schema is missing too, and how many
    procedures take a type that is to be replaced and must be dropped first.
    """
    names = ["schema_name", "type_name"]
    statements = type_statements(cat).withColumn("digest", F.sha2("ddl", 256))
    wanted = statements.filter((F.col("db") == source) & F.col("ddl").isNotNull()).groupBy(*names).agg(
        F.min_by(F.struct("digest", "ddl"), "user_type_id").alias("wanted"))
    # The types of one database meet all databases; their texts only join the result.
    keys = F.broadcast(wanted.select(*names, F.col("wanted.digest").alias("wanted_digest")))
    namesakes = statements.filter(F.col("db") != source).drop("ddl").join(keys, names)
    used = cat.parameters.select("db", "user_type_id", "object_id").distinct()
    dependents = namesakes.join(used, ["db", "user_type_id"]).groupBy("db", *names).agg(
        F.count_distinct("object_id").alias("dependents"))
    present = namesakes.groupBy("db", *names).agg(
        F.max(F.coalesce(F.col("digest") == F.col("wanted_digest"), F.lit(False))).alias("alike"))
    schemas = cat.schemas.select("db", F.col("name").alias("schema_name"), F.lit(True).alias("has_schema")).distinct()
    databases = cat.schemas.filter(F.col("db") != source).select("db").distinct()
    return (
        databases.crossJoin(keys.drop("wanted_digest"))
        .join(present, ["db", *names], "left")
        .filter(~F.coalesce(F.col("alike"), F.lit(False)))
        .join(schemas, ["db", "schema_name"], "left")
        .join(dependents, ["db", *names], "left")
        .join(wanted, names)
        .select(
            "db",
            *names,
            F.when(F.col("alike").isNull(), F.lit("create")).otherwise(F.lit("replace")).alias("action"),
            F.col("has_schema").isNull().alias("needs_schema"),
            F.coalesce(F.col("dependents"), F.lit(0)).cast("long").alias("dependents"),
            F.col("wanted.ddl").alias("ddl"),
        )
    )


def ddl_script_per_db(cat: Catalog) -> DataFrame:
    """Per database, its statements concatenated in order; null when any
    statement is null."""
    stmts = render_table_ddl(cat)
    return stmts.groupBy("db").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_if(F.col("ddl").isNull()).alias("__nulls"),
        _joined_in_order("seq", "ddl", "").alias("__script"),
    ).select(
        "db",
        "statements",
        F.when(F.col("__nulls") == 0, F.col("__script")).alias("script"),
    )


def record_types(cat: Catalog) -> DataFrame:
    """Per database, its ``dbo.RecordDataType`` user table type, if any."""
    return user_table_types(cat).filter(
        (F.col("schema_name") == CONTRACT_SCHEMA) & (F.col("type_name") == RECORD_TYPE)
    )


def record_type_drift(cat: Catalog) -> DataFrame:
    """Databases grouped by the exact layout of their record table type."""
    layouts = record_types(cat).join(type_layouts(cat), ["db", "user_type_id"])
    return layouts.groupBy("layout").agg(
        F.count_distinct("db").alias("dbs"),
        F.array_sort(F.collect_set("db")).alias("db_list"),
    )


def record_type_shape_check(cat: Catalog) -> DataFrame:
    """Per database with a record table type: does it match the staged layout."""
    layouts = record_types(cat).join(type_layouts(cat), ["db", "user_type_id"], "left")
    return layouts.groupBy("db").agg(
        F.max(F.coalesce(F.col("layout") == F.lit(RECORD_TYPE_LAYOUT), F.lit(False)))
        .alias("matches"),
        F.max(F.coalesce(F.col("columns"), F.lit(0))).cast("long").alias("columns"),
    )


def _databases(cat: Catalog) -> DataFrame:
    frames = [cat.schemas, cat.table_types, cat.procedures, cat.parameters, cat.types]
    dbs = frames[0].select("db")
    for f in frames[1:]:
        dbs = dbs.union(f.select("db"))
    return dbs.distinct()


def _record_parameters(
    cat: Catalog, contract: Contract = RECORD_CONTRACT
) -> tuple[DataFrame, DataFrame]:
    """The dbs where the contract's procedure exists in schema ``dbo``, and its
    record parameters whose type exists, with the type name."""
    dbo = cat.schemas.filter(F.col("name") == CONTRACT_SCHEMA).select("db", "schema_id")
    procs = (
        cat.procedures.filter(F.col("name") == contract.procedure)
        .join(dbo, ["db", "schema_id"], "left_semi")
        .select("db", "object_id")
    )
    types = cat.types.select("db", "user_type_id", F.col("name").alias("type_name"))
    params = (
        cat.parameters.filter(F.col("name") == contract.parameter)
        .join(procs, ["db", "object_id"], "left_semi")
        .join(types, ["db", "user_type_id"])
        .groupBy("db")
        .agg(
            F.min(F.struct("parameter_id", "type_name", "max_length", "is_readonly")).alias("p")
        )
    )
    return procs.select("db").distinct(), params


def record_parameter_details(cat: Catalog) -> DataFrame:
    """Per database with ``dbo.sp_UpdateOpenRecords``: its ``@RecordData``
    parameter's type, size and read-only flag."""
    procs, params = _record_parameters(cat)
    return procs.join(params, "db", "left").select(
        "db",
        F.col("p").isNotNull().alias("found"),
        F.col("p.type_name").alias("type_name"),
        F.col("p.max_length").alias("max_length"),
        F.col("p.is_readonly").alias("is_readonly"),
    )


def audit_record_contract(cat: Catalog, contract: Contract = RECORD_CONTRACT) -> DataFrame:
    """Per database: existence flags and the ordered list of contract issues."""
    type_dbs = (
        cat.table_types.filter(F.col("name") == contract.record_type).select("db").distinct()
        .withColumn("type_exists", F.lit(True))
    )
    proc_dbs = (
        cat.procedures.filter(F.col("name") == contract.procedure).select("db").distinct()
        .withColumn("proc_exists", F.lit(True))
    )
    _, params = _record_parameters(cat, contract)
    joined = (
        _databases(cat)
        .join(type_dbs, "db", "left")
        .join(proc_dbs, "db", "left")
        .join(params, "db", "left")
    )
    type_exists = F.coalesce(F.col("type_exists"), F.lit(False))
    proc_exists = F.coalesce(F.col("proc_exists"), F.lit(False))
    param_issue = F.when(F.col("p").isNull(), F.lit(contract.no_parameter)).when(
        F.col("p.type_name") != contract.record_type,
        F.concat(
            F.lit(f"{contract.parameter} parameter type is "),
            F.col("p.type_name"),
            F.lit(f", expected {contract.record_type}"),
        ),
    )
    issues = F.array_compact(
        F.array(
            F.when(~type_exists, F.lit(contract.no_type)),
            F.when(~proc_exists, F.lit(contract.no_procedure)),
            F.when(proc_exists, param_issue),
        )
    )
    return joined.select(
        "db",
        type_exists.alias("type_exists"),
        proc_exists.alias("proc_exists"),
        issues.alias("issues"),
    )


def audit_issue_counts(cat: Catalog) -> DataFrame:
    """How many databases list each issue, plus the clean ones (issue null)."""
    audit = audit_record_contract(cat)
    per_issue = (
        audit.select(F.explode("issues").alias("issue"), "db")
        .groupBy("issue")
        .agg(F.count_distinct("db").alias("dbs"))
    )
    clean = audit.agg(F.count_if(F.size("issues") == 0).alias("dbs")).select(
        F.lit(None).cast("string").alias("issue"), "dbs"
    )
    return per_issue.unionByName(clean)


def sync_ready_databases(cat: Catalog) -> DataFrame:
    """Databases whose audit is clean and whose record type is staged-shaped."""
    clean = audit_record_contract(cat).filter(F.size("issues") == 0).select("db")
    shaped = record_type_shape_check(cat).filter("matches").select("db")
    return clean.join(shaped, "db")
