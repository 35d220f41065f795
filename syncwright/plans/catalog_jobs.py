"""Catalog jobs over the ``sys_*`` snapshots in a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.operators import catalog as C
from syncwright.session import job
from syncwright.sources.tables import Catalog


@job
def user_table_types(spark: SparkSession, root: str) -> DataFrame:
    """Per database, its user-defined table types whose schema exists."""
    return C.user_table_types(Catalog(spark, root))


@job
def typed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns of every user table type with their data type names."""
    return C.typed_columns(Catalog(spark, root))


@job
def column_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Each table-type column rendered as its line of a CREATE TYPE statement."""
    return C.column_definitions(Catalog(spark, root)).select(
        "db", "user_type_id", "column_id", "definition"
    )


@job
def render_table_ddl(spark: SparkSession, root: str) -> DataFrame:
    """One CREATE TYPE statement per user table type, numbered per database."""
    return C.render_table_ddl(Catalog(spark, root))


@job
def ddl_script_per_db(spark: SparkSession, root: str) -> DataFrame:
    """Per database, all its CREATE TYPE statements as one script."""
    return C.ddl_script_per_db(Catalog(spark, root))


@job
def record_type_drift(spark: SparkSession, root: str) -> DataFrame:
    """Databases grouped by the exact column layout of dbo.RecordDataType."""
    return C.record_type_drift(Catalog(spark, root))


@job
def record_type_shape_check(spark: SparkSession, root: str) -> DataFrame:
    """Per database, whether dbo.RecordDataType has the staged five columns."""
    return C.record_type_shape_check(Catalog(spark, root))


@job
def audit_record_contract(spark: SparkSession, root: str) -> DataFrame:
    """Per database, existence flags and ordered contract issues."""
    return C.audit_record_contract(Catalog(spark, root))


@job
def audit_issue_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many databases list each issue, and how many are clean."""
    return C.audit_issue_counts(Catalog(spark, root))


@job
def sync_ready_databases(spark: SparkSession, root: str) -> DataFrame:
    """Databases with a clean audit and a staged-shaped record type."""
    return C.sync_ready_databases(Catalog(spark, root))


@job
def record_parameter_details(spark: SparkSession, root: str) -> DataFrame:
    """Per database, the @RecordData parameter of the update procedure."""
    return C.record_parameter_details(Catalog(spark, root))


@job
def deploy_table_types(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Statements that bring all databases to the table types of ``source`` (by
    default the first database by name), and what stands in their way."""
    cat = Catalog(spark, root)
    if source is None:
        source = cat.schemas.agg(F.min("db")).first()[0] or ""
    return C.deploy_table_types(cat, source)
