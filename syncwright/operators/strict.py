"""The strict update: coerce each record, and fail the whole batch on its first
bad record; passing batches update open store rows.

Coercion differs from the lenient normalisation: ids and values take their
leading number (``parseInt`` / ``parseFloat``), blank texts stay blank and are
errors, and the update time is always the job clock. Only the earliest bad row
of a batch is reported, with its first failing rule. Oversized fields (id over
2^31-1, name over 255 or status over 50 UTF-16 units, value reaching 10^8)
also fail the batch, without a message, because staging would reject them.
Duplicate ids are not errors here: the least position wins and later rows are
skipped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright.functions import cents, decimal_prefix, integer_prefix, trim_ws, utf16_longer_than
from syncwright.functions.numbers import INT32_MAX, INTEGER_PREFIX
from syncwright.functions.times import clock
from syncwright.operators.lenient import NAME_MAX_UNITS, STATUS_MAX_UNITS, distinct_rows

STRICT_PREFIX = "Failed to update records: Invalid data in record "


def _missing(text: Column) -> Column:
    """Whether a number counts as 0. White space alone is text without a number."""
    return text.isNull() | (text == "")


def coerce(feed: DataFrame, now: _dt.datetime) -> DataFrame:
    """One row per distinct (batch_id, pos) as the strict path coerces it.

    Adds the helper columns ``id_number`` (double, for range checks),
    ``id_print`` (the parsed id as printed in messages) and ``raw_id``.
    """
    tid = trim_ws(F.col("id"))
    tvalue = trim_ws(F.col("value"))
    id_number = F.when(_missing(F.col("id")), F.lit(0.0)).otherwise(integer_prefix(tid))
    id_digits = F.regexp_extract(tid, INTEGER_PREFIX, 0)
    id_long = F.when(_missing(F.col("id")), F.lit(0)).otherwise(
        F.when(id_digits != "", id_digits.try_cast("long"))
    )
    id_print = F.when(_missing(F.col("id")), F.lit("0")).otherwise(
        F.coalesce(id_digits.try_cast("decimal(38,0)").cast("string"), id_number.cast("string"))
    )
    value = F.when(_missing(F.col("value")), F.lit(0.0)).otherwise(decimal_prefix(tvalue))
    return distinct_rows(feed).select(
        "batch_id",
        "pos",
        id_long.alias("id"),
        F.coalesce(trim_ws(F.col("name")), F.lit("")).alias("name"),
        value.alias("value"),
        F.coalesce(trim_ws(F.col("status")), F.lit("")).alias("status"),
        clock(now).alias("updated_at"),
        F.col("id").alias("raw_id"),
        id_number.alias("id_number"),
        id_print.alias("id_print"),
    )


def row_error(rows: DataFrame) -> DataFrame:
    """Add ``error`` (first failing rule's message, or null) and ``oversize``."""
    pid = F.col("id_print")
    error = (
        F.when(
            F.col("id_number").isNull() | (F.col("id_number") <= 0),
            F.concat(F.lit("Invalid ID: "), F.coalesce(F.col("raw_id"), F.lit("null"))),
        )
        .when(F.col("name") == "", F.concat(F.lit("Empty name for record ID: "), pid))
        .when(F.col("value").isNull(), F.concat(F.lit("Invalid value for record ID: "), pid))
        .when(F.col("status") == "", F.concat(F.lit("Empty status for record ID: "), pid))
    )
    oversize = (
        (F.col("id_number") > INT32_MAX)
        | utf16_longer_than(F.col("name"), NAME_MAX_UNITS)
        | utf16_longer_than(F.col("status"), STATUS_MAX_UNITS)
        | cents(F.col("value")).isNull()
    )
    return rows.withColumn("error", error).withColumn(
        "oversize", F.coalesce(oversize, F.lit(False))
    )


def batch_outcomes(checked: DataFrame) -> DataFrame:
    """Per batch: ``failed``, ``strict_error`` (earliest bad row, numbered from
    1) and the row count."""
    first_bad = F.min(F.when(F.col("error").isNotNull(), F.struct("pos", "error")))
    agg = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        first_bad.alias("bad"),
        F.max(F.col("oversize").cast("int")).alias("oversize"),
    )
    message = F.when(
        F.col("bad").isNotNull(),
        F.concat(
            F.lit(STRICT_PREFIX),
            (F.col("bad.pos") + F.lit(1)).cast("string"),
            F.lit(": "),
            F.col("bad.error"),
        ),
    )
    return agg.select(
        "batch_id",
        "rows",
        (F.col("bad").isNotNull() | (F.col("oversize") == 1)).alias("failed"),
        message.alias("strict_error"),
    )


def staged_rows(checked: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Rows of passing batches, typed for staging, least position per id."""
    failed = outcomes.filter("failed").select("batch_id")
    rows = checked.join(failed, "batch_id", "left_anti")
    first = rows.groupBy("batch_id", "id").agg(
        F.min(F.struct("pos", "name", "value", "status", "updated_at")).alias("r")
    )
    return first.select(
        "batch_id",
        F.col("r.pos").alias("pos"),
        "id",
        F.col("r.name").alias("name"),
        cents(F.col("r.value")).alias("value"),
        F.col("r.status").alias("status"),
        F.col("r.updated_at").alias("updated_at"),
    )
