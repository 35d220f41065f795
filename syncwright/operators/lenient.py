"""The lenient sync's record pipeline: normalise, validate, keep the first valid
record per id, explain every reject, and decide which batches fail staging.

Rules (per feed batch; a batch is one API call):

* Rows repeating ``(batch_id, pos)`` are redeliveries and count once.
* Texts are trimmed of JavaScript white space. An id is valid when its trimmed
  text is ``+``-optional digits worth 1..2,147,483,647. A name (null as empty)
  must have 1..255 UTF-16 units. Values and statuses get defaults, so their
  rules never fire.
* Per (batch, parsed id) the field-valid row with the least ``pos`` is
  accepted. Every later row with that id -- valid or not -- is a duplicate,
  and its message names the accepted row's index among the batch's accepted
  rows (not its input position). An earlier invalid row does not claim the id.
* An accepted row fails its whole batch at staging when its status is over 50
  units, its value rounds to 10^8 or more, or its time is not ISO 8601.

The window the reference loop implies -- ``min(pos)`` over (batch, id) -- is a
group-by here, so a hot id is pre-aggregated map-side instead of being sorted
in one task; the per-batch index uses the bucketed rank.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright.functions import (
    blank_to,
    cents,
    is_js_number,
    js_number,
    trim_ws,
    updated_at_or_now,
    utf16_longer_than,
    valid_record_id,
)
from syncwright.operators.ranking import bucketed_rank, null_safe_key
from syncwright.operators.skew import spread_join

# Messages of the lenient validation, in rule order.
MSG_BAD_ID = "Invalid or missing ID"
MSG_NO_NAME = "Name is required"
MSG_LONG_NAME = "Name exceeds maximum length (255 characters)"
MSG_DUPLICATE = "Duplicate ID found at index "

# Staging limits of the record table type: NVARCHAR(255) name, NVARCHAR(50)
# status, DECIMAL(10,2) value.
NAME_MAX_UNITS = 255
STATUS_MAX_UNITS = 50

# Staging rules, in the order a failing row is classified.
RULE_STATUS = "status_too_long"
RULE_VALUE = "value_out_of_range"
RULE_TIME = "bad_timestamp"

NORMALIZED_COLUMNS = ["batch_id", "pos", "id_text", "id", "name", "value", "status", "updated_at"]


def distinct_rows(feed: DataFrame) -> DataFrame:
    """One row per (batch_id, pos): redelivered copies are identical."""
    return feed.dropDuplicates(["batch_id", "pos"])


def normalize(feed: DataFrame, now: _dt.datetime, defaulted: bool = False) -> DataFrame:
    """Normalised fields plus the columns the validators need.

    Output: the :data:`NORMALIZED_COLUMNS` and ``long_name``,
    ``long_status``, ``value_cents`` and ``time_ok``. Each step is its own
    projection, so trimmed text and parsed numbers are computed once per row.
    With ``defaulted``, ``value_defaulted`` and ``status_defaulted`` tell whether
    the record had no readable value or status of its own.
    """
    flags = {
        "value_defaulted": ~F.coalesce(is_js_number(F.col("__value")), F.lit(False)),
        "status_defaulted": F.coalesce(F.col("__status") == "", F.lit(True)),
    } if defaulted else {}
    trimmed = distinct_rows(feed).select(
        "batch_id",
        "pos",
        F.col("id").alias("id_text"),
        trim_ws(F.col("id")).alias("__id"),
        F.coalesce(trim_ws(F.col("name")), F.lit("")).alias("name"),
        trim_ws(F.col("value")).alias("__value"),
        trim_ws(F.col("status")).alias("__status"),
        "last_modified",
    )
    parsed = trimmed.select(
        "batch_id",
        "pos",
        "id_text",
        valid_record_id(F.col("__id")).alias("id"),
        "name",
        js_number(F.col("__value")).alias("value"),
        blank_to(F.col("__status"), "Unknown").alias("status"),
        updated_at_or_now(F.col("last_modified"), now).alias("updated_at"),
        "last_modified",
        *[flag.alias(name) for name, flag in flags.items()],
    )
    return parsed.select(
        *NORMALIZED_COLUMNS,
        utf16_longer_than(F.col("name"), NAME_MAX_UNITS).alias("long_name"),
        utf16_longer_than(F.col("status"), STATUS_MAX_UNITS).alias("long_status"),
        cents(F.col("value")).alias("value_cents"),
        (
            F.col("last_modified").isNull()
            | (F.col("last_modified") == "")
            | F.col("updated_at").isNotNull()
        ).alias("time_ok"),
        *flags,
    )


def field_rule_flags(rows: DataFrame) -> DataFrame:
    """Add the three field-rule flags and ``field_ok``."""
    return (
        rows.withColumn("bad_id", F.col("id").isNull())
        .withColumn("no_name", F.col("name") == "")
        .withColumn("field_ok", ~(F.col("bad_id") | F.col("no_name") | F.col("long_name")))
    )


# Columns that decide which rows are accepted, and which batches can be staged.
VERDICT_COLUMNS = ["batch_id", "pos", "id", "bad_id", "no_name", "long_name", "field_ok"]
STAGING_COLUMNS = ["long_status", "value_cents", "time_ok"]
# The other fields that a record brings to the store.
RECORD_FIELDS = ["name", "status", "updated_at"]
# All that updating the store takes.
UPDATE_COLUMNS = [*VERDICT_COLUMNS, *STAGING_COLUMNS, *RECORD_FIELDS]


def field_errors_array(bad_id: Column, no_name: Column, long_name: Column) -> Column:
    return F.array_compact(
        F.array(
            F.when(bad_id, F.lit(MSG_BAD_ID)),
            F.when(no_name, F.lit(MSG_NO_NAME)),
            F.when(long_name, F.lit(MSG_LONG_NAME)),
        )
    )


def survivors(flagged: DataFrame) -> DataFrame:
    """Accepted rows' keys: per (batch_id, id) the least pos among field-valid
    rows, with ``seq``, the survivor's 0-based rank among its batch's accepted
    rows."""
    firsts = (
        flagged.filter("field_ok")
        .groupBy("batch_id", "id")
        .agg(F.min("pos").alias("first_pos"))
    )
    return bucketed_rank(firsts, ["batch_id"], "first_pos", "seq")


def record_key(batch_id: Column, record_id: Column) -> Column:
    """One number for a batch and a valid id; null for an invalid one."""
    return F.when(record_id.isNotNull(), F.xxhash64(batch_id, record_id))


def classify(flagged: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Every distinct row with ``accepted``, ``first_pos``, ``seq`` (rank of the
    accepted row of its id) and ``duplicate``.

    The join key spreads invalid ids (null) so they do not pile up in one
    task. Valid ids that fill much of a batch are spread where ``hot`` names their
    :func:`record_key`; otherwise adaptive skew-join handling splits them.
    """
    keys = survivors(flagged).select(
        F.col("batch_id").alias("__batch"), F.col("id").alias("__key"), "first_pos", "seq"
    )
    joined = spread_join(
        flagged,
        keys,
        (F.col("batch_id") == F.col("__batch"))
        & (null_safe_key(F.col("id"), F.col("pos")) == F.col("__key")),
        hot=hot,
        large_key=record_key(F.col("batch_id"), F.col("id")),
        small_key=record_key(F.col("__batch"), F.col("__key")),
        spread_by=F.col("pos"),
    ).drop("__batch", "__key")
    return joined.withColumn(
        "accepted", F.coalesce(F.col("pos") == F.col("first_pos"), F.lit(False))
    ).withColumn(
        "duplicate", F.coalesce(F.col("pos") > F.col("first_pos"), F.lit(False))
    )


def reject_message(pos: Column, id_text: Column, messages: Column) -> Column:
    """``Record {pos+1} (ID: {id}): {messages joined by ", "}``."""
    return F.concat(
        F.lit("Record "),
        (pos + F.lit(1)).cast("string"),
        F.lit(" (ID: "),
        F.coalesce(id_text, F.lit("null")),
        F.lit("): "),
        F.array_join(messages, ", "),
    )


def with_messages(classified: DataFrame) -> DataFrame:
    """Add ``messages`` (all applicable rules in order) to rejected rows."""
    dup = F.when(
        F.col("duplicate"), F.concat(F.lit(MSG_DUPLICATE), F.col("seq").cast("string"))
    )
    msgs = F.array_compact(
        F.array(
            F.when(F.col("bad_id"), F.lit(MSG_BAD_ID)),
            F.when(F.col("no_name"), F.lit(MSG_NO_NAME)),
            F.when(F.col("long_name"), F.lit(MSG_LONG_NAME)),
            dup,
        )
    )
    return classified.withColumn("messages", msgs)


def rejects(classified: DataFrame) -> DataFrame:
    """One row per rejected (batch_id, pos) with the service's message."""
    return (
        with_messages(classified.filter(~F.col("accepted")))
        .select(
            "batch_id",
            "pos",
            F.col("id_text").alias("id"),
            reject_message(F.col("pos"), F.col("id_text"), F.col("messages")).alias("message"),
        )
    )


def message_lists(rejected: DataFrame) -> DataFrame:
    """``batch_id, messages``: each batch's reject messages by position."""
    lists = rejected.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "message"))).alias("l")
    )
    return lists.select("batch_id", F.transform("l", lambda x: x["message"]).alias("messages"))


def staging_rule(long_status: Column, value_cents: Column, time_ok: Column) -> Column:
    """The first staging rule an accepted row breaks, or null."""
    return (
        F.when(long_status, F.lit(RULE_STATUS))
        .when(value_cents.isNull(), F.lit(RULE_VALUE))
        .when(~time_ok, F.lit(RULE_TIME))
    )


def batch_failures(classified: DataFrame) -> DataFrame:
    """Batches that fail staging: ``batch_id``, ``pos`` of the first offending
    accepted row and its ``rule``. Rejected rows never fail a batch."""
    offending = classified.filter("accepted").select(
        "batch_id",
        "pos",
        staging_rule(F.col("long_status"), F.col("value_cents"), F.col("time_ok")).alias("rule"),
    ).filter(F.col("rule").isNotNull())
    first = offending.groupBy("batch_id").agg(F.min(F.struct("pos", "rule")).alias("f"))
    return first.select("batch_id", F.col("f.pos").alias("pos"), F.col("f.rule").alias("rule"))


def applicable(classified: DataFrame, failures: DataFrame) -> DataFrame:
    """Accepted rows of batches that do not fail, as staged values.

    ``failures`` has one row per failed batch; the anti-join keeps the rest. Fields
    that ``classified`` lacks are left out.
    """
    rows = classified.filter("accepted").join(failures.select("batch_id"), "batch_id", "left_anti")
    fields = {"name": "name", "value": "value_cents", "status": "status", "updated_at": "updated_at",
              "value_defaulted": "value_defaulted", "status_defaulted": "status_defaulted"}
    return rows.select(
        "batch_id", "pos", "id", "seq",
        *[F.col(column).alias(name) for name, column in fields.items() if column in rows.columns],
    )
