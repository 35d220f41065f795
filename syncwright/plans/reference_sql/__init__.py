"""Reference SQL for DuckDB: a second, independent statement of what each job
returns, over the input tables registered as views under their own names.

The tests run each statement in DuckDB and compare it with the Spark job, so
the SQL spells the rules out directly (sequential window functions, plain
joins) rather than following the Spark plans. Shared steps are named
constants; :func:`reference_sql` assembles one standalone statement per job.
The clock is the library's default clock.
"""

from __future__ import annotations

from pathlib import Path

from syncwright.session import DEFAULT_CLOCK

CLOCK = f"TIMESTAMP '{DEFAULT_CLOCK.isoformat(sep=' ')}'"

# JavaScript white space: U+0009-000D, 0020, 00A0, 1680, 2000-200A, 2028,
# 2029, 202F, 205F, 3000, FEFF.
WHITESPACE = "||".join(
    f"chr({c})"
    for c in [9, 10, 11, 12, 13, 32, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287,
              12288, 65279]
)

DECIMAL_LITERAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DECIMAL_PREFIX = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ISO_DATETIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)(\.([0-9]+))?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def utf16(expr: str) -> str:
    """UTF-16 code units: code points plus one per supplementary character."""
    return (
        f"(length({expr}) + length(regexp_replace({expr}, "
        r"'[^\x{10000}-\x{10FFFF}]', '', 'g')))"
    )


def js_number(t: str) -> str:
    """JavaScript ``Number(t) || 0`` of trimmed text ``t``."""
    radix = (
        f"list_reduce(list_transform(string_split(lower(substr({t}, 3)), ''), "
        "lambda d: (instr('0123456789abcdef', d) - 1)::DOUBLE), "
        f"lambda a, b: a * (CASE lower(substr({t}, 2, 1)) WHEN 'x' THEN 16 WHEN 'o' THEN 8 "
        "ELSE 2 END) + b, 0.0::DOUBLE)"
    )
    parsed = (
        f"CASE WHEN regexp_full_match({t}, '{DECIMAL_LITERAL}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '0([xX][0-9a-fA-F]+|[oO][0-7]+|[bB][01]+)') THEN {radix} END"
    )
    return f"(CASE WHEN ({parsed}) IS NULL OR ({parsed}) = 0 THEN 0.0::DOUBLE ELSE ({parsed}) END)"


def iso_utc(s: str) -> str:
    """UTC instant of ISO 8601 text ``s`` truncated to ms, else null."""
    local = f"regexp_extract({s}, '{ISO_DATETIME}', 1)"
    local_s = f"(CASE WHEN length({local}) = 16 THEN {local} || ':00' ELSE {local} END)"
    frac = f"substr(rpad(regexp_extract({s}, '{ISO_DATETIME}', 4), 3, '0'), 1, 3)"
    zone = f"regexp_extract({s}, '{ISO_DATETIME}', 5)"
    minutes = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)"
    )
    wall = f"TRY_CAST(replace({local_s}, 'T', ' ') || '.' || {frac} AS TIMESTAMP)"
    return (
        f"(CASE WHEN regexp_full_match({s}, '{ISO_DATETIME}') "
        f"THEN {wall} - to_minutes({minutes}) END)"
    )


# Distinct feed rows, trimmed and normalised as the lenient sync does, with
# the flags of the three field rules and the staging inputs.
LENIENT_NORMALIZED = f"""
feed_distinct AS (SELECT DISTINCT ON (batch_id, pos) * FROM feed_rows),
feed_trimmed AS (
  SELECT batch_id, pos, id AS id_text, trim(id, {WHITESPACE}) AS tid,
         coalesce(trim(name, {WHITESPACE}), '') AS name,
         trim(value, {WHITESPACE}) AS tvalue, trim(status, {WHITESPACE}) AS tstatus,
         last_modified
  FROM feed_distinct),
feed_parsed AS (
  SELECT batch_id, pos, id_text,
    CASE WHEN regexp_full_match(tid, '\\+?[0-9]+')
          AND TRY_CAST(tid AS DECIMAL(38,0)) BETWEEN 1 AND 2147483647
         THEN CAST(TRY_CAST(tid AS DECIMAL(38,0)) AS BIGINT) END AS id,
    name,
    {js_number('tvalue')} AS value,
    CASE WHEN tstatus IS NULL OR tstatus = '' THEN 'Unknown' ELSE tstatus END AS status,
    CASE WHEN last_modified IS NULL OR last_modified = '' THEN {CLOCK}
         ELSE {iso_utc('last_modified')} END AS updated_at,
    last_modified
  FROM feed_trimmed),
normalized AS (
  SELECT *,
    id IS NULL AS bad_id, name = '' AS no_name, {utf16('name')} > 255 AS long_name,
    {utf16('status')} AS status_units,
    TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(10,2)) AS value_cents,
    (last_modified IS NULL OR last_modified = '' OR updated_at IS NOT NULL) AS time_ok
  FROM feed_parsed),
survivors AS (
  SELECT batch_id, id, first_pos,
         row_number() OVER (PARTITION BY batch_id ORDER BY first_pos) - 1 AS seq
  FROM (SELECT batch_id, id, min(pos) AS first_pos FROM normalized
        WHERE NOT (bad_id OR no_name OR long_name) GROUP BY batch_id, id)),
classified AS (
  SELECT n.*, s.first_pos, s.seq,
         coalesce(n.pos = s.first_pos, false) AS accepted,
         coalesce(n.pos > s.first_pos, false) AS duplicate
  FROM normalized n LEFT JOIN survivors s ON n.batch_id = s.batch_id AND n.id = s.id),
rejects AS (
  SELECT batch_id, pos, id_text AS id,
    'Record ' || CAST(pos + 1 AS VARCHAR) || ' (ID: ' || coalesce(id_text, 'null') || '): ' ||
    array_to_string(list_filter([
      CASE WHEN bad_id THEN 'Invalid or missing ID' END,
      CASE WHEN no_name THEN 'Name is required' END,
      CASE WHEN long_name THEN 'Name exceeds maximum length (255 characters)' END,
      CASE WHEN duplicate THEN 'Duplicate ID found at index ' || CAST(seq AS VARCHAR) END
    ], lambda m: m IS NOT NULL), ', ') AS message
  FROM classified WHERE NOT accepted),
failures AS (
  SELECT batch_id, min(pos) AS pos, arg_min(rule, pos) AS rule FROM (
    SELECT batch_id, pos,
      CASE WHEN status_units > 50 THEN 'status_too_long'
           WHEN value_cents IS NULL THEN 'value_out_of_range'
           WHEN NOT time_ok THEN 'bad_timestamp' END AS rule
    FROM classified WHERE accepted)
  WHERE rule IS NOT NULL GROUP BY batch_id),
staged AS (
  SELECT batch_id, pos, id, seq, name, value_cents AS value, status, updated_at
  FROM classified WHERE accepted AND batch_id NOT IN (SELECT batch_id FROM failures)),
resolved AS (
  SELECT s.*, r.id IS NOT NULL AS in_store, r.is_open AS store_is_open,
         r.updated_at AS stored_updated_at,
         CASE WHEN r.id IS NULL THEN 'missing' WHEN r.is_open THEN 'open' ELSE 'closed' END
           AS target
  FROM staged s LEFT JOIN record_store r ON s.id = r.id),
latest AS (
  SELECT id, arg_max(name, batch_id) AS name, arg_max(value, batch_id) AS value,
         arg_max(status, batch_id) AS status, arg_max(updated_at, batch_id) AS updated_at
  FROM resolved WHERE target = 'open' GROUP BY id),
new_store AS (
  SELECT r.id,
    CASE WHEN r.is_open AND l.id IS NOT NULL THEN l.name ELSE r.name END AS name,
    CASE WHEN r.is_open AND l.id IS NOT NULL THEN l.value ELSE r.value END AS value,
    CASE WHEN r.is_open AND l.id IS NOT NULL THEN l.status ELSE r.status END AS status,
    CASE WHEN r.is_open AND l.id IS NOT NULL THEN l.updated_at ELSE r.updated_at END
      AS updated_at,
    r.is_open
  FROM record_store r LEFT JOIN latest l ON r.id = l.id),
batch_summary AS (
  SELECT b.batch_id,
    CASE WHEN f.batch_id IS NULL THEN b.fetched END AS fetched,
    CASE WHEN f.batch_id IS NULL THEN coalesce(u.updated, 0) END AS updated,
    CASE WHEN f.batch_id IS NULL THEN b.fetched - coalesce(u.updated, 0) END AS skipped,
    CASE WHEN f.batch_id IS NULL THEN b.fetched - b.accepted END AS rejected,
    f.batch_id IS NOT NULL AS failed
  FROM (SELECT batch_id, count(*) AS fetched, count(*) FILTER (WHERE accepted) AS accepted
        FROM classified GROUP BY batch_id) b
  LEFT JOIN (SELECT batch_id, count(*) AS updated FROM resolved WHERE target = 'open'
             GROUP BY batch_id) u ON b.batch_id = u.batch_id
  LEFT JOIN failures f ON b.batch_id = f.batch_id)
"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select.strip()}\n"


LENIENT_SELECTS = {
    "normalize_feed": "SELECT batch_id, pos, id_text, id, name, value, status, updated_at "
                      "FROM normalized",
    "feed_field_errors": """
SELECT batch_id, pos, list_filter([
  CASE WHEN bad_id THEN 'Invalid or missing ID' END,
  CASE WHEN no_name THEN 'Name is required' END,
  CASE WHEN long_name THEN 'Name exceeds maximum length (255 characters)' END
], lambda m: m IS NOT NULL) AS field_errors FROM normalized""",
    "first_valid_per_id": "SELECT batch_id, first_pos AS pos, id, seq FROM survivors",
    "duplicate_index": "SELECT batch_id, pos, id, first_pos AS survivor_pos, seq AS k "
                       "FROM classified WHERE duplicate",
    "feed_rejects": "SELECT batch_id, pos, id, message FROM rejects",
    "batch_error_list": """
SELECT b.batch_id, coalesce(e.errors, []::VARCHAR[]) AS errors,
       CAST(coalesce(len(e.errors), 0) AS BIGINT) AS error_count
FROM (SELECT DISTINCT batch_id FROM classified) b
LEFT JOIN (SELECT batch_id, list(message ORDER BY pos) AS errors FROM rejects GROUP BY batch_id) e
  ON b.batch_id = e.batch_id""",
    "capped_error_samples": """
SELECT batch_id, list(message ORDER BY pos) FILTER (WHERE rn <= 10) AS sample,
       count(*) AS rejected
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY pos) AS rn FROM rejects)
GROUP BY batch_id""",
    "stage_feed_records": "SELECT batch_id, pos, CAST(id AS INTEGER) AS id, name, value, status, "
                          "updated_at FROM staged",
    "failed_feed_batches": "SELECT batch_id, pos, rule FROM failures",
    "skipped_records": "SELECT batch_id, pos, id, target AS reason FROM resolved "
                       "WHERE target <> 'open'",
    "sync_feed_batches": "SELECT * FROM batch_summary",
    "stream_sync_feed": "SELECT * FROM batch_summary",
    "synced_record_store": "SELECT * FROM new_store",
    "resume_sync_feed": "SELECT * FROM new_store",
    "sync_totals": """
SELECT count(*) AS batches, count(*) FILTER (WHERE failed) AS failed_batches,
  CAST(sum(b.n) AS BIGINT) AS fetched,
  CAST(coalesce(sum(b.accepted) FILTER (WHERE NOT failed), 0) AS BIGINT) AS accepted,
  CAST(coalesce(sum(b.n - b.accepted) FILTER (WHERE NOT failed), 0) AS BIGINT) AS rejected,
  CAST(coalesce(sum(s.updated) FILTER (WHERE NOT failed), 0) AS BIGINT) AS updated,
  CAST(coalesce(sum(s.skipped) FILTER (WHERE NOT failed), 0) AS BIGINT) AS skipped
FROM batch_summary s JOIN (SELECT batch_id, count(*) AS n,
  count(*) FILTER (WHERE accepted) AS accepted FROM classified GROUP BY batch_id) b
  ON s.batch_id = b.batch_id""",
    "reject_rule_counts": """
SELECT batch_id, rule, count(*) AS rows FROM (
  SELECT batch_id, unnest(list_filter([
    CASE WHEN bad_id THEN 'Invalid or missing ID' END,
    CASE WHEN no_name THEN 'Name is required' END,
    CASE WHEN long_name THEN 'Name exceeds maximum length (255 characters)' END,
    CASE WHEN duplicate THEN 'Duplicate ID' END], lambda m: m IS NOT NULL)) AS rule
  FROM classified WHERE NOT accepted)
GROUP BY batch_id, rule""",
    "hot_ids": """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, id) AS INTEGER) AS rank, id, rows,
       rows / (SELECT count(*) FROM normalized) AS share
FROM (SELECT id, count(*) AS rows FROM normalized WHERE id IS NOT NULL GROUP BY id)
ORDER BY rows DESC, id LIMIT 20""",
    "ghost_ids": """
SELECT id, count(*) AS batches, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM resolved WHERE target = 'missing' GROUP BY id""",
    "closed_record_attempts": """
SELECT id, any_value(store_is_open) AS is_open, count(*) AS attempts,
       max(batch_id) AS last_batch_id
FROM resolved WHERE target = 'closed' GROUP BY id""",
    "contested_ids": """
SELECT id, count(*) AS batches, min(batch_id) AS first_batch_id,
       max(batch_id) AS winning_batch_id, arg_max(pos, batch_id) AS winning_pos
FROM resolved WHERE target = 'open' GROUP BY id HAVING count(*) >= 2""",
    "stale_updates": """
SELECT batch_id, pos, id, updated_at AS new_updated_at, stored_updated_at
FROM resolved WHERE target = 'open' AND updated_at < stored_updated_at""",
    "id_update_history": """
SELECT id, row_number() OVER (PARTITION BY id ORDER BY batch_id) AS version, batch_id, pos,
       name, value, status, updated_at
FROM resolved WHERE target = 'open'""",
    "month_end_positions": """
SELECT month, status, count(*) AS records, CAST(sum(coalesce(value, 0)) AS DECIMAL(20,2)) AS total_value
FROM (
  SELECT DISTINCT ON (month, id) month, id, status, value
  FROM (SELECT id, updated_at, NULL AS batch_id, status, value FROM record_store WHERE is_open
        UNION ALL
        SELECT id, updated_at, batch_id, status, value FROM resolved WHERE target = 'open') v
  JOIN (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month) m
    ON v.updated_at < m.month + INTERVAL 1 MONTH
  ORDER BY month, id, updated_at DESC, batch_id DESC NULLS LAST)
GROUP BY month, status""",
    "store_changes": """
SELECT o.id, o.name AS old_name, n.name AS new_name, o.value AS old_value, n.value AS new_value,
       o.status AS old_status, n.status AS new_status,
       o.updated_at AS old_updated_at, n.updated_at AS new_updated_at
FROM record_store o JOIN new_store n ON o.id = n.id
WHERE o.name IS DISTINCT FROM n.name OR o.value IS DISTINCT FROM n.value
   OR o.status IS DISTINCT FROM n.status OR o.updated_at IS DISTINCT FROM n.updated_at""",
}


# The strict path: leading-number coercion, first failing rule per row.
STRICT_CHECKED = f"""
feed_distinct AS (SELECT DISTINCT ON (batch_id, pos) * FROM feed_rows),
strict_trimmed AS (
  SELECT batch_id, pos, id AS raw_id, value AS raw_value, trim(id, {WHITESPACE}) AS tid,
         coalesce(trim(name, {WHITESPACE}), '') AS name,
         trim(value, {WHITESPACE}) AS tvalue,
         coalesce(trim(status, {WHITESPACE}), '') AS status
  FROM feed_distinct),
strict_parsed AS (
  SELECT *,
    regexp_extract(tid, '^[+-]?[0-9]+', 0) AS id_digits,
    CASE WHEN coalesce(raw_id, '') = '' THEN 0.0::DOUBLE
         ELSE TRY_CAST(nullif(regexp_extract(tid, '^[+-]?[0-9]+', 0), '') AS DOUBLE)
    END AS id_number,
    CASE WHEN coalesce(raw_value, '') = '' THEN 0.0::DOUBLE
         ELSE TRY_CAST(nullif(regexp_extract(tvalue, '{DECIMAL_PREFIX}', 0), '') AS DOUBLE)
    END AS value
  FROM strict_trimmed),
checked AS (
  SELECT batch_id, pos, name, value, status, raw_id, id_number,
    CASE WHEN coalesce(raw_id, '') = '' THEN 0 ELSE TRY_CAST(nullif(id_digits, '') AS BIGINT) END
      AS id,
    CASE WHEN coalesce(raw_id, '') = '' THEN '0'
         ELSE coalesce(CAST(TRY_CAST(id_digits AS DECIMAL(38,0)) AS VARCHAR),
                       CAST(id_number AS VARCHAR)) END AS id_print,
    {CLOCK} AS updated_at
  FROM strict_parsed),
errors AS (
  SELECT *,
    CASE WHEN id_number IS NULL OR id_number <= 0 THEN 'Invalid ID: ' || coalesce(raw_id, 'null')
         WHEN name = '' THEN 'Empty name for record ID: ' || id_print
         WHEN value IS NULL THEN 'Invalid value for record ID: ' || id_print
         WHEN status = '' THEN 'Empty status for record ID: ' || id_print END AS error,
    coalesce(id_number > 2147483647 OR {utf16('name')} > 255 OR {utf16('status')} > 50
             OR TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(10,2)) IS NULL, false) AS oversize
  FROM checked),
outcomes AS (
  SELECT batch_id, count(*) AS rows,
    (count(error) > 0 OR bool_or(oversize)) AS failed,
    CASE WHEN count(error) > 0 THEN
      'Failed to update records: Invalid data in record ' ||
      CAST(min(pos) FILTER (WHERE error IS NOT NULL) + 1 AS VARCHAR) || ': ' ||
      arg_min(error, pos) FILTER (WHERE error IS NOT NULL) END AS strict_error
  FROM errors GROUP BY batch_id),
strict_staged AS (
  SELECT batch_id, id, min(pos) AS pos, arg_min(name, pos) AS name,
         TRY_CAST(CAST(arg_min(value, pos) AS VARCHAR) AS DECIMAL(10,2)) AS value,
         arg_min(status, pos) AS status, any_value(updated_at) AS updated_at
  FROM errors WHERE batch_id IN (SELECT batch_id FROM outcomes WHERE NOT failed)
  GROUP BY batch_id, id),
strict_resolved AS (
  SELECT s.*, r.id IS NOT NULL AND coalesce(r.is_open, false) AS open
  FROM strict_staged s LEFT JOIN record_store r ON s.id = r.id),
strict_latest AS (
  SELECT id, arg_max(name, batch_id) AS name, arg_max(value, batch_id) AS value,
         arg_max(status, batch_id) AS status, arg_max(updated_at, batch_id) AS updated_at
  FROM strict_resolved WHERE open GROUP BY id)
"""

STRICT_SELECTS = {
    "coerce_feed": "SELECT batch_id, pos, id, name, value, status, updated_at FROM checked",
    "strict_rejects": """
SELECT batch_id, pos, raw_id AS id, error,
  'Failed to update records: Invalid data in record ' || CAST(pos + 1 AS VARCHAR) || ': ' || error
    AS message
FROM errors WHERE error IS NOT NULL""",
    "strict_update_feed": """
SELECT o.batch_id, o.failed, o.strict_error,
  CASE WHEN NOT o.failed THEN coalesce(u.n, 0) END AS updated,
  CASE WHEN NOT o.failed THEN o.rows - coalesce(u.n, 0) END AS skipped
FROM outcomes o LEFT JOIN (SELECT batch_id, count(*) AS n FROM strict_resolved WHERE open
                           GROUP BY batch_id) u ON o.batch_id = u.batch_id""",
    "strict_updated_store": """
SELECT r.id,
  CASE WHEN r.is_open AND l.id IS NOT NULL THEN l.name ELSE r.name END AS name,
  CASE WHEN r.is_open AND l.id IS NOT NULL THEN l.value ELSE r.value END AS value,
  CASE WHEN r.is_open AND l.id IS NOT NULL THEN l.status ELSE r.status END AS status,
  CASE WHEN r.is_open AND l.id IS NOT NULL THEN l.updated_at ELSE r.updated_at END AS updated_at,
  r.is_open
FROM record_store r LEFT JOIN strict_latest l ON r.id = l.id""",
}

STORE_SELECTS = {
    "open_total": "SELECT count(*) FILTER (WHERE is_open) AS total FROM record_store",
    "page_open_records": """
SELECT id, name, value, status, updated_at,
       (SELECT count(*) FILTER (WHERE is_open) FROM record_store) AS total,
       1 AS page, 100 AS page_size
FROM record_store WHERE is_open ORDER BY id LIMIT 100""",
    "export_open_records": "SELECT id, name, value, status, updated_at FROM record_store "
                           "WHERE is_open",
    "paged_export": """
SELECT id, CAST((row_number() OVER (ORDER BY id) - 1) // 100 + 1 AS INTEGER) AS page,
       name, value, status, updated_at
FROM record_store WHERE is_open""",
    "store_quality_report": f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE is_open) AS open_rows,
  count(*) FILTER (WHERE is_open IS NULL) AS null_is_open,
  count(*) FILTER (WHERE name IS NULL) AS null_name,
  count(*) FILTER (WHERE name IS NOT NULL AND trim(name, {WHITESPACE}) = '') AS blank_name,
  count(*) FILTER (WHERE name IS NOT NULL AND trim(name, {WHITESPACE}) <> name) AS untrimmed_name,
  count(*) FILTER (WHERE {utf16('name')} > 255) AS long_name,
  count(*) FILTER (WHERE value IS NULL) AS null_value,
  count(*) FILTER (WHERE status IS NULL) AS null_status,
  count(*) FILTER (WHERE {utf16('status')} > 50) AS long_status
FROM record_store""",
    "feed_batch_integrity": """
SELECT batch_id, sum(copies) AS rows, count(*) AS positions, sum(copies) - count(*) AS redelivered,
  count(*) FILTER (WHERE variants >= 2) AS conflicting,
  (min(pos) = 0 AND max(pos) = count(*) - 1) AS dense
FROM (SELECT batch_id, pos, count(*) AS copies,
        count(DISTINCT [id, name, value, status, last_modified]::VARCHAR) AS variants
      FROM feed_rows GROUP BY batch_id, pos)
GROUP BY batch_id""",
}


# Strict and lenient outcomes per batch, side by side; both statements share
# the de-duplicated feed.
PATH_COMPARISON = _with(
    LENIENT_NORMALIZED.rstrip() + ",\n"
    + STRICT_CHECKED.replace(
        "feed_distinct AS (SELECT DISTINCT ON (batch_id, pos) * FROM feed_rows),", ""
    ).strip(),
    """
SELECT coalesce(o.batch_id, l.batch_id) AS batch_id,
  NOT o.failed AS strict_applies, NOT l.failed AS lenient_applies,
  CASE WHEN NOT o.failed THEN coalesce(u.n, 0) END AS strict_updated,
  l.updated AS lenient_updated, l.rejected AS lenient_rejected, o.strict_error
FROM outcomes o
FULL JOIN batch_summary l ON o.batch_id = l.batch_id
LEFT JOIN (SELECT batch_id, count(*) AS n FROM strict_resolved WHERE open GROUP BY batch_id) u
  ON o.batch_id = u.batch_id""",
)


def reference_sql() -> dict[str, str]:
    """Job name to a standalone DuckDB statement."""
    out = {name: _with(LENIENT_NORMALIZED, sql) for name, sql in LENIENT_SELECTS.items()}
    out.update({name: _with(STRICT_CHECKED, sql) for name, sql in STRICT_SELECTS.items()})
    out.update({name: sql.strip() + "\n" for name, sql in STORE_SELECTS.items()})
    out["sync_path_comparison"] = PATH_COMPARISON
    for path in sorted(Path(__file__).parent.glob("*.sql")):
        out[path.stem] = path.read_text()
    shared = Path(__file__).parent / "table_types" / "definitions.sql"
    for path in sorted(shared.parent.glob("*.sql")):
        if path != shared:
            out[path.stem] = shared.read_text().rstrip() + ("\n" if path.read_text().startswith("SELECT") else ",\n") \
                + path.read_text()
    return out
