"""DuckDB reference SQL for the queries in ``changes``."""

from collections.abc import Sequence

from beltline.records import (
    FIELDS,
    RECORD_COLUMNS,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_FIELDS,
    Field,
)

RECORD_SQL = ", ".join(RECORD_COLUMNS)
SNAPSHOT_SQL = ", ".join(SNAPSHOT_COLUMNS)
KEY_SQL = "unique_game_identifier, product_planet_elapsed"
MESSAGE_RECENCY_SQL = (
    "event_time DESC, game_time_elapsed DESC, partition_id DESC, msg_offset DESC"
)


def json_field_sql(document: str, path: str, sql_type: str) -> str:
    """Build SQL to extract a JSON field; numeric fields are null unless in-range JSON integers."""
    text_expr = f"json_extract_string({document}, '$.{path}')"
    if sql_type == "string":
        return text_expr
    is_integer = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast({text_expr} AS {sql_type}), NULL)"


def record_sql(
    document: str, fields: Sequence[Field], number_type: str | None = None
) -> str:
    """Build a select list that extracts ``fields`` from a JSON record as columns."""
    types = [
        number_type if number_type and field.is_number else field.sql_type
        for field in fields
    ]
    return ", ".join(
        f"{json_field_sql(document, field.json_name, sql_type)} AS {field.column}"
        for field, sql_type in zip(fields, types)
    )


def _type_mismatch_sql(document: str, field: Field) -> str:
    return f"""{json_field_sql(document, field.json_name, "string")} IS NOT NULL
        AND {json_field_sql(document, field.json_name, field.sql_type)} IS NULL"""


def first_violation_sql(document: str, fields: Sequence[Field]) -> str:
    """Build SQL returning a JSON record's first validation failure as ``[reason, field name]``."""
    exprs = {
        field: json_field_sql(document, field.json_name, "string") for field in fields
    }
    rules = [
        *(("missing_value", f, f"{exprs[f]} IS NULL") for f in fields if f.required),
        *(
            ("too_long", f, f"length({exprs[f]}) > {f.max_length}")
            for f in fields
            if f.max_length
        ),
        *(
            ("bad_number", f, _type_mismatch_sql(document, f))
            for f in fields
            if f.is_number
        ),
    ]
    cases = (
        f"WHEN {condition} THEN ['{reason}', '{f.json_name}']"
        for reason, f, condition in rules
    )
    return f"CASE {' '.join(cases)} END"


MESSAGES_SQL = f"""
SELECT *, json_extract(doc, '$.payload') AS payload, json_extract(payload, '$.after') AS new_row,
       {json_field_sql("payload", "op", "string")} AS op,
       {json_field_sql("payload", "source.ts_ms", "bigint")} AS changed_ms,
       {json_field_sql("payload", "source.server_id", "bigint")} AS server_id,
       {json_field_sql("payload", "source.file", "string")} AS log_file,
       {json_field_sql("payload", "source.pos", "bigint")} AS log_pos,
       {json_field_sql("payload", "source.row", "int")} AS log_row
FROM (SELECT *, try(decode(msg_value)) AS text,
             if(try(json_type(text)) = 'OBJECT', text, NULL) AS doc,
             CASE WHEN msg_value IS NULL THEN 'tombstone'
                  WHEN doc IS NULL THEN 'malformed' ELSE 'readable' END AS status
      FROM change_events)
"""

ACCEPTED_SQL = f"""
SELECT partition_id, msg_offset, msg_time, op, server_id, log_file, log_pos, log_row,
       {record_sql("new_row", FIELDS)}
FROM (WITH decoded AS MATERIALIZED ({MESSAGES_SQL}) SELECT * FROM decoded)
WHERE ({first_violation_sql("new_row", FIELDS)}) IS NULL
"""

ENVELOPE_SUMMARIES_SQL = f"""
SELECT partition_id, msg_offset, status, op, {json_field_sql("payload", "ts_ms", "bigint")} AS sent_ms,
       {json_field_sql("payload", "before.Product_Planet_elapsed", "string")} AS before_key,
       {json_field_sql("payload", "after.Product_Planet_elapsed", "string")} AS after_key,
       changed_ms, server_id, log_file, log_pos, log_row,
       {json_field_sql("payload", "transaction.id", "string")} AS transaction_id
FROM ({MESSAGES_SQL})
"""

AFTER_IMAGES_SQL = f"""
SELECT partition_id, msg_offset, {record_sql("new_row", FIELDS, "bigint")} FROM ({MESSAGES_SQL})
"""

QUARANTINE_SQL = f"""
WITH checked AS MATERIALIZED (
    SELECT *, CASE WHEN status <> 'readable' THEN [status]
                   WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN ['no_payload']
                   WHEN json_type(new_row) IS DISTINCT FROM 'OBJECT' THEN ['no_after']
                   ELSE {first_violation_sql("new_row", FIELDS)} END AS fault
    FROM ({MESSAGES_SQL}))
SELECT partition_id, msg_offset, fault[1] AS reason, fault[2] AS field_name, msg_value
FROM checked WHERE fault IS NOT NULL
"""

_DECLARED_FIELD_NAMES = [field.json_name for field in FIELDS]
_MISMATCHED_FIELDS_SQL = ", ".join(
    f"if({_type_mismatch_sql('new_row', field)}, '{field.json_name}', NULL)"
    for field in FIELDS
    if field.is_number
)

SCHEMA_DRIFT_SQL = f"""
WITH images AS MATERIALIZED (
    SELECT msg_time, new_row, json_keys(new_row) AS sent
    FROM ({MESSAGES_SQL}) WHERE json_type(new_row) = 'OBJECT'),
findings AS (
    SELECT msg_time, 'added' AS drift,
           unnest(list_filter(sent, lambda name: name NOT IN {_DECLARED_FIELD_NAMES})) AS field_name
    FROM images
    UNION ALL
    SELECT msg_time, 'absent', unnest(list_filter({_DECLARED_FIELD_NAMES}, lambda name: name NOT IN sent))
    FROM images
    UNION ALL
    SELECT msg_time, 'retyped', unnest([{_MISMATCHED_FIELDS_SQL}]) FROM images)
SELECT field_name, drift, count(*) AS messages,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM findings WHERE field_name IS NOT NULL GROUP BY ALL
"""

WITH_NEWEST_TIME_SQL = f"""
max(event_time) OVER (PARTITION BY {KEY_SQL} ORDER BY msg_time, partition_id, msg_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_time
"""

LATE_RECORDS_SQL = f"""
SELECT partition_id, msg_offset, {KEY_SQL}, event_time, {WITH_NEWEST_TIME_SQL},
       newest_time - event_time AS behind_ms
FROM ({ACCEPTED_SQL}) QUALIFY behind_ms > 0
"""

# Exact lag values underlying the approximate hourly quantiles.
INGEST_LAGS_SQL = f"""
SELECT date_trunc('hour', msg_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       epoch_ms(msg_time) - changed_ms AS lag_ms
FROM ({MESSAGES_SQL}) WHERE changed_ms >= 0
"""

RECONCILIATION_SQL = f"""
WITH streamed AS (
    SELECT {KEY_SQL}, game_time_elapsed, event_time FROM ({ACCEPTED_SQL}) WHERE op IN ('c', 'r')),
dumped AS (
    SELECT {KEY_SQL}, game_time_elapsed, epoch_ms(event_time) AS event_time FROM metric_history),
counts AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'history') AS history_rows,
           count(*) FILTER (side = 'stream') AS stream_messages
    FROM (SELECT *, 'history' AS side FROM dumped UNION ALL SELECT *, 'stream' FROM streamed)
    WHERE event_time BETWEEN (SELECT min(event_time) FROM streamed)
                         AND (SELECT max(event_time) FROM dumped)
    GROUP BY ALL)
SELECT *, CASE WHEN stream_messages = 0 THEN 'only_history'
               WHEN history_rows = 0 THEN 'only_stream' ELSE 'count_differs' END AS finding
FROM counts WHERE history_rows <> stream_messages
"""

# Published events, excluding the serialized text because its formatting may vary.
PUBLISHED_RECORDS_SQL = """
SELECT 'c' AS op, * REPLACE (epoch_ms(event_time) AS event_time) FROM metric_history
"""

DAILY_UPSERT_SQL = f"""
SELECT {RECORD_SQL}, (msg_time AT TIME ZONE 'UTC')::DATE AS batch_day,
       count(DISTINCT batch_day) OVER (PARTITION BY {KEY_SQL}) AS writes
FROM ({ACCEPTED_SQL})
QUALIFY row_number() OVER (
    PARTITION BY {KEY_SQL} ORDER BY batch_day DESC, {MESSAGE_RECENCY_SQL}) = 1
"""

_UPLOADS_SQL = """
SELECT *, if(try(json_type(body)) = 'ARRAY', try(json_extract(body, '$[*]')), NULL) AS items,
       if(len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0,
          items, NULL) AS elements
FROM snapshot_exports
"""

UPLOADED_RECORDS_SQL = f"""
SELECT export_id, object_key, uploaded_at, record_pos, {record_sql("element", SNAPSHOT_FIELDS)},
       ({first_violation_sql("element", SNAPSHOT_FIELDS)}) IS NULL AS is_valid
FROM (SELECT export_id, object_key, uploaded_at, unnest(elements) AS element,
             unnest(range(len(elements)))::INTEGER AS record_pos
      FROM ({_UPLOADS_SQL}))
"""

CURRENT_EXPORT_RECORDS_SQL = f"""
SELECT object_key, export_id, record_pos, {SNAPSHOT_SQL} FROM ({UPLOADED_RECORDS_SQL})
WHERE export_id IN (
    SELECT arg_max(export_id, (uploaded_at, export_id)) FROM snapshot_exports GROUP BY object_key)
"""

UPLOAD_AUDIT_SQL = f"""
WITH counts AS (
    SELECT export_id, count(*) AS records, count(*) FILTER (is_valid) AS valid_records,
           count(DISTINCT product_planet_elapsed) FILTER (is_valid) AS record_keys
    FROM ({UPLOADED_RECORDS_SQL}) GROUP BY ALL)
SELECT export_id, object_key,
       CASE WHEN coalesce(body, '') = '' THEN 'missing'
            WHEN elements IS NULL THEN 'malformed' ELSE 'readable' END AS status,
       coalesce(records, 0) AS records, coalesce(valid_records, 0) AS valid_records,
       coalesce(record_keys, 0) AS record_keys,
       coalesce(body = lag(body) OVER (PARTITION BY object_key ORDER BY uploaded_at, export_id),
                false) AS is_repeat
FROM ({_UPLOADS_SQL}) LEFT JOIN counts USING (export_id)
"""

LOADED_HISTORY_SQL = f"""
SELECT * FROM metric_history
UNION ALL BY NAME
SELECT {SNAPSHOT_SQL}, date_trunc('second', uploaded_at) AS event_time
FROM ({UPLOADED_RECORDS_SQL}) WHERE is_valid
"""

STATE_CHANGES_SQL = f"""
WITH ranked AS (
    SELECT *, msg_time::DATE AS batch_day, struct_pack({RECORD_SQL}) AS image,
           row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY {MESSAGE_RECENCY_SQL}) AS age
    FROM ({ACCEPTED_SQL})
),
states AS (
    SELECT batch_day, image, lag(image) OVER (PARTITION BY {KEY_SQL} ORDER BY batch_day) AS earlier
    FROM (FROM ranked QUALIFY age = min(age) OVER (PARTITION BY {KEY_SQL} ORDER BY batch_day))
),
changed AS (FROM states WHERE image IS DISTINCT FROM earlier)
SELECT batch_day, if(earlier IS NULL, 'insert', 'update_after') AS change_type, unnest(image)
FROM changed
UNION ALL
SELECT batch_day, 'update_before', unnest(earlier) FROM changed WHERE earlier IS NOT NULL
"""
