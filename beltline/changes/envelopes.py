"""Encoding and decoding of the ``{schema, payload}`` change data capture (CDC) envelope.

Decoding needs no shuffle and supports batch and streaming input. Each reader declares only the
fields it needs, so the parser skips the rest, including the large ``schema`` block.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    row_number,
    struct,
    substring_index,
    try_variant_get,
    unix_millis,
    when,
)

from beltline.functions.metric_records import (
    json_record,
    record_columns,
    to_json_with_nulls,
)
from beltline.operators.strict_json import (
    parse_json,
    decode_utf8,
    with_column_evaluated_once,
)
from beltline.operators.validation import filter_accepted, check_json_records
from beltline.records import FIELDS, TICK_COL, json_ddl, table_ddl
from beltline.sources.topics import MESSAGE_ID_COLUMNS, with_topic

# Operation codes: insert, initial read, update and delete.
INSERT = "c"
INITIAL_READ = "r"
UPDATE = "u"
DELETE = "d"
NEW_ROW_OPS = (INSERT, INITIAL_READ)

RECORD_TYPE = f"struct<{json_ddl(FIELDS)}>"

# A record plus its message ID. Ties on load time are broken by tick, then by message ID.
STATE_DDL = f"{table_ddl(FIELDS)}, partition_id bigint, msg_offset bigint"
MESSAGE_ORDER = ["event_time", TICK_COL, *MESSAGE_ID_COLUMNS]

# Source database metadata for a change: (column name, payload.source field, SQL type).
_SOURCE_MEMBERS = (
    ("changed_ms", "ts_ms", "bigint"),
    ("server_id", "server_id", "bigint"),
    ("log_file", "file", "string"),
    ("log_pos", "pos", "bigint"),
    ("log_row", "row", "int"),
)
SOURCE_COLUMNS = [column for column, _, _ in _SOURCE_MEMBERS]
LOG_POSITION = SOURCE_COLUMNS[1:]
SOURCE_TYPE = f"struct<{', '.join(f'{name} {sql_type}' for _, name, sql_type in _SOURCE_MEMBERS)}>"


def _source_columns() -> list[Column]:
    return [
        col("payload.source")[name].alias(column) for column, name, _ in _SOURCE_MEMBERS
    ]


def decode_envelope(messages: DataFrame, payload_ddl: str) -> DataFrame:
    """Add each message's ``status`` and its ``payload``, parsed with the schema ``payload_ddl``.

    The status is ``tombstone`` for a null value, ``readable`` for a single complete UTF-8 JSON
    object, and ``malformed`` otherwise.
    """
    status = (
        when(col("msg_value").isNull(), "tombstone")
        .when(col("parsed").isNull(), "malformed")
        .otherwise("readable")
    )
    parsed = parse_json(
        messages, decode_utf8("msg_value"), f"payload struct<{payload_ddl}>"
    )
    return parsed.withColumns(
        {"status": status, "payload": col("parsed.payload")}
    ).drop("parsed")


def summarize_envelopes(messages: DataFrame) -> DataFrame:
    """Return each message's status, operation, row keys, log position and timestamps."""
    key_type = "struct<Product_Planet_elapsed string>"
    payload_ddl = f"""
        op string, ts_ms bigint, before {key_type}, after {key_type}, source {SOURCE_TYPE},
        transaction struct<id string>
    """
    return decode_envelope(messages, payload_ddl).select(
        *MESSAGE_ID_COLUMNS,
        "status",
        "payload.op",
        col("payload.ts_ms").alias("sent_ms"),
        col("payload.before.Product_Planet_elapsed").alias("before_key"),
        col("payload.after.Product_Planet_elapsed").alias("after_key"),
        *_source_columns(),
        col("payload.transaction.id").alias("transaction_id"),
    )


def extract_after_image(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract each message's after image without validation, reading numbers as ``bigint``.

    Messages with no after image, such as deletes and tombstones, produce a row of nulls.
    """
    record_ddl = ", ".join(
        f"{field.json_name} {'bigint' if field.is_number else 'string'}"
        for field in FIELDS
    )
    columns = (
        col("payload.after")[field.json_name].alias(field.column) for field in FIELDS
    )
    return decode_envelope(messages, f"after struct<{record_ddl}>").select(
        *keep, *columns
    )


def screen_changes(
    messages: DataFrame, record_type: str = RECORD_TYPE, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message and validate its after image.

    Returns the ``keep`` columns, the message's topic, ID and timestamp, ``op``, the source columns
    and the record columns. Rejected messages also have a ``reason``, an optional ``field_name``
    and the raw ``msg_value``. All three are null for accepted messages to keep rows small.
    """
    payload_ddl = f"op string, source {SOURCE_TYPE}, after {record_type}"
    decoded = decode_envelope(with_topic(messages), payload_ddl)
    reason = (
        when(col("status") != "readable", col("status"))
        .when(col("payload").isNull(), "no_payload")
        .when(col("image").isNull(), "no_after")
        .otherwise(col("reason"))
    )
    return _with_validated_image(
        decoded, col("payload.after"), "$.payload.after"
    ).select(
        *keep,
        "topic",
        *MESSAGE_ID_COLUMNS,
        "msg_time",
        *_change_columns(),
        reason.alias("reason"),
        "field_name",
        when(reason.isNotNull(), col("msg_value")).alias("msg_value"),
    )


def _with_validated_image(
    decoded: DataFrame, image: Column, path: Column | str
) -> DataFrame:
    raw_image = try_variant_get("as_sent", path, "variant")
    return check_json_records(
        with_column_evaluated_once(decoded, "image", image), "image", raw_image, FIELDS
    )


def _change_columns() -> list[Column]:
    return [
        col("payload.op"),
        *_source_columns(),
        *record_columns(col("image"), FIELDS),
    ]


def parse_accepted_changes(messages: DataFrame, ops: Sequence[str] = ()) -> DataFrame:
    """Return changes with a valid after image, optionally filtered to the given ``ops``."""
    changes = filter_accepted(screen_changes(messages)).drop(
        "reason", "field_name", "msg_value"
    )
    return changes.filter(col("op").isin(*ops)) if ops else changes


def parse_row_changes(messages: DataFrame) -> DataFrame:
    """Return valid changes, using the before image for deletes and the after image otherwise."""
    payload_ddl = (
        f"op string, source {SOURCE_TYPE}, before {RECORD_TYPE}, after {RECORD_TYPE}"
    )
    op = col("payload.op")
    changes = decode_envelope(messages, payload_ddl).filter(
        op.isin(*NEW_ROW_OPS, UPDATE, DELETE)
    )
    image = when(op == DELETE, col("payload.before")).otherwise(col("payload.after"))
    path = when(op == DELETE, "$.payload.before").otherwise("$.payload.after")
    valid = filter_accepted(_with_validated_image(changes, image, path)).filter(
        col("image").isNotNull()
    )
    return valid.select(*MESSAGE_ID_COLUMNS, *_change_columns())


def encode_change_events(
    history: DataFrame, table_name: str = "metric_history"
) -> DataFrame:
    """Encode each history row as an insert event, stored as a UTF-8 envelope in ``msg_value``.

    Each row gets a unique log position that is stable across resends, so consumers can
    distinguish duplicate history rows from redelivered messages.
    """
    null_string = lit(None).cast("string")
    schema = struct(
        lit("struct").alias("type"), lit(f"{table_name}.envelope").alias("name")
    )
    source = struct(
        lit(table_name).alias("table"),
        col("event_time").alias("ts_ms"),
        col("log_file").alias("file"),
        col("log_pos").alias("pos"),
    )
    payload = struct(
        null_string.alias("before"),
        json_record(FIELDS).alias("after"),
        source.alias("source"),
        lit(INSERT).alias("op"),
        unix_millis(current_timestamp()).alias("ts_ms"),
        null_string.alias("transaction"),
    )
    envelope = to_json_with_nulls(
        struct(schema.alias("schema"), payload.alias("payload"))
    )
    records = with_log_position(history).withColumn(
        "event_time", unix_millis("event_time")
    )
    return records.select(envelope.cast("binary").alias("msg_value"))


def with_log_position(history: DataFrame) -> DataFrame:
    """Add ``log_file`` and ``log_pos``: the row's source file and its index within that file.

    If file metadata is unavailable, rows are numbered within each group of duplicates instead.
    """
    try:
        metadata = history.metadataColumn("_metadata")
    except AnalysisException:
        duplicates_window = Window.partitionBy(*history.columns).orderBy(lit(0))
        file, position = lit(None).cast("string"), row_number().over(duplicates_window)
    else:
        file, position = (
            substring_index(metadata.file_path, "/", -2),
            metadata.row_index,
        )
    return history.select("*", file.alias("log_file"), position.alias("log_pos"))


def decode_published_records(messages: DataFrame) -> DataFrame:
    """Return each message's decoded operation and record along with its raw text."""
    return decode_envelope(messages, f"op string, after {RECORD_TYPE}").select(
        "payload.op",
        *record_columns(col("payload.after"), FIELDS),
        col("msg_value").cast("string").alias("message"),
    )
