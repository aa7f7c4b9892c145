"""A current-state table whose schema is inferred from a sample message, unknown fields included."""

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    is_variant_null,
    lit,
    map_values,
    schema_of_variant,
    size,
    struct,
    try_element_at,
    when,
)

from beltline.changes.envelopes import MESSAGE_ORDER, decode_envelope, screen_changes
from beltline.changes.json_paths import infer_json_type
from beltline.changes.quarantine import Quarantine
from beltline.operators.merging import ConflictRule, upsert
from beltline.operators.validation import filter_accepted
from beltline.records import GAME_COL, RECORD_KEY_COL
from beltline.sources.lake import EXACT_PARTITION_VALUE, Destination, select_columns_sql
from beltline.sources.topics import MESSAGE_ID_COLUMNS
from beltline.streaming.job import MergingJob

# Columns the upsert requires regardless of the sample, mapped to their internal names.
_INTERNAL_COLUMN_NAMES = {name: f"_{name}" for name in (RECORD_KEY_COL, *MESSAGE_ORDER)}

# The ``schema_of_variant`` prefixes compatible with each column type. Strings accept any value.
_COMPATIBLE_TYPE_PATTERNS = {
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "struct": "OBJECT",
    "array": "ARRAY",
}

# How many of the most complete messages to try as the sample before validating all messages.
MAX_CANDIDATES = 20


@dataclass(frozen=True)
class SampleField:
    """A field of the sample record, with its SQL and storage column names."""

    json_name: str
    kind: str
    shown_as: str
    stored_as: str

    @property
    def sql_type(self) -> str:
        """The SQL type. Nested values use variant to preserve fields missing from the sample."""
        return "variant" if self.kind in ("struct", "array") else self.kind

    def value_in(self, record: Column) -> Column:
        """Extract this field from a map of variants; null if missing or of an incompatible type."""
        value = try_element_at(record, lit(self.json_name))
        if self.kind in _COMPATIBLE_TYPE_PATTERNS:
            value = when(
                schema_of_variant(value).rlike(
                    f"^({_COMPATIBLE_TYPE_PATTERNS[self.kind]})"
                ),
                value,
            )
        return value.try_cast(self.sql_type)


def infer_sample_fields(message: str) -> list[SampleField]:
    """Infer the fields of the message's ``payload.after``.

    SQL names are case-insensitive. Empty or colliding names are suffixed with underscores.
    """
    match json.loads(message):
        case {"payload": {"after": dict(record)}} if record:
            pass
        case _:
            raise ValueError("the sample message has no record in payload.after")

    def reserve_name(name: str, used_names: set[str]) -> str:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        return name

    sql_names = {""}
    storage_names = {
        "",
        GAME_COL,
        EXACT_PARTITION_VALUE,
        *_INTERNAL_COLUMN_NAMES.values(),
    }
    fields = []
    for name, value in record.items():
        kind = infer_json_type(value) or "string"
        sanitized = re.sub("[^a-z0-9]", "_", name.lower()).lstrip("_")
        stored_as = (
            GAME_COL
            if (name, kind) == (GAME_COL, "string")
            else reserve_name(sanitized, storage_names)
        )
        fields.append(SampleField(name, kind, reserve_name(name, sql_names), stored_as))
    return fields


def get_most_complete_message(messages: DataFrame) -> str | None:
    """Return the valid message with the most non-null fields, breaking ties by latest arrival.

    Validation parses each message again, so the most complete messages are validated first. The
    rest are validated only if all of those are rejected.
    """
    non_null_count = size(
        F.filter(map_values("sent"), lambda value: ~is_variant_null(value))
    )
    order = [desc(name) for name in ("filled", "msg_time", *MESSAGE_ID_COLUMNS)]
    top_df = (
        _with_record_map(messages)
        .withColumn("filled", non_null_count)
        .orderBy(order)
        .limit(MAX_CANDIDATES)
    )
    for candidates_df in (top_df.select(messages.columns), messages):
        valid_df = filter_accepted(
            _screen_messages(
                candidates_df, filled=non_null_count, message=col("msg_value")
            )
        )
        if best_row := valid_df.orderBy(order).select("message").first():
            return best_row.message.decode()
    return None


def _with_record_map(messages: DataFrame) -> DataFrame:
    """Add a ``sent`` map column containing all fields of the record."""
    decoded_df = decode_envelope(messages, "after map<string, variant>")
    return decoded_df.select(*messages.columns, col("payload.after").alias("sent"))


def _screen_messages(messages: DataFrame, **keep: Column) -> DataFrame:
    """Validate messages, passing through the ``keep`` columns, which may reference ``sent``.

    These columns are computed first to avoid carrying the ``sent`` map through validation.
    """
    return screen_changes(
        _with_record_map(messages).withColumns(keep).drop("sent"), keep=list(keep)
    )


class SampleTable(MergingJob):
    """Like ``CurrentState``, but with one typed column for each field of the ``sample`` message.

    Other fields are dropped. The schema is fixed on the first run.
    """

    def __init__(
        self,
        destination: Destination,
        sample: str,
        on_conflict: ConflictRule = "newest",
    ):
        super().__init__(destination)
        self.on_conflict = on_conflict
        self.fields = infer_sample_fields(sample)
        destination.pin(
            columns=zlib.crc32(str(sorted(map(repr, self.fields))).encode())
        )
        types = {GAME_COL: "string"} | dict.fromkeys(
            _INTERNAL_COLUMN_NAMES.values(), "bigint"
        )
        types |= {_INTERNAL_COLUMN_NAMES[RECORD_KEY_COL]: "string"} | {
            f.stored_as: f.sql_type for f in self.fields
        }
        select_exprs = (
            f"`{f.stored_as}` AS `{f.shown_as.replace('`', '``')}`" for f in self.fields
        )
        ddl = ", ".join(f"`{name}` {sql_type}" for name, sql_type in types.items())
        self.table = destination.table(ddl, GAME_COL, select_columns_sql(select_exprs))
        self.quarantine = Quarantine.of_messages(destination.child("rejects"))

    def prepare(self, df: DataFrame) -> DataFrame:
        field_cols = {
            f"cell_{field.stored_as}": field.value_in(col("sent"))
            for field in self.fields
        }
        values = {
            field.stored_as: col(col_name)
            for field, col_name in zip(self.fields, field_cols)
        }
        values |= {GAME_COL: col(GAME_COL)} | {
            internal: col(name) for name, internal in _INTERNAL_COLUMN_NAMES.items()
        }
        row = struct(*(value.alias(name) for name, value in values.items()))
        quarantine_cols = [
            name for name in self.quarantine.table.columns if name != "arrival_day"
        ]
        return _screen_messages(df, **field_cols).select(
            *quarantine_cols, row.alias("row")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.admit(batch_df)
        key, *order_cols = _INTERNAL_COLUMN_NAMES.values()
        upsert(
            filter_accepted(batch_df).select("row.*"),
            self.table,
            [GAME_COL, key],
            order_cols,
            self.on_conflict,
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per key and field, with values as strings (JSON if nested)."""
        field_structs = (
            struct(
                lit(field.json_name).alias("field_name"),
                lit(field.kind).alias("data_type"),
                col(field.stored_as).cast("string").alias("field_value"),
            )
            for field in self.fields
        )
        key = col(_INTERNAL_COLUMN_NAMES[RECORD_KEY_COL]).alias(RECORD_KEY_COL)
        return self.table.read().select(GAME_COL, key, inline(array(*field_structs)))
