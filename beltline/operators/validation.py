"""Validate the history table's column constraints before writing, as Parquet enforces none.

Validation adds the ``reason`` and ``field_name`` of each row's first violation. All fields are
checked for ``missing_value``, then for ``too_long``, then for ``bad_number``. Both columns are
null for a valid row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, char_length, coalesce, col, expr, inline, when

from beltline.operators.strict_json import with_column_evaluated_once
from beltline.records import SNAPSHOT_FIELDS, Field

FieldReader = Callable[[Field], Column]


def enforce_contract(
    df: DataFrame, fields: Sequence[Field] = SNAPSHOT_FIELDS
) -> DataFrame:
    """Validate fields stored as table columns, whose types may be wider than declared."""
    violation = _find_first_violation(
        fields,
        value=lambda field: col(field.column),
        was_sent=lambda field: col(field.column).isNotNull(),
    )
    return df.select("*", inline(array(violation)))


def check_json_records(
    df: DataFrame, record_col: str, raw_variant: Column, fields: Sequence[Field]
) -> DataFrame:
    """Validate the parsed JSON object in ``record_col`` wherever it is not null.

    Parsing turns a numeric field with a type mismatch into null. ``raw_variant``, the original
    object, distinguishes that from a true null and is only required for rows with a mismatch.
    """
    raw_fields_ddl = ", ".join(
        f"{field.json_name} string" for field in fields if field.is_number
    )
    df = with_column_evaluated_once(
        df, "_sent", raw_variant.try_cast(f"struct<{raw_fields_ddl}>")
    )

    def get_value(field: Field) -> Column:
        return col(record_col)[field.json_name]

    def was_sent(field: Field) -> Column:
        is_parsed = get_value(field).isNotNull()
        return (
            is_parsed | col("_sent")[field.json_name].isNotNull()
            if field.is_number
            else is_parsed
        )

    violation = when(
        col(record_col).isNotNull(), _find_first_violation(fields, get_value, was_sent)
    )
    return df.select("*", inline(array(violation))).drop("_sent")


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation (``reason`` is null)."""
    return validated_df.filter(col("reason").isNull())


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation (``reason`` is not null)."""
    return validated_df.filter(col("reason").isNotNull())


def _find_first_violation(
    fields: Sequence[Field], value: FieldReader, was_sent: FieldReader
) -> Column:
    rules = [
        *(
            ("missing_value", field, ~was_sent(field))
            for field in fields
            if field.required
        ),
        *(
            ("too_long", field, char_length(value(field)) > field.max_length)
            for field in fields
            if field.max_length
        ),
        *(
            (
                "bad_number",
                field,
                value(field).try_cast(field.sql_type).isNull() & was_sent(field),
            )
            for field in fields
            if field.is_number
        ),
    ]
    return coalesce(
        *(
            when(
                is_violated,
                expr(f"('{reason}' AS reason, '{field.json_name}' AS field_name)"),
            )
            for reason, field, is_violated in rules
        )
    )
