"""Expressions that build and flatten metric records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, to_json

from beltline.records import Field


def record_key(
    product: Column | str, planet: Column | str, game: Column | str
) -> Column:
    """Build a ``-``-delimited composite key without escaping. Nulls become empty strings."""
    return concat_ws(
        "-", *(coalesce(part, lit("")) for part in (product, planet, game))
    )


def json_record(fields: Sequence[Field]) -> Column:
    """Build a struct of the record columns using their JSON field names."""
    return struct(*(col(field.column).alias(field.json_name) for field in fields))


def to_json_with_nulls(value: Column) -> Column:
    """Serialize ``value`` to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def record_columns(record: Column, fields: Sequence[Field]) -> list[Column]:
    """Flatten a parsed JSON record into table columns cast to their declared types."""
    return [
        record[field.json_name].try_cast(field.sql_type).alias(field.column)
        for field in fields
    ]
