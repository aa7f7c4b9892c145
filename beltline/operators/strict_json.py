"""Strict JSON parsing on top of Spark's permissive parser, entirely within the JVM."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    forall,
    format_string,
    from_json,
    get,
    lit,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

# Spark ignores anything after the first JSON value. To detect trailing content, parse the text as
# the first element of an array and require the second element to be this unguessable sentinel.
_END_SENTINEL = f"end_{uuid4().hex}"

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}


def decode_utf8(binary_col: str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    text = col(binary_col).cast("string")
    # ``format_string`` decodes and re-encodes the text, which alters only invalid byte sequences.
    # This JVM round trip is several times faster than the byte scan in ``is_valid_utf8``.
    return when(format_string("%s", text) == text, text)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Catalyst inlines a projected expression into every filter that references it, but cannot
    inline the output of a generator.
    """
    return df.select("*", explode(array(value)).alias(name))


def parse_json(
    df: DataFrame, text: Column, fields_ddl: str, as_list: bool = False
) -> DataFrame:
    """Parse ``text`` as an object with the schema ``fields_ddl``, or as an array of such objects.

    Adds two columns. ``parsed`` is null unless the entire text is one strictly valid JSON value of
    that shape; fields with a type mismatch become null, and undeclared fields are ignored.
    ``as_sent`` holds the raw document as a variant, but only for rows with a type mismatch, so
    valid documents are parsed only once.
    """
    item_type = f"struct<{fields_ddl}, {_END_SENTINEL} boolean>"
    sentinel = f'{{"{_END_SENTINEL}":true}}'
    if as_list:
        item_type = f"array<{item_type}>"
        sentinel = f"[{sentinel}]"
    wrapped_json = concat(lit('{"items":['), text, lit(f",{sentinel}]}}"))
    items = col("_frame.items")
    corrupt_record = col("_frame.trouble")

    df = with_column_evaluated_once(
        df,
        "_frame",
        from_json(
            wrapped_json, f"items array<{item_type}>, trouble string", _PARSER_OPTIONS
        ),
    )
    # A corrupt record has a type mismatch or a syntax error; only the former parses as a variant.
    raw_variant = try_variant_get(try_parse_json(wrapped_json), "$.items[0]", "variant")
    df = with_column_evaluated_once(
        df, "as_sent", when(corrupt_record.isNotNull(), raw_variant)
    )

    document = get(items, 0)
    trailer = get(items, 1)
    is_single_value = (size(items) == 2) & (get(trailer, 0) if as_list else trailer)[
        _END_SENTINEL
    ]
    is_well_formed = is_single_value & (
        corrupt_record.isNull() | col("as_sent").isNotNull()
    )
    if as_list:
        is_well_formed &= forall(document, lambda item: item.isNotNull())
    return with_column_evaluated_once(
        df, "parsed", when(is_well_formed, document)
    ).drop("_frame")
