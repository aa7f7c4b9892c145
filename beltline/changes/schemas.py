"""Schema inference and schema drift detection for change messages."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    col,
    collect_set,
    count,
    create_map,
    explode,
    lit,
    map_keys,
    posexplode,
    schema_of_variant,
    size,
    sort_array,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from beltline.changes import json_paths
from beltline.changes.envelopes import decode_envelope
from beltline.records import FIELDS
from beltline.sources.storage import materialize

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(json_paths)


def infer_seed_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the envelope schema from newline-delimited JSON sample messages at ``path``."""
    return spark.read.json(path).schema


def get_seed_record_type(envelope_schema: StructType) -> str:
    """Return the DDL type of ``payload.after``. The inferred schema must contain every field.

    A numeric field that is null in the sample is inferred as a string, which would let quoted
    numbers pass validation, so such samples are also rejected.
    """
    schema = envelope_schema
    for name in ("payload", "after"):
        field_type = schema[name].dataType if name in schema.names else None
        schema = field_type if isinstance(field_type, StructType) else StructType()
    inferred_types = {column.name: column.dataType.simpleString() for column in schema}
    invalid_fields = [
        field.json_name
        for field in FIELDS
        if inferred_types.get(field.json_name)
        != ("bigint" if field.is_number else "string")
    ]
    if invalid_fields:
        raise ValueError(
            f"payload.after in the sample has no usable {', '.join(invalid_fields)}"
        )
    return f"struct<{schema.toDDL()}>"


def infer_field_types(messages: DataFrame) -> DataFrame:
    """Infer the ``field_path`` and ``data_type`` of every field in the readable messages.

    Every message is parsed, and each task emits the distinct paths in its partition. A path
    with incompatible types or only nulls is reported as ``string`` and its children are omitted.
    """
    typed_paths = json_paths.typed_paths

    def extract_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        observed = set().union(
            *(typed_paths(batch["text"].to_pylist()) for batch in batches)
        )
        row_type = pa.struct([("steps", pa.list_(pa.string())), ("kind", pa.string())])
        yield pa.RecordBatch.from_struct_array(pa.array(list(observed), row_type))

    def format_path(segments: Column | str) -> Column:
        return substr(array_join(segments, ""), lit(2)).alias("field_path")

    readable = decode_envelope(messages, "op string").filter(
        col("status") == "readable"
    )
    texts = readable.select(col("msg_value").cast("string").alias("text"))
    observed = materialize(
        texts.mapInArrow(extract_paths, "steps array<string>, kind string").distinct()
    )

    # Field names may contain dots, so different segment lists can produce the same path.
    types = sort_array(collect_set("kind"))
    data_type = (
        when(size(types) == 1, types[0])
        .when(types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    paths = observed.groupBy(format_path("steps")).agg(data_type.alias("data_type"))
    prefixes = transform(
        "steps", lambda _, depth: format_path(F.slice("steps", 1, depth))
    )
    ancestors = observed.select(
        "steps", posexplode(prefixes).alias("count", "field_path")
    )
    excluded = ancestors.filter("count > 0").join(
        paths.filter("data_type = 'string'"), "field_path"
    )
    included = observed.join(excluded.select("steps"), "steps", "anti").select(
        format_path("steps")
    )
    return paths.join(included, "field_path", "semi")


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report ``added``, ``absent`` and ``retyped`` record fields with first and last seen times."""
    after = col("payload.after")
    actual = map_keys(after)
    expected = lit([field.json_name for field in FIELDS])

    def has_type_mismatch(name: str, sql_type: str) -> Column:
        actual_type = schema_of_variant(after[name])
        overflows = after[name].try_cast(sql_type).isNull()
        return when(actual_type == "BIGINT", overflows).otherwise(actual_type != "VOID")

    retyped = (
        when(has_type_mismatch(field.json_name, field.sql_type), field.json_name)
        for field in FIELDS
        if field.is_number
    )
    findings = create_map(
        *(lit("added"), array_except(actual, expected)),
        *(lit("absent"), array_except(expected, actual)),
        *(lit("retyped"), array_intersect(array(*retyped), expected)),
    )
    return (
        decode_envelope(messages, "after map<string, variant>")
        .filter(after.isNotNull())
        .select("msg_time", explode(findings).alias("drift", "field_names"))
        .withColumn("field_name", explode("field_names"))
        .groupBy("field_name", "drift")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
