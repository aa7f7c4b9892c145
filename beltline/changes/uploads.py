"""Uploaded export documents: JSON arrays of metric records that have no load time yet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline_outer,
    lag,
    lit,
    nullif,
    octet_length,
    sequence,
    sha2,
    size,
    when,
)

from beltline.functions.metric_records import record_columns
from beltline.functions.numbers import null_to_zero
from beltline.functions.times import DAY, period_number
from beltline.operators.ranking import latest_per_key
from beltline.operators.sequences import with_lookback
from beltline.operators.strict_json import parse_json
from beltline.operators.validation import check_json_records
from beltline.records import RECORD_KEY_COL, SNAPSHOT_FIELDS, json_ddl

UPLOAD_ORDER = ["uploaded_at", "export_id"]
RECORD_ID = ["object_key", "export_id", "record_pos"]


def _explode_elements(uploads: DataFrame) -> DataFrame:
    """Explode each body into one row per array element, or one null record if it has none."""
    status = (
        when(null_to_zero(octet_length("body")) == 0, "missing")
        .when(col("parsed").isNull(), "malformed")
        .otherwise("readable")
    )
    parsed = parse_json(uploads, col("body"), json_ddl(SNAPSHOT_FIELDS), as_list=True)
    # Zip each element with its own variant to avoid copying the whole document into every row.
    variants = coalesce(col("as_sent").try_cast("array<variant>"), array())
    positions = when(size("parsed") > 0, sequence(lit(0), size("parsed") - 1))
    elements = arrays_zip(
        positions.alias("record_pos"),
        col("parsed").alias("record"),
        variants.alias("variant"),
    )
    exploded = parsed.select("*", status.alias("status"), inline_outer(elements))
    return exploded.drop("body", "parsed", "as_sent")


def _flatten_records(elements: DataFrame) -> DataFrame:
    fields = record_columns(col("record"), SNAPSHOT_FIELDS)
    return elements.select("*", *fields).drop("record", "variant")


def parse_document_records(uploads: DataFrame) -> DataFrame:
    """Parse each readable ``body`` into unvalidated records, indexed by ``record_pos``."""
    return (
        _flatten_records(_explode_elements(uploads))
        .filter(col("record_pos").isNotNull())
        .drop("status")
    )


def _parse_and_validate_records(uploads: DataFrame) -> DataFrame:
    validated = check_json_records(
        _explode_elements(uploads), "record", col("variant"), SNAPSHOT_FIELDS
    )
    return _flatten_records(validated)


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per record or unreadable body, with ``reason`` set on rejected rows."""
    reason = coalesce(nullif("status", lit("readable")), "reason")
    return (
        _parse_and_validate_records(uploads)
        .withColumn("reason", reason)
        .filter(col("record_pos").isNotNull() | col("reason").isNotNull())
        .drop("status")
    )


def get_latest_export_records(uploads: DataFrame) -> DataFrame:
    """Return the records in the latest version of each object without parsing older versions."""
    latest_uploads = latest_per_key(uploads, ["object_key"], UPLOAD_ORDER)
    return parse_document_records(
        latest_uploads.select("object_key", "export_id", "body")
    )


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Report parse status and record counts per upload, flagging repeats of the prior version."""
    is_valid = col("record_pos").isNotNull() & col("reason").isNull()
    counts = (
        _parse_and_validate_records(uploads)
        .groupBy("export_id", "object_key", "status")
        .agg(
            count("record_pos").alias("records"),
            count_if(is_valid).alias("valid_records"),
            size(collect_set(when(is_valid, col(RECORD_KEY_COL)))).alias("record_keys"),
        )
        .withColumn("record_keys", col("record_keys").cast("bigint"))
    )
    # Compare digests to avoid shuffling and sorting the full bodies.
    digests = uploads.select(
        "object_key", *UPLOAD_ORDER, sha2("body", 256).alias("digest")
    )
    lagged_digests = with_lookback(
        digests,
        ["object_key"],
        UPLOAD_ORDER,
        period_number("uploaded_at", DAY),
        lambda window: {"previous_digest": lag("digest").over(window)},
    )
    is_repeat = (col("digest") == col("previous_digest")).eqNullSafe(True)
    flags = lagged_digests.select(
        "export_id", "object_key", is_repeat.alias("is_repeat")
    )
    return counts.join(flags, ["export_id", "object_key"])
