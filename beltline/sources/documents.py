"""Read and write snapshot documents: one UTF-8 JSON array of metric records per game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, sha2

from beltline.changes.uploads import parse_document_records
from beltline.operators.skew import repartition_by_keys
from beltline.records import SNAPSHOT_COLUMNS
from beltline.sources.lake import folder_safe


def write_snapshot_json(documents_df: DataFrame, path: str) -> None:
    """Write each ``body`` to ``<path>/object_key=<key>/``, overwriting that key's existing file.

    ``documents_df`` must have one row per ``object_key``. Files for other keys are unchanged.
    A key that is not safe in a partition folder name is replaced by its SHA-256 digest.
    """
    partition_value = coalesce(folder_safe("object_key"), sha2("object_key", 256))
    (
        repartition_by_keys(
            documents_df.select(partition_value.alias("object_key"), "body"),
            "object_key",
        )
        .write.partitionBy("object_key")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .text(path)
    )


def read_snapshot_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the metric records from all documents under ``path``, skipping malformed files."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return parse_document_records(files_df.select(col("value").alias("body"))).select(
        SNAPSHOT_COLUMNS
    )
