"""Utilities for partition sizing and data skew detection."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from beltline.functions.numbers import null_to_zero, total
from beltline.session import setting

# A key with at most this many rows is too small to cause a straggler task.
NEGLIGIBLE_ROWS = 10_000
# Number of narrow rows a task can join and aggregate in a few hundred megabytes.
ROWS_PER_TASK = 2_000_000
# Number of rows a task can read and sort for a shuffle or write in a few hundred megabytes.
ROWS_PER_SCAN = 1_000_000

_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the session's configured number of shuffle partitions.

    AQE coalesces small partitions, which hurts when each key is expensive regardless of its size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def compute_task_count(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a multiple of the core count that keeps each task under ``rows_per_task`` rows."""
    cores = spark.sparkContext.defaultParallelism
    return cores * (1 + row_count // (cores * rows_per_task))


@contextmanager
def bounded_scans(table: DataFrame, weight: str | None = None) -> Iterator[bool]:
    """Temporarily split file scans into one task per ``ROWS_PER_SCAN`` rows of ``table``.

    Spark splits files by compressed size, which can give a task tens of millions of rows and make
    its sorts spill to disk. Yields whether ``table`` is large enough to need the override.
    The optional ``weight`` column gives the number of rows that each row represents.
    """
    spark = table.sparkSession
    row_count = (
        table.count() if weight is None else table.select(total(weight)).first()[0]
    )
    task_count = compute_task_count(spark, row_count, ROWS_PER_SCAN)
    current_min = int(
        spark.conf.get(_MIN_SCAN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    with (
        setting(spark, _MIN_SCAN_PARTITIONS_CONF, task_count)
        if task_count > current_min
        else nullcontext()
    ):
        yield task_count > current_min


def even_task_count(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    weight: str | None = None,
) -> int | None:
    """Return a task count that partitions ``df`` evenly by ``keys``, or None if it is too skewed.

    The data is too skewed if one key exceeds both ``NEGLIGIBLE_ROWS`` and half of a task's share.
    The optional ``weight`` column gives the number of rows that each row represents.
    """
    counts_df = df.groupBy(*keys).agg(F.sum(weight or lit(1)).alias("count"))
    max_key_rows, total_rows = counts_df.select(
        null_to_zero(F.max("count")), total("count")
    ).first()
    task_count = compute_task_count(df.sparkSession, total_rows, rows_per_task)
    return (
        task_count
        if max_key_rows <= max(NEGLIGIBLE_ROWS, total_rows / task_count / 2)
        else None
    )


def find_hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Return the values of ``key`` that account for at least ``min_share`` of all rows.

    Each task shuffles one partial count per key, which is exact and as cheap as a sketch.
    """
    counts_df = df.groupBy(key).agg(count("*").alias("estimated_rows"))
    with_total_df = counts_df.withColumn(
        "total_rows", counts_df.select(F.sum("estimated_rows")).scalar()
    )
    return with_total_df.filter(col("estimated_rows") / col("total_rows") >= min_share)
