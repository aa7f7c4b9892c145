"""Idempotent operations for merging a batch into a lake table.

Each operation reads and writes only the partitions affected by the batch. The batch is evaluated
more than once, so cache or materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from beltline.operators.joins import join_null_safe
from beltline.operators.ranking import latest_per_key
from beltline.sources.lake import LakeTable

ConflictRule = Literal["incoming", "newest"]


def upsert(
    batch: DataFrame,
    table: LakeTable,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    on_conflict: ConflictRule = "incoming",
) -> None:
    """Upsert the batch's latest row for each key, as ranked by ``order_by``.

    With ``incoming``, that row always replaces the existing one. With ``newest``, the existing
    row is kept if it ranks higher, so the result does not depend on how rows are batched.
    The keys must determine the partition.
    """
    precedence = {
        "incoming": ["_incoming", *order_by],
        "newest": [*order_by, "_incoming"],
    }
    if on_conflict not in precedence:
        raise ValueError(f"on_conflict is 'incoming' or 'newest', not {on_conflict!r}")
    incoming = batch.select(*table.columns, lit(True).alias("_incoming"))
    existing = table.rows_beside(batch).withColumn("_incoming", lit(False))
    table.replace_partitions(
        latest_per_key(incoming.unionByName(existing), keys, precedence[on_conflict])
    )


def append_new(batch: DataFrame, table: LakeTable, keys: Sequence[str]) -> None:
    """Append the rows whose ``keys`` do not already exist in their partition."""
    existing_keys = table.rows_beside(batch).select(*keys)
    table.append(join_null_safe(batch, existing_keys, keys, "anti"))


def merge_batch_once(
    batch: DataFrame,
    table: LakeTable,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch into running aggregates, such as counts, exactly once.

    ``combine`` receives the union of existing and incoming rows and returns the rows to write.
    Each written row is tagged in the table's ``batch_id`` column, and partitions that already
    contain this batch id or a later one are skipped. Batch ids must therefore be increasing.
    """
    existing = table.rows_beside(batch)
    partition_col = table.folder_value().alias("_folder")
    merge_input = batch.unionByName(existing.drop("batch_id"))
    merged_partitions = existing.filter(col("batch_id") >= batch_id).select(
        partition_col
    )
    if merged_partitions.count():
        merge_input = join_null_safe(
            merge_input.select("*", partition_col),
            merged_partitions.distinct(),
            ["_folder"],
            "anti",
        )
    table.replace_partitions(
        combine(merge_input.drop("_folder")).withColumn("batch_id", lit(batch_id))
    )
