"""Select the top N or latest rows per group.

Spark applies a small rank limit both before and after the shuffle, so each task shuffles only
its local top rows for a group, regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, struct


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based rank in ``rank_col`` if given."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("_place", row_number).filter(col("_place") <= count)
    return (
        top_rows.withColumnRenamed("_place", rank_col)
        if rank_col
        else top_rows.drop("_place")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ranked by ``order_by`` descending with nulls last."""
    return top_per_key(df, keys, [desc_nulls_last(column) for column in order_by], 1)


def latest_with_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like ``latest_per_key``, but compute the ``aggregates`` columns over all rows of each key."""
    other_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *aggregates)
    ]
    latest = F.max(struct(*order_by, *other_cols)).alias("latest")
    aggregated = df.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated.select(*keys, "latest.*", *aggregates)
