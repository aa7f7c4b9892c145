"""Helpers for null-safe joins, size-checked broadcasts and multi-way unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

MAX_BROADCAST_ROWS = 2_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(right_keys[key])) for key in keys)
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if ``df`` has at most ``max_rows`` rows.

    Intended for narrow rows. This triggers a count, so ``df`` should be cheap to compute twice.
    """
    return broadcast(df) if df.count() <= max_rows else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name, keeping duplicate rows."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
