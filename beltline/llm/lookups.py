"""Skew-aware join of a DataFrame with its own aggregate."""

from pyspark.sql import DataFrame


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``agg_df`` so that Spark can split a skewed key of ``df`` across tasks.

    Skew join optimization applies only if both sides read directly from a shuffle. An aggregate
    on the join key would reuse its existing partitioning, so it is rebalanced first.
    """
    return df.join(agg_df.hint("rebalance"), on, how)
