"""Approximate aggregates from fixed-size sketches, whose cost is independent of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from beltline.functions.numbers import percentiles
from beltline.functions.times import utc_day
from beltline.records import GAME_COL, RECORD_KEY_COL

# 2^14 registers give distinct counts a standard error of 0.8 percent.
HLL_REGISTER_BITS = 14


def active_counts(history: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct games and record keys per UTC day and over a rolling window.

    The history is scanned once; each window of ``trailing_days`` merges its daily HLL sketches.
    """
    distinct_cols = {"games": GAME_COL, "record_keys": RECORD_KEY_COL}

    def build_sketch(column: str) -> Column:
        # The sketch ignores empty strings, so prefix every value to make sure they are counted.
        return hll_sketch_agg(concat(lit("="), column), HLL_REGISTER_BITS)

    def estimate_distinct(sketches: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketches))

    daily_sketches = (
        history.filter(col("event_time").isNotNull())
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            count("*").alias("rows"),
            *(
                build_sketch(column).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
    )
    is_activity_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(trailing_days)))))
        .groupBy(date_add("day", "age").alias("activity_day"))
        .agg(
            F.sum(when(is_activity_day, col("rows"))).alias("stored_rows"),
            *(
                estimate_distinct(when(is_activity_day, col(name))).alias(name)
                for name in distinct_cols
            ),
            *(
                estimate_distinct(col(name)).alias(f"{name}_{trailing_days}d")
                for name in distinct_cols
            ),
        )
        .filter(col("stored_rows").isNotNull())
    )


def utilization_quantiles(history: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 utilization (output / capacity) of each product."""
    utilization = col("production_actual") / col("production_theoretical")
    return (
        history.filter(col("production_theoretical") > 0)
        .filter(col("production_actual").isNotNull())
        .groupBy("product")
        .agg(
            count("*").alias("samples"),
            *percentiles(utilization, p10=10, p50=50, p90=90),
        )
    )
