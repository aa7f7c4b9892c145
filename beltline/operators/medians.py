"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from beltline.functions.numbers import integer_divide

BUCKET_WIDTH = 1 << 16


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, bucket_width: int = BUCKET_WIDTH
) -> DataFrame:
    """Compute the ``median`` and count (``samples``) of an integer column per non-null key.

    Spark's built-in exact median holds every distinct value of a group in one task's memory.
    This function uses a histogram to find the buckets containing the median and sorts only those.
    Null values are ignored. For an even count, the median is the mean of the two middle values.
    """

    def contains_median(preceding_count: Column, count_col: str) -> Column:
        midpoint = col("samples") / 2
        return (preceding_count <= midpoint) & (
            preceding_count + col(count_col) >= midpoint
        )

    value_counts = (
        df.dropna(subset=[*keys, value])
        .groupBy(*keys, value)
        .agg(count("*").alias("_copies"))
        .withColumn("_bucket", integer_divide(value, bucket_width))
    )
    key_window = Window.partitionBy(*keys)
    median_buckets = (
        value_counts.groupBy(*keys, "_bucket")
        .agg(F.sum("_copies").alias("_size"))
        .withColumns(
            {
                "samples": F.sum("_size").over(key_window),
                "_below": F.sum("_size").over(key_window.orderBy("_bucket"))
                - col("_size"),
            }
        )
        .filter(contains_median(col("_below"), "_size"))
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value)
    count_below = col("_below") + F.sum("_copies").over(bucket_window) - col("_copies")
    return (
        value_counts.join(median_buckets, [*keys, "_bucket"])
        .withColumn("_below", count_below)
        .filter(contains_median(col("_below"), "_copies"))
        .groupBy(*keys)
        .agg(avg(value).alias("median"), F.max("samples").alias("samples"))
    )
