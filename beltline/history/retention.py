"""Compact forms of the ever-growing history: a downsampled copy and installed capacity versions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lit, struct, when

from beltline.functions.numbers import null_to_zero
from beltline.functions.times import DAY, HOUR, period_number
from beltline.operators.ranking import latest_per_key
from beltline.operators.sequences import with_lookback, with_preceding_aggregates
from beltline.records import RECENCY, RECORD_COLUMNS, STATE_KEY

_CAPACITY_COLUMNS = [
    "production_theoretical",
    "consumption_theoretical",
    "producers",
    "consumers",
]


def compact(history: DataFrame, downsample_before: datetime) -> DataFrame:
    """Deduplicate rows, keeping only the latest per key and hour before ``downsample_before``.

    ``stands_for`` counts the input rows that each output row represents, including itself.
    """
    is_old = (col("event_time") < lit(downsample_before)).eqNullSafe(True)
    row_count = count("*").alias("stands_for")
    downsampled = (
        history.filter(is_old)
        .groupBy(*STATE_KEY, period_number("event_time", HOUR))
        .agg(F.max(struct(*RECENCY)).alias("latest"), row_count)
        .select(*STATE_KEY, "latest.*", "stands_for")
    )
    return (
        history.filter(~is_old)
        .groupBy(RECORD_COLUMNS)
        .agg(row_count)
        .unionByName(downsampled)
    )


def capacity_versions(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each key's installed capacity, demand and machine counts."""
    timestamped = history.filter(col("event_time").isNotNull())
    observations = latest_per_key(
        timestamped, [*STATE_KEY, "event_time"], RECENCY
    ).select(*STATE_KEY, "event_time", struct(*_CAPACITY_COLUMNS).alias("installed"))
    week = period_number("event_time", 7 * DAY)
    # A lag over descending event time returns the next observation.
    with_next = with_lookback(
        observations,
        STATE_KEY,
        [desc("event_time")],
        week,
        lambda window: {"next": lag(struct("event_time", "installed")).over(window)},
    )
    valid_to = when(col("next.installed") != col("installed"), col("next.event_time"))
    with_change_count = with_preceding_aggregates(
        with_next.withColumn("valid_to", valid_to).drop("next"),
        STATE_KEY,
        ["event_time"],
        week,
        ended=(F.sum, col("valid_to").isNotNull().cast("bigint")),
    )
    version_no = (null_to_zero("ended") + 1).cast("int").alias("version_no")
    return (
        with_change_count.groupBy(*STATE_KEY, version_no, "installed")
        .agg(
            F.min("event_time").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            count("*").alias("observations"),
        )
        .select(
            *STATE_KEY,
            "version_no",
            "valid_from",
            "valid_to",
            "installed.*",
            "observations"
        )
    )
