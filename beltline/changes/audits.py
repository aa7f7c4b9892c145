"""Change delivery audits: late records, ingestion lag and reconciliation with the history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    try_subtract,
    unix_millis,
    when,
)

from beltline.changes.envelopes import (
    NEW_ROW_OPS,
    parse_accepted_changes,
    decode_envelope,
)
from beltline.functions.numbers import percentiles
from beltline.functions.times import HOUR, period_number, period_start
from beltline.operators.sequences import with_preceding_aggregates
from beltline.records import STATE_KEY, TICK_COL
from beltline.sources.storage import materialize
from beltline.sources.topics import MESSAGE_ID_COLUMNS


def with_prior_max_event_time(changes: DataFrame) -> DataFrame:
    """Add ``newest_time``, the maximum ``event_time`` of earlier messages with the same key."""
    return with_preceding_aggregates(
        changes,
        STATE_KEY,
        ["msg_time", *MESSAGE_ID_COLUMNS],
        period_number("msg_time", HOUR),
        newest_time=(F.max, col("event_time")),
    )


def find_late_records(messages: DataFrame) -> DataFrame:
    """Return accepted messages that arrived out of order for their key, with the event-time lag."""
    changes = parse_accepted_changes(messages).filter(col("event_time").isNotNull())
    events = materialize(
        changes.select(*MESSAGE_ID_COLUMNS, *STATE_KEY, "event_time", "msg_time")
    )
    return (
        with_prior_max_event_time(events)
        .filter(col("event_time") < col("newest_time"))
        .withColumn("behind_ms", try_subtract("newest_time", "event_time"))
        .drop("msg_time")
    )


def reconcile(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Return rows whose counts differ between the history table and the insert stream.

    Only the overlapping time range is compared: from the stream's earliest load time to the
    history's latest.
    """
    row_key = [*STATE_KEY, TICK_COL, "event_time"]
    stream_df = materialize(
        parse_accepted_changes(messages, NEW_ROW_OPS).select(row_key)
    )
    dump_df = history.withColumn("event_time", unix_millis("event_time")).select(
        row_key
    )
    in_overlap = col("event_time").between(
        stream_df.select(F.min("event_time")).scalar(),
        dump_df.select(F.max("event_time")).scalar(),
    )
    history_count = col("history_rows")
    stream_count = col("stream_messages")
    finding = (
        when(stream_count == 0, "only_history")
        .when(history_count == 0, "only_stream")
        .otherwise("count_differs")
    )
    return (
        dump_df.withColumn("streamed", lit(False))
        .unionByName(stream_df.withColumn("streamed", lit(True)))
        .filter(in_overlap)
        .groupBy(row_key)
        .agg(
            count_if(~col("streamed")).alias("history_rows"),
            count_if("streamed").alias("stream_messages"),
        )
        .filter(history_count != stream_count)
        .withColumn("finding", finding)
    )


def ingest_lag(messages: DataFrame) -> DataFrame:
    """Return source-to-topic lag per arrival hour: exact maximum and approximate percentiles."""
    source_ts_ms = col("payload.source.ts_ms")
    lag = unix_millis("msg_time") - source_ts_ms
    return (
        decode_envelope(messages, "source struct<ts_ms bigint>")
        .filter(source_ts_ms >= 0)
        .groupBy(period_start("msg_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            F.max(lag).alias("max_lag_ms"),
            *percentiles(lag, p50_ms=50, p95_ms=95),
        )
    )
