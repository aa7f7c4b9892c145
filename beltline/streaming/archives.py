"""Jobs that archive the change topic as raw messages and as deduplicated history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
)

from beltline.changes.envelopes import LOG_POSITION, NEW_ROW_OPS, parse_accepted_changes
from beltline.functions.numbers import total
from beltline.functions.times import millis_to_timestamp, utc_day
from beltline.operators.sequences import with_previous
from beltline.records import FIELDS, RECORD_COLUMNS, table_ddl
from beltline.sources.tables import SCHEMAS
from beltline.sources.topics import MESSAGE_ID_COLUMNS, with_topic
from beltline.streaming.job import AppendingJob


class RawArchive(AppendingJob):
    """Stores every message byte for byte, exactly once, partitioned by UTC arrival date."""

    DDL = f"{SCHEMAS['change_events']}, topic string"

    def prepare(self, df: DataFrame) -> DataFrame:
        return with_topic(df).withColumn("day", utc_day("msg_time"))


def offset_ledger(messages: DataFrame) -> DataFrame:
    """Summarize message counts, sizes, offset ranges and offset gaps per topic and partition."""
    size = octet_length("msg_value").alias("size")
    message_sizes = with_topic(messages).select("topic", *MESSAGE_ID_COLUMNS, size)
    gap_size = col("msg_offset") - col("previous_offset") - 1
    return (
        with_previous(
            message_sizes, ["topic", "partition_id"], "msg_offset", "previous_offset"
        )
        .groupBy("topic", "partition_id")
        .agg(
            count("*").alias("messages"),
            count_if(col("size").isNull()).alias("tombstones"),
            total("size").alias("total_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(gap_size > 0).alias("gaps"),
            total(gap_size, gap_size > 0).alias("missing_offsets"),
        )
    )


class DeduplicatedHistory(AppendingJob):
    """Stores each insert once, regardless of how often or how late it is redelivered.

    Inserts are deduplicated on log position and record contents. The state holds a digest of each.
    """

    DDL = f"server_id bigint, log_file string, log_pos bigint, log_row int, {table_ddl(FIELDS)}"

    def prepare(self, df: DataFrame) -> DataFrame:
        inserts = parse_accepted_changes(df, NEW_ROW_OPS).select(
            *LOG_POSITION, *RECORD_COLUMNS
        )
        return (
            inserts.withColumn("digest", unhex(sha2(to_json(struct("*")), 256)))
            .dropDuplicates(["digest"])
            .withColumn("day", utc_day(millis_to_timestamp("event_time")))
        )
